-- uses: credits
WITH active AS (
    SELECT DISTINCT nconst, start_year, min(start_year) OVER (PARTITION BY nconst) AS debut_year
    FROM credits
    WHERE start_year BETWEEN 1900 AND 2029
),
cohorts AS (SELECT debut_year, count(DISTINCT nconst) AS cohort_size FROM active GROUP BY ALL)
SELECT
    debut_year, start_year - debut_year AS years_since, count(*) AS active_people, cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (debut_year)
GROUP BY debut_year, start_year, cohort_size
