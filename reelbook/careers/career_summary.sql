-- uses: credits
WITH years AS (
    SELECT
        nconst, start_year, count(*) AS titles,
        start_year - row_number() OVER career AS streak_id,
        lead(start_year) OVER career - start_year - 1 AS break_after
    FROM credits
    WHERE start_year BETWEEN 1900 AND 2029
    GROUP BY nconst, start_year
    WINDOW career AS (PARTITION BY nconst ORDER BY start_year)
)
SELECT
    nconst, sum(titles)::BIGINT AS titles, min(start_year) AS first_year,
    max(start_year) AS last_year, count(*)::INTEGER AS active_years,
    max(streak)::INTEGER AS longest_streak, coalesce(max(break_after), 0) AS longest_break
FROM (SELECT *, count(*) OVER (PARTITION BY nconst, streak_id) AS streak FROM years)
GROUP BY nconst
