-- uses: role_credits
WITH directed AS (
    SELECT *
    FROM role_credits JOIN title_basics USING (tconst) LEFT JOIN title_ratings USING (tconst)
    WHERE crew_role = 'director' AND start_year IS NOT NULL
)
SELECT
    own.tconst, own.nconst, own.start_year, count(earlier.tconst) AS earlier_titles,
    count(*) FILTER (earlier.num_votes >= 10000 AND earlier.average_rating > 8.5)
        AS earlier_acclaimed,
    avg(earlier.average_rating) AS earlier_avg,
    own.start_year::BIGINT - max(earlier.start_year) AS years_since_last
FROM directed own
LEFT JOIN directed earlier ON earlier.nconst = own.nconst AND earlier.start_year < own.start_year
GROUP BY own.tconst, own.nconst, own.start_year
