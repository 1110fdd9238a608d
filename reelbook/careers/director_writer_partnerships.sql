-- uses: role_credits
WITH directed AS (
    SELECT tconst, nconst AS director_id, average_rating
    FROM role_credits LEFT JOIN title_ratings USING (tconst)
    WHERE crew_role = 'director'
),
pairs AS (
    SELECT director_id, nconst AS writer_id, list(tconst) AS shared
    FROM directed JOIN role_credits USING (tconst)
    WHERE crew_role = 'writer' AND nconst <> director_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT
    director_id, writer_id, count(*) FILTER (together) AS titles,
    count(average_rating) FILTER (together) AS rated_titles,
    avg(average_rating) FILTER (together) AS avg_together,
    avg(average_rating) FILTER (NOT together) AS avg_apart
FROM (SELECT *, list_contains(shared, tconst) AS together FROM pairs NATURAL JOIN directed)
GROUP BY director_id, writer_id
