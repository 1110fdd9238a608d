-- uses: credits
WITH sized AS (
    SELECT tconst, nconst, count(*) OVER (PARTITION BY tconst) AS people
    FROM credits
    QUALIFY people >= 3
)
SELECT
    a.tconst AS tconst_a, b.tconst AS tconst_b, count(*)::INTEGER AS shared_people,
    count(*) / (a.people + b.people - count(*)) AS similarity
FROM sized a JOIN sized b ON a.nconst = b.nconst AND a.tconst < b.tconst
GROUP BY a.tconst, b.tconst, a.people, b.people
HAVING 5 * count(*) >= 3 * (a.people + b.people - count(*))
