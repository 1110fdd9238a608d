-- uses: credits, shared_titles
WITH RECURSIVE reached (nconst, origin) AS (
    SELECT nconst, nconst FROM credits WHERE nconst NOT IN (SELECT a FROM shared_titles WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN shared_titles ON a = nconst WHERE origin < b
)
SELECT
    nconst, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY nconst
