-- uses: credits, shared_titles
WITH RECURSIVE
source AS (SELECT nconst FROM credits GROUP BY nconst ORDER BY count(*) DESC, nconst LIMIT 1),
reached (nconst, hops) USING KEY (nconst) AS (
    SELECT nconst, 0 FROM source
    UNION ALL
    SELECT DISTINCT b, hops + 1
    FROM reached JOIN shared_titles ON a = nconst
    WHERE b NOT IN (SELECT nconst FROM recurring.reached)
)
SELECT nconst, (SELECT nconst FROM source) AS source_id, hops
FROM (SELECT DISTINCT nconst FROM credits) LEFT JOIN reached USING (nconst)
