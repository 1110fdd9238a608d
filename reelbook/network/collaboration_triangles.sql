-- uses: shared_titles
WITH links AS (SELECT a, b FROM shared_titles WHERE titles >= 2),
closed AS (
    SELECT x.a, count(*) AS found
    FROM links x JOIN links y ON y.a = x.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b
    GROUP BY x.a
)
SELECT
    a AS nconst, count(*) AS partners, coalesce(found, 0) AS triangles,
    2 * triangles / nullif(partners * (partners - 1), 0) AS clustering
FROM links LEFT JOIN closed USING (a)
GROUP BY a, found
