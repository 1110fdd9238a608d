WITH marked AS (
    SELECT
        *,
        published_at - INTERVAL 30 MINUTE
            > lag(published_at) OVER (PARTITION BY tconst ORDER BY published_at) AS after_pause
    FROM (SELECT DISTINCT * FROM rating_updates)
),
numbered AS (
    SELECT
        *, count(*) FILTER (after_pause) OVER (PARTITION BY tconst ORDER BY published_at) AS burst
    FROM marked
)
SELECT
    tconst, min(published_at) AS first_at, max(published_at) AS last_at, count(*) AS updates,
    min(average_rating) AS min_rating, max(average_rating) AS max_rating
FROM numbered
GROUP BY tconst, burst
HAVING count(*) >= 5
