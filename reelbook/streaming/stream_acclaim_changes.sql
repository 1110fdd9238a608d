-- uses: rating_states
WITH states AS (
    SELECT DISTINCT *, coalesce(num_votes >= 10000 AND average_rating > 8.5, false) AS acclaimed
    FROM rating_states
)
SELECT
    update_id, tconst, published_at,
    CASE WHEN acclaimed THEN 'entered' ELSE 'left' END AS change_type
FROM states
QUALIFY update_id IS NOT NULL AND acclaimed <> lag(acclaimed, 1, false) OVER (
    PARTITION BY tconst ORDER BY published_at NULLS FIRST, update_id
)
