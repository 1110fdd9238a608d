WITH points AS (
    SELECT
        tconst, published_at, num_votes,
        CASE WHEN num_votes IS NOT NULL THEN average_rating END AS rating
    FROM rating_updates
    QUALIFY row_number() OVER (PARTITION BY tconst, published_at ORDER BY update_id DESC) = 1
),
numbered AS (
    SELECT
        *,
        lead(published_at) OVER (PARTITION BY tconst ORDER BY published_at) AS next_at,
        row_number() OVER (PARTITION BY tconst ORDER BY published_at)
            - row_number() OVER (PARTITION BY tconst, rating ORDER BY published_at) AS spell
    FROM points
)
SELECT
    tconst, min(published_at) AS valid_from, last(next_at ORDER BY published_at) AS valid_to,
    rating AS average_rating, count(*) AS updates,
    last(num_votes ORDER BY published_at) AS last_votes
FROM numbered
WHERE rating IS NOT NULL
GROUP BY tconst, rating, spell
