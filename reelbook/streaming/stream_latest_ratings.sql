-- uses: rating_states
SELECT tconst, average_rating, num_votes, published_at
FROM rating_states
QUALIFY average_rating IS NOT NULL AND num_votes IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY tconst ORDER BY published_at DESC NULLS LAST, update_id DESC
)
