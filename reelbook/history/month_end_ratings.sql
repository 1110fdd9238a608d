-- uses: rating_states
SELECT month_start, tconst, average_rating, num_votes
FROM (SELECT DISTINCT date_trunc('month', published_at)::DATE AS month_start FROM rating_updates)
JOIN rating_states ON published_at IS NULL OR published_at < month_start + INTERVAL 1 MONTH
QUALIFY average_rating IS NOT NULL AND num_votes IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY month_start, tconst ORDER BY published_at DESC NULLS LAST, update_id DESC
)
