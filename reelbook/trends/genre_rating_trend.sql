-- uses: title_genres
SELECT DISTINCT
    genre, start_year, count(*) OVER span AS title_count,
    sum((average_rating * 10)::BIGINT * num_votes) OVER span
        / nullif(10 * sum(num_votes) OVER span, 0) AS weighted_avg
FROM title_genres JOIN title_ratings USING (tconst)
WHERE start_year BETWEEN 1900 AND 2029
WINDOW span AS (PARTITION BY genre ORDER BY start_year RANGE 4 PRECEDING)
QUALIFY title_count >= 5
