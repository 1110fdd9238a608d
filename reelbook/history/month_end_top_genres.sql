-- uses: month_end_ratings, title_genres
WITH genres AS (
    SELECT
        month_start, decade, genre, count(*) AS title_count,
        sum((average_rating * 10)::BIGINT * num_votes) / nullif(10 * sum(num_votes), 0)
            AS weighted_avg
    FROM title_genres JOIN month_end_ratings USING (tconst)
    WHERE start_year BETWEEN 1900 AND 2029
    GROUP BY month_start, decade, genre
    HAVING count(*) >= 5
)
SELECT
    month_start, decade,
    row_number() OVER (
        PARTITION BY month_start, decade ORDER BY weighted_avg DESC NULLS LAST, genre
    )::INTEGER AS place,
    genre, title_count, weighted_avg
FROM genres
QUALIFY place <= 3
