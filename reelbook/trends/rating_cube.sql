-- uses: title_genres
WITH members AS (
    SELECT tconst, title_type, decade, genre
    FROM title_genres
    WHERE title_type IS NOT NULL AND start_year BETWEEN 1900 AND 2029
    GROUP BY tconst, CUBE (title_type, decade, genre)
)
SELECT
    title_type, decade, genre, count(*) AS titles, count(num_votes) AS rated_titles,
    coalesce(sum(num_votes), 0)::BIGINT AS total_votes,
    sum((average_rating * 10)::BIGINT * num_votes) / nullif(10 * sum(num_votes), 0) AS weighted_avg
FROM members LEFT JOIN title_ratings USING (tconst)
GROUP BY ALL
