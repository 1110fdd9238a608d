-- uses: title_genres
SELECT
    decade, genre, count(*) AS title_count, sum(num_votes)::BIGINT AS total_votes,
    sum((average_rating * 10)::BIGINT * num_votes) / nullif(10 * sum(num_votes), 0) AS weighted_avg
FROM title_genres JOIN title_ratings USING (tconst)
WHERE start_year BETWEEN 1900 AND 2029
GROUP BY decade, genre
