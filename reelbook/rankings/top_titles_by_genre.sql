-- uses: title_genres
SELECT
    title_type, genre,
    row_number() OVER (
        PARTITION BY title_type, genre ORDER BY average_rating DESC, num_votes DESC, tconst
    )::INTEGER AS place,
    tconst, primary_title, average_rating, num_votes
FROM title_genres JOIN title_ratings USING (tconst)
WHERE title_type IS NOT NULL AND num_votes >= 10000
QUALIFY place <= 10
