-- The genres with enough titles in a decade, with their places with and without shared ties.
-- uses: genre_decade_ratings
SELECT
    *,
    row_number() OVER (PARTITION BY decade ORDER BY weighted_avg DESC NULLS LAST, genre)::INTEGER
        AS place,
    rank() OVER (PARTITION BY decade ORDER BY weighted_avg DESC NULLS LAST) AS shared_place
FROM genre_decade_ratings
WHERE title_count >= 5
