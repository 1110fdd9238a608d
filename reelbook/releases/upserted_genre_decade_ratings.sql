-- uses: upsert_title_ratings as title_ratings, genre_decade_ratings
SELECT * FROM genre_decade_ratings
