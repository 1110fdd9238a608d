-- uses: genre_decade_ratings, upserted_genre_decade_ratings
SELECT merged.*, earlier.weighted_avg AS previous_avg
FROM upserted_genre_decade_ratings merged
LEFT JOIN genre_decade_ratings earlier USING (decade, genre)
