-- uses: stream_latest_ratings as title_ratings, ranked_genre_decades
SELECT decade, place, genre, title_count, weighted_avg FROM ranked_genre_decades WHERE place <= 3
