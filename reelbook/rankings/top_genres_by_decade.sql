-- uses: ranked_genre_decades
SELECT decade, place, genre, weighted_avg FROM ranked_genre_decades WHERE place <= 3
