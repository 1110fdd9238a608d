-- uses: ranked_genre_decades
SELECT decade, list({'genre': genre, 'weighted_avg': weighted_avg} ORDER BY place) AS top_genres
FROM ranked_genre_decades
WHERE shared_place <= 3
GROUP BY decade
