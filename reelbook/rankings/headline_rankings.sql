-- The four headline rankings as one table.
-- uses: genre_growth, top_genres_by_decade, top_directors, prolific_crew
SELECT
    'genre_growth' AS analysis, NULL::INTEGER AS decade, place, genre AS item,
    NULL::VARCHAR AS primary_name, growth::DOUBLE AS score
FROM genre_growth
UNION ALL
SELECT 'top_genres_by_decade', decade, place, genre, NULL, weighted_avg FROM top_genres_by_decade
UNION ALL
SELECT 'top_directors', NULL, place, nconst, primary_name, avg_rating FROM top_directors
UNION ALL
SELECT 'prolific_crew', NULL, place, nconst, primary_name, contributions FROM prolific_crew
