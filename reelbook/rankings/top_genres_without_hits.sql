-- uses: title_genres, ranked_genre_decades
WITH titles AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY decade, genre ORDER BY num_votes DESC, tconst) = 1 AS is_hit
    FROM title_genres JOIN title_ratings USING (tconst)
    WHERE start_year BETWEEN 1900 AND 2029
),
rest AS (
    SELECT
        decade, genre, any_value(tconst) FILTER (is_hit) AS hit_tconst,
        sum((average_rating * 10)::BIGINT * num_votes) FILTER (NOT is_hit)
            / nullif(10 * sum(num_votes) FILTER (NOT is_hit), 0) AS avg_without_hit
    FROM titles
    GROUP BY decade, genre
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY decade ORDER BY avg_without_hit DESC NULLS LAST, genre)
            AS other_place
    FROM ranked_genre_decades JOIN rest USING (decade, genre)
)
SELECT
    decade, genre, hit_tconst, weighted_avg, avg_without_hit,
    CASE WHEN place <= 3 THEN place END AS place,
    CASE WHEN other_place <= 3 THEN other_place::INTEGER END AS place_without_hit
FROM ranked
WHERE ranked.place <= 3 OR other_place <= 3
