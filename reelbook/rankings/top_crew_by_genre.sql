-- uses: title_genres, role_credits
WITH people AS (
    SELECT
        genre, crew_role, nconst, primary_name, count(*) AS film_count,
        sum((average_rating * 10)::BIGINT) / (10 * count(*)) AS avg_rating
    FROM title_genres
    JOIN title_ratings USING (tconst)
    JOIN role_credits USING (tconst)
    JOIN name_basics USING (nconst)
    WHERE num_votes >= 10000 AND average_rating > 8.5 AND primary_name IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT
    genre, crew_role,
    row_number() OVER (
        PARTITION BY genre, crew_role ORDER BY avg_rating DESC, primary_name, nconst
    )::INTEGER AS place,
    nconst, primary_name, film_count, avg_rating
FROM people
QUALIFY place <= 10
