WITH films AS (
    SELECT unnest(string_split(directors, ',')) AS nconst, (average_rating * 10)::BIGINT AS tenths
    FROM title_crew JOIN title_ratings USING (tconst)
    WHERE num_votes >= 10000 AND average_rating > 8.5
),
directors AS (
    SELECT nconst, primary_name, count(*) AS film_count, sum(tenths) / (10 * count(*)) AS avg_rating
    FROM films JOIN name_basics USING (nconst)
    WHERE nconst <> '' AND primary_name IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT row_number() OVER (ORDER BY avg_rating DESC, primary_name, nconst)::INTEGER AS place, *
FROM directors
QUALIFY place <= 10
