WITH films AS (
    SELECT
        min_votes, rating_above::DECIMAL(3, 1) AS rating_above,
        unnest(string_split(directors, ',')) AS nconst, (average_rating * 10)::BIGINT AS tenths
    FROM title_crew
    JOIN title_ratings USING (tconst)
    JOIN (VALUES (1000), (10000), (100000)) AS v (min_votes) ON num_votes >= min_votes
    JOIN (VALUES (8.0), (8.4), (8.5), (9.0)) AS r (rating_above) ON average_rating > rating_above
),
directors AS (
    SELECT
        min_votes, rating_above, nconst, primary_name,
        count(*) AS film_count, sum(tenths) / (10 * count(*)) AS avg_rating
    FROM films JOIN name_basics USING (nconst)
    WHERE nconst <> '' AND primary_name IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT
    min_votes, rating_above,
    row_number() OVER (
        PARTITION BY min_votes, rating_above ORDER BY avg_rating DESC, primary_name, nconst
    )::INTEGER AS place,
    nconst, primary_name, film_count, avg_rating
FROM directors
QUALIFY place <= 10
