-- uses: title_genre_bridge, role_credits
WITH genre_lists AS (
    SELECT tconst, list(genre ORDER BY genre_no) AS genre_list FROM title_genre_bridge GROUP BY ALL
),
name_lists AS (
    SELECT
        tconst,
        list(primary_name ORDER BY mention) FILTER (crew_role = 'director') AS directors,
        list(primary_name ORDER BY mention) FILTER (crew_role = 'writer') AS writers
    FROM role_credits JOIN name_basics USING (nconst)
    WHERE primary_name IS NOT NULL
    GROUP BY tconst
)
SELECT
    tconst, title_type, primary_title, start_year,
    CAST(floor(start_year / 10) * 10 AS INTEGER) AS decade, average_rating, num_votes,
    coalesce(genre_list, []) AS genres, coalesce(directors, []) AS director_names,
    coalesce(writers, []) AS writer_names
FROM title_basics
LEFT JOIN title_ratings USING (tconst)
LEFT JOIN genre_lists USING (tconst)
LEFT JOIN name_lists USING (tconst)
