-- uses: title_genres
SELECT
    tconst, genre,
    row_number() OVER (
        PARTITION BY tconst ORDER BY list_position(string_split(genres, ','), genre)
    )::INTEGER AS genre_no,
    count(*) OVER (PARTITION BY tconst)::INTEGER AS genre_count
FROM title_genres
