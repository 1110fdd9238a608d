-- uses: title_genres
WITH statuses AS (
    SELECT
        title_type,
        CASE
            WHEN start_year IS NULL THEN 'no_year'
            WHEN start_year < 1900 OR start_year > 2029 THEN 'out_of_range'
            WHEN tconst NOT IN (SELECT tconst FROM title_genres) THEN 'no_genre'
            WHEN tconst NOT IN (SELECT tconst FROM title_ratings) THEN 'unrated'
            ELSE 'usable'
        END AS status
    FROM title_basics
)
SELECT
    title_type, count(*) AS titles,
    count(*) FILTER (status = 'no_year') AS no_year,
    count(*) FILTER (status = 'out_of_range') AS out_of_range,
    count(*) FILTER (status = 'no_genre') AS no_genre,
    count(*) FILTER (status = 'unrated') AS unrated,
    count(*) FILTER (status = 'usable') AS usable
FROM statuses
GROUP BY title_type
