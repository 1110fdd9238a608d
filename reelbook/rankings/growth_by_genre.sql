-- Every genre's titles in both periods, in order of growth.
-- uses: title_genres
SELECT CAST(row_number() OVER (ORDER BY growth DESC, genre) AS INTEGER) AS place, *
FROM (
    SELECT
        genre,
        count(*) FILTER (start_year BETWEEN 1990 AND 2000) AS earlier_titles,
        count(*) FILTER (start_year BETWEEN 2010 AND 2020) AS later_titles,
        later_titles - earlier_titles AS growth
    FROM title_genres
    WHERE title_type IN ('movie', 'tvSeries')
    GROUP BY genre
)
WHERE earlier_titles + later_titles > 0
