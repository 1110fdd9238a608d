-- uses: title_genres
WITH taken AS (
    SELECT * FROM title_genres
    WHERE title_type IN ('movie', 'tvSeries') AND start_year BETWEEN 1900 AND 2029
),
years AS (SELECT start_year, count(DISTINCT tconst) AS year_titles FROM taken GROUP BY ALL),
counts AS (SELECT start_year, genre, count(*) AS titles FROM taken GROUP BY ALL)
SELECT
    counts.*, counts.titles / year_titles AS year_share,
    counts.titles - coalesce(earlier.titles, 0) AS growth
FROM counts
JOIN years USING (start_year)
LEFT JOIN counts earlier
    ON earlier.genre = counts.genre AND earlier.start_year = counts.start_year - 1
