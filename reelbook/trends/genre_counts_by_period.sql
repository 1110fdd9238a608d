-- uses: title_genres
SELECT
    title_type, genre,
    count(*) FILTER (start_year < 1990) AS before_1990,
    count(*) FILTER (start_year BETWEEN 1990 AND 2000) AS in_1990_2000,
    count(*) FILTER (start_year BETWEEN 2001 AND 2009) AS in_2001_2009,
    count(*) FILTER (start_year BETWEEN 2010 AND 2020) AS in_2010_2020,
    count(*) FILTER (start_year > 2020) AS after_2020,
    count(*) FILTER (start_year IS NULL) AS undated,
    in_2010_2020 - in_1990_2000 AS growth
FROM title_genres
GROUP BY title_type, genre
