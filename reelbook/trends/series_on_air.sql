-- uses: title_genres
SELECT
    genre, air_year::INTEGER AS air_year, count(*) AS running_series,
    count(*) FILTER (air_year = start_year) AS new_series
FROM title_genres
JOIN range(1900, 2030) AS years (air_year)
    ON air_year = start_year OR air_year BETWEEN start_year AND coalesce(end_year, 2029)
WHERE title_type = 'tvSeries' AND start_year BETWEEN 1900 AND 2029
GROUP BY ALL
