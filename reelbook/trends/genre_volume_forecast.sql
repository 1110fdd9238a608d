-- uses: title_genres
WITH counts AS (
    SELECT genre, start_year, count(*) AS titles
    FROM title_genres
    WHERE title_type IN ('movie', 'tvSeries')
    GROUP BY ALL
),
grid AS (
    SELECT genre, unnest(range(1990, 2026)) AS start_year
    FROM (SELECT DISTINCT genre FROM counts WHERE start_year BETWEEN 1990 AND 2020)
),
filled AS (
    SELECT genre, start_year, coalesce(titles, 0) AS titles
    FROM grid LEFT JOIN counts USING (genre, start_year)
),
lines AS (
    SELECT genre, regr_slope(titles, start_year) AS gain, regr_intercept(titles, start_year) AS base
    FROM filled
    WHERE start_year <= 2020
    GROUP BY genre
)
SELECT
    genre, start_year::INTEGER AS forecast_year,
    CASE WHEN abs(gain) > 1e-9 THEN gain ELSE 0 END AS slope,
    CASE WHEN base + gain * start_year > 1e-9 THEN base + gain * start_year ELSE 0 END
        AS forecast_titles,
    titles AS actual_titles
FROM lines JOIN filled USING (genre)
WHERE start_year > 2020
