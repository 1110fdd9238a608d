-- uses: title_genres
SELECT
    title_type, genre, count(*) AS titles, avg(runtime_minutes) AS mean_minutes,
    median(runtime_minutes::DOUBLE) AS median_minutes, stddev_pop(runtime_minutes) AS std_pop,
    stddev_samp(runtime_minutes) AS std_sample
FROM title_genres
WHERE runtime_minutes > 0
GROUP BY ALL
