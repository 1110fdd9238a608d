SELECT
    run_id, variant_name, task_name, count(*) AS trials, avg(elapsed_ms) AS mean_ms,
    median(elapsed_ms) AS median_ms, stddev_pop(elapsed_ms) AS std_pop_ms,
    stddev_samp(elapsed_ms) AS std_sample_ms
FROM task_timings
WHERE trial_no >= 1 AND isfinite(elapsed_ms)
GROUP BY ALL
HAVING count(*) >= 2
