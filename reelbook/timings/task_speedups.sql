WITH samples AS (
    SELECT
        run_id, variant_name, task_name, avg(elapsed_ms) AS mean_ms,
        var_samp(elapsed_ms) / count(*) AS variance_of_mean
    FROM task_timings
    WHERE trial_no >= 1 AND isfinite(elapsed_ms)
    GROUP BY ALL
)
SELECT
    run_id, task_name, b.mean_ms AS baseline_ms, r.mean_ms AS rewrite_ms,
    b.mean_ms / nullif(r.mean_ms, 0) AS speedup,
    (b.mean_ms - r.mean_ms) / nullif(sqrt(b.variance_of_mean + r.variance_of_mean), 0) AS t_score
FROM samples b JOIN samples r USING (run_id, task_name)
WHERE b.variant_name = 'baseline' AND r.variant_name = 'rewrite'
