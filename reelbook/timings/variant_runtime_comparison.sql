WITH means AS (
    SELECT run_id, variant_name, task_name, avg(elapsed_ms) AS mean_ms
    FROM task_timings
    WHERE trial_no >= 1 AND isfinite(elapsed_ms)
    GROUP BY ALL
)
SELECT
    run_id, count(*) AS tasks, sum(b.mean_ms) AS baseline_ms, sum(r.mean_ms) AS rewrite_ms,
    100 * (baseline_ms - rewrite_ms) / nullif(baseline_ms, 0) AS reduction_pct
FROM means b JOIN means r USING (run_id, task_name)
WHERE b.variant_name = 'baseline' AND r.variant_name = 'rewrite'
GROUP BY run_id
