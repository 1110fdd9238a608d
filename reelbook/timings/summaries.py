"""Summary statistics over the timings log."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from reelbook.operators.statistics import summary_statistics


def filter_valid_trials(timings: DataFrame) -> DataFrame:
    """Drop warm-up trials, failed trials and trials without a finite elapsed time."""
    return timings.filter((col("trial_no") >= 1) & (F.abs("elapsed_ms") < math.inf))


def trial_statistics(timings: DataFrame, min_trials: int = 2) -> DataFrame:
    """Compute mean, exact median, and population and sample stddev per run, variant and task."""
    keys = ["run_id", "variant_name", "task_name"]
    stat_names = ("mean", "median", "std_pop", "std_sample")
    return (
        summary_statistics(filter_valid_trials(timings), keys, "elapsed_ms")
        .withColumnsRenamed(
            {"count": "trials", **{name: f"{name}_ms" for name in stat_names}}
        )
        .filter(col("trials") >= min_trials)
    )


def variant_runtime_comparison(
    timings: DataFrame, baseline: str = "baseline", rewrite: str = "rewrite"
) -> DataFrame:
    """Compare summed mean task times per run, over the tasks that both variants completed."""
    return (
        _compare_task_timings(timings, baseline, rewrite)
        .groupBy("run_id")
        .agg(
            count("*").alias("tasks"),
            F.sum("baseline_ms").alias("baseline_ms"),
            F.sum("rewrite_ms").alias("rewrite_ms"),
        )
        .withColumn("reduction_pct", try_divide(100 * _time_saved(), "baseline_ms"))
    )


def task_speedups(
    timings: DataFrame, baseline: str = "baseline", rewrite: str = "rewrite"
) -> DataFrame:
    """Compute the rewrite's speedup over the baseline and a t-statistic per run and task.

    ``t_score`` is Welch's t-statistic: the time saved divided by its standard error. It is null
    unless both variants have at least two trials and the standard error is nonzero.
    """
    standard_error = sqrt(col("baseline_variance") + col("rewrite_variance"))
    return _compare_task_timings(timings, baseline, rewrite).select(
        "run_id",
        "task_name",
        "baseline_ms",
        "rewrite_ms",
        try_divide("baseline_ms", "rewrite_ms").alias("speedup"),
        try_divide(_time_saved(), standard_error).alias("t_score"),
    )


def _compare_task_timings(timings: DataFrame, baseline: str, rewrite: str) -> DataFrame:
    """Compute each variant's mean time and the variance of that mean per run and task.

    Only tasks that both variants completed in the run are included.
    """
    aggregations = []
    for prefix, variant in (("baseline", baseline), ("rewrite", rewrite)):
        elapsed = when(col("variant_name") == variant, col("elapsed_ms"))
        variance = try_divide(var_samp(elapsed), count(elapsed))
        aggregations += [
            avg(elapsed).alias(f"{prefix}_ms"),
            variance.alias(f"{prefix}_variance"),
        ]
    return (
        filter_valid_trials(timings)
        .filter(col("variant_name").isin(baseline, rewrite))
        .groupBy("run_id", "task_name")
        .agg(*aggregations)
        .filter(isnotnull("baseline_ms") & isnotnull("rewrite_ms"))
    )


def _time_saved() -> Column:
    return col("baseline_ms") - col("rewrite_ms")
