"""Job entry points that compute the timing summaries from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.sources.tables import read_timings
from reelbook.timings import summaries


def trial_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and standard deviations of elapsed time per run, variant and task."""
    return summaries.trial_statistics(read_timings(spark, data_dir))


def variant_runtime_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rewrite's runtime reduction relative to the baseline for each logged run."""
    return summaries.variant_runtime_comparison(read_timings(spark, data_dir))


def task_speedups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rewrite's speedup and Welch's t-statistic per run and task."""
    return summaries.task_speedups(read_timings(spark, data_dir))
