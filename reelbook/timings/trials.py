"""Benchmark the headline rankings, producing rows in the timings log schema."""

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reelbook.rankings.report import HEADLINE_RANKINGS
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import TIMINGS_SCHEMA


def time_rankings(
    spark: SparkSession,
    catalogue: Catalogue,
    n_trials: int,
    run_id: int,
    variant_name: str,
) -> DataFrame:
    """Time each ranking once as a warm-up (trial 0) and then ``n_trials`` more times.

    Use the same ``run_id`` for two variants to compare them with ``variant_runtime_comparison``.
    """
    timings = []
    for trial_no in range(n_trials + 1):
        for task_name, ranking in HEADLINE_RANKINGS.items():
            timing_id = time.time_ns()
            started_at = datetime.now(timezone.utc).replace(tzinfo=None)
            start = time.perf_counter()
            ranking(catalogue).write.format("noop").mode("append").save()
            elapsed_ms = 1000 * (time.perf_counter() - start)
            timings.append(
                (
                    timing_id,
                    run_id,
                    variant_name,
                    task_name,
                    trial_no,
                    started_at,
                    elapsed_ms,
                )
            )
    return spark.createDataFrame(timings, TIMINGS_SCHEMA)
