"""Exact summary statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from reelbook.operators.ordering import with_running_totals


def summary_statistics(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``count``, ``mean``, ``median``, ``std_pop`` and ``std_sample`` per key.

    Nulls in ``value_col`` are ignored, and ``std_sample`` is null for a single value. The median
    uses cumulative counts, since Spark's exact median holds a group's values in one task's memory.
    """
    value = col(value_col).cast("double")
    histogram_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("rows"))
        .withColumn("amount", value * col("rows"))
    )
    count = col("rows_total")
    mean = col("amount_total") / count
    doubled_rank = 2 * col("rows_so_far")
    agg_df = (
        with_running_totals(histogram_df, keys, value_col, ["rows", "amount"])
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("count"),
            F.max(mean).alias("mean"),
            F.min(when(doubled_rank >= count, value)).alias("lower_middle"),
            F.min(when(doubled_rank > count, value)).alias("upper_middle"),
            when(F.count("*") == 1, 0.0)
            .otherwise(F.sum(col("rows") * (value - mean) ** 2))
            .alias("squares"),
        )
    )
    return agg_df.select(
        *keys,
        "count",
        "mean",
        (col("lower_middle") / 2 + col("upper_middle") / 2).alias("median"),
        sqrt(try_divide("squares", "count")).alias("std_pop"),
        sqrt(try_divide("squares", col("count") - 1)).alias("std_sample"),
    )
