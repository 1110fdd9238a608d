"""Row numbers and running totals over sequences that are too long for one task.

A window processes a whole group in one task. These operators split the sequence into consecutive
blocks, process the blocks in parallel and offset each by the total of the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import IntegerType

from reelbook.operators.combine import null_safe_join, sum_by
from reelbook.storage.scratch import materialize

BLOCK_COLUMN = "_block"

# A 32-bit value falls into one of 2**16 blocks of 2**16 values each.
_INT_BLOCK_BITS = 16


def assign_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` into blocks of similar size, numbered in ``BLOCK_COLUMN``.

    The result is materialized because the range boundaries are sampled and could change if the
    DataFrame were recomputed.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number in the given order as the long column ``output_col``."""
    sorted_df = df.orderBy(*order).withColumn(BLOCK_COLUMN, spark_partition_id())
    return with_presorted_row_number(sorted_df, [BLOCK_COLUMN], output_col).drop(
        BLOCK_COLUMN
    )


def with_presorted_row_number(
    df: DataFrame, block_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number to presorted rows without sorting them again.

    The rows of a block must be contiguous in one partition, and ``block_cols`` must define the
    block order. Only one row per block passes through a single task.
    """
    with_positions = materialize(
        df.withColumn("_position", monotonically_increasing_id())
    )
    block_stats = with_positions.groupBy(*block_cols).agg(
        count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    last_row_number = F.sum("_rows").over(Window.orderBy(*block_cols))
    offsets = materialize(
        block_stats.select(
            *block_cols, (last_row_number - col("_last")).alias("_shift")
        )
    )
    row_number = col("_position") + col("_shift")
    return with_positions.join(offsets, list(block_cols)).select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_totals(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_so_far`` and ``<amount>_total`` for each column in ``amount_cols``.

    ``histogram`` has one row per key and non-null ``value_col``. Within a key, ``_so_far`` is the
    running total up to and including this value, and ``_total`` is the sum of all rows. Null keys
    also form groups.
    """
    if histogram.schema[value_col].dataType == IntegerType():
        with_blocks = histogram.withColumn(
            BLOCK_COLUMN, shiftright(value_col, _INT_BLOCK_BITS)
        )
    else:
        with_blocks = assign_range_blocks(histogram, [*keys, value_col])
    block_keys = [*keys, BLOCK_COLUMN]

    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = sum_by(
        with_blocks.select(*block_keys, *amount_cols), block_keys
    ).select(
        *block_keys,
        *(
            F.sum(name).over(preceding_window).alias(f"_{name}_before")
            for name in amount_cols
        ),
        *(F.sum(name).over(key_window).alias(f"{name}_total") for name in amount_cols),
    )

    block_window = Window.partitionBy(*block_keys).orderBy(value_col)
    running_totals = [
        (zeroifnull(f"_{name}_before") + F.sum(name).over(block_window)).alias(
            f"{name}_so_far"
        )
        for name in amount_cols
    ]
    return null_safe_join(with_blocks, block_offsets, block_keys).select(
        *histogram.columns, *running_totals, *(f"{name}_total" for name in amount_cols)
    )
