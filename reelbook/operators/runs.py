"""Find runs of equal values (gaps and islands) in sequences that are too long for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from reelbook.operators.ordering import BLOCK_COLUMN, assign_range_blocks


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same key and ``value_col``.

    ``order`` must be unique within a key; null counts as a value. A run has a ``length`` and three
    structs of the remaining columns: its ``first`` row, its ``last`` row, and the ``next`` row
    after it, which is null for a key's final run.

    Runs are found within evenly sized blocks. Only a block's first and last runs can cross a block
    boundary, so only those are regrouped by key and merged.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order, value_col)]
    row = struct(*order, *other_cols)
    single_row_runs = assign_range_blocks(df, [*keys, *order]).select(
        *keys,
        BLOCK_COLUMN,
        value_col,
        lit(1).alias("length"),
        row.alias("first"),
        row.alias("last"),
        when(lit(False), row).alias("next"),
    )
    block_runs = _join_up(single_row_runs, [*keys, BLOCK_COLUMN], order, value_col)
    is_interior = (col("_offset") > 0) & isnotnull("next")
    with_merge_key = block_runs.withColumn("_apart", when(is_interior, col("first")))
    return _join_up(with_merge_key, [*keys, "_apart"], order, value_col).drop(
        "_apart", "_offset"
    )


def _join_up(
    runs: DataFrame, partition_cols: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Merge adjacent runs with the same value, unless another row is known to lie between them.

    Only runs that start or end a merged run are kept, and each end finds its start with ``lag``.
    """
    window = Window.partitionBy(*partition_cols).orderBy(
        *(f"first.{name}" for name in order)
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_open = isnull("next")
    next_row = lead("first").over(window)
    matches_previous = lag(value_col).over(window).eqNullSafe(col(value_col))
    matches_next = lead(value_col).over(window).eqNullSafe(col(value_col))
    boundaries = runs.withColumns(
        {
            "_starts": ~(lag(is_open, default=False).over(window) & matches_previous),
            "_ends": ~(is_open & next_row.isNotNull() & matches_next),
            "_through": F.sum("length").over(cumulative_window),
            "next": coalesce("next", next_row),
        }
    ).filter("_starts OR _ends")

    current_start = struct("first", (col("_through") - col("length")).alias("_offset"))
    merged_start = when(col("_starts"), current_start).otherwise(
        lag(current_start).over(window)
    )
    length = (col("_through") - col("_start._offset")).alias("length")
    return (
        boundaries.withColumn("_start", merged_start)
        .filter("_ends")
        .select(
            *partition_cols,
            value_col,
            length,
            "_start.first",
            "last",
            "next",
            "_start._offset",
        )
    )
