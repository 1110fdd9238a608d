"""Size-aware join helpers that broadcast a table only if it is within the broadcast threshold."""

from pyspark.sql import DataFrame

from reelbook.storage.scratch import materialize


def can_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_filtered_subset(
    table: DataFrame, few: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``table`` to ``few``, the result of a selective filter, on a key that isn't skewed.

    The planner estimates ``few`` at its unfiltered size and would shuffle both sides.
    Materializing it exposes its actual size, so the planner broadcasts it only if it fits.
    """
    if not (can_broadcast(table) or can_broadcast(few)):
        few = materialize(few)
    return table.join(few, on, how)


def prefilter(table: DataFrame, few: DataFrame, on: list[str]) -> DataFrame:
    """Semi-join to the keys of ``few``, if they can be broadcast, to drop rows before a shuffle."""
    keys = few.select(*on)
    return table.join(keys, on, "left_semi") if can_broadcast(keys) else table
