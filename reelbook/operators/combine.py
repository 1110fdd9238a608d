"""Helpers for DataFrame unions, joins and aggregations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, treating nulls as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions).drop(
        *aliases.values()
    )


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key.

    Uses an aggregate instead of a window, so each task shuffles one row per key, even for hot keys.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)
