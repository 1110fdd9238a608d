"""Skew-resistant joins using key salting.

Adaptive query execution (AQE) only handles skewed joins for certain plan shapes and above its size
thresholds. These joins salt hot keys explicitly and leave all other keys unsalted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelbook.operators.sizing import can_broadcast
from reelbook.storage.scratch import save

HOT_KEY_SETTING = "spark.reelbook.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 10_000

# Caps the broadcast hot key table, which has two numeric columns. A key that misses the cut is no
# larger than this many other keys, so it holds at most 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SPLITS = 8192

# Many-to-many joins split a hot key into tiles of roughly this many rows per side.
_TILE_ROWS = 512

# Number of narrow rows a task can sort or aggregate without spilling to disk.
_ROWS_PER_TASK = 1_000_000


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold above which a key is split across tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count for ``num_rows``, no lower than the session's shuffle partitions."""
    return max(get_shuffle_partitions(spark), num_rows // _ROWS_PER_TASK)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return key values whose row count exceeds ``hot_key_rows`` or the average partition size.

    Only a fixed-size sketch per task is shuffled. It yields at most ``_MAX_HOT_KEYS`` values and
    may miss keys with under 0.05% of the rows, so use it only for routing, never for correctness.
    """
    spark = df.sparkSession
    max_keys = lit(_MAX_HOT_KEYS)
    top_k = call_function("approx_top_k", key, max_keys, max_keys)
    threshold = least(
        count("*") / get_shuffle_partitions(spark), lit(hot_key_rows(spark))
    )
    hot_keys_df = (
        df.agg(top_k.alias("frequent"), threshold.alias("limit"))
        .select("limit", inline("frequent").alias("value", "size"))
        .filter(col("size") > col("limit"))
    )
    return [row.value for row in hot_keys_df.collect()]


@dataclass
class HotKeys:
    """Lazily detects and caches the most frequent ``keys`` in ``rows`` for salting joins.

    Hot keys only affect partitioning, never the join result. If ``rows`` is pre-aggregated,
    ``weight`` names its count column. ``largest`` is a known upper bound on the rows per key;
    if it is low enough, the counting pass is skipped.
    """

    PART: ClassVar[str] = "_part"

    rows: DataFrame
    keys: Sequence[str]
    weight: str | None = None
    largest: int | None = None
    rows_per_part: int | None = None

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        on: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join on ``keys``, or on the ``on`` columns, which must have the same types and values.

        Uses a plain join if either side is under the session's broadcast threshold. Otherwise, hot
        keys in ``df`` are salted and their ``lookup_df`` rows are replicated for each salt value.
        """
        validate_lookup_join_type(how)
        join_keys = list(on or self.keys)
        if can_broadcast(lookup_df) or can_broadcast(df):
            return df.join(lookup_df, join_keys, how)
        df, lookup_df, join_keys = self.split(df, lookup_df, join_keys)
        return df.join(lookup_df, join_keys, how).drop(self.PART)

    def split(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: list[str],
        salt_by: Column | None = None,
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both join sides and the join keys, adding the ``PART`` salt if any key is hot.

        Identical rows get the same salt, as do rows with the same key and ``salt_by``, if given.
        """
        if self.parts is None:
            return df, lookup_df, keys
        salted_df = self.deal(df, keys, self.PART, salt_by)
        replicated_df = self.copy(lookup_df, keys, self.PART)
        return salted_df, replicated_df, [*keys, self.PART]

    @cached_property
    def parts(self) -> DataFrame | None:
        """The hash and number of salt values for each hot key, or None if no key is hot."""
        rows_per_salt = self.rows_per_part or hot_key_rows(self.rows.sparkSession)
        if self.largest is not None and self.largest <= rows_per_salt:
            return None
        row_count = F.sum(self.weight) if self.weight else count("*")
        num_salts = least(ceil(col("_size") / rows_per_salt), lit(_MAX_SPLITS))
        saved_hot_keys = save(
            self.rows.groupBy(xxhash64(*self.keys).alias("_key_hash"))
            .agg(row_count.alias("_size"))
            .filter(col("_size") > rows_per_salt)
            .orderBy(desc("_size"))
            .limit(_MAX_HOT_KEYS)
            .select("_key_hash", num_salts.cast("int").alias("_parts"))
        )
        return saved_hot_keys.rows if saved_hot_keys.count else None

    def deal(
        self,
        df: DataFrame,
        keys: Sequence[str],
        salt_col: str,
        salt_by: Column | None = None,
    ) -> DataFrame:
        """Assign each row a salt, derived from a hash so that task retries are deterministic."""
        row_hash = F.hash(*df.columns) if salt_by is None else F.hash(salt_by)
        return self._with_part(df, keys, pmod(row_hash, "_parts").alias(salt_col))

    def copy(self, df: DataFrame, keys: Sequence[str], salt_col: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        all_salts = explode(sequence(lit(0), col("_parts") - 1))
        return self._with_part(df, keys, all_salts.alias(salt_col))

    def _with_part(self, df: DataFrame, keys: Sequence[str], salt: Column) -> DataFrame:
        if self.parts is None:
            return df.withColumn("_parts", lit(1)).select(*df.columns, salt)
        hashed_df = df.withColumn("_key_hash", xxhash64(*keys))
        joined_df = hashed_df.join(broadcast(self.parts), "_key_hash", "left").fillna(
            {"_parts": 1}
        )
        return joined_df.select(*df.columns, salt)


def validate_lookup_join_type(how: str) -> None:
    """Reject join types that would emit duplicates of the replicated lookup rows."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` with few rows per key.

    Unless the lookup is small, this costs one extra scan of the key columns of ``df``.
    """
    return HotKeys(df, keys).join(df, lookup_df, how)


def join_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, having: Column | None = None
) -> DataFrame:
    """Add group aggregates to each row, as a skew-safe alternative to a window aggregation.

    Only groups that satisfy ``having`` are kept. ``df`` is read twice, and null keys are dropped.
    """
    agg_df = df.groupBy(*keys).agg(count("*").alias("_rows"), *agg_exprs)
    saved = save(
        agg_df if having is None else agg_df.filter(having), largest=F.max("_rows")
    )
    hot_keys = HotKeys(
        saved.rows, keys, weight="_rows", largest=saved.measures["largest"]
    )
    return hot_keys.join(df, saved.rows.drop("_rows"))


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to spread hot keys across tasks."""
    spark = left.sparkSession
    tile_rows = min(_TILE_ROWS, hot_key_rows(spark))
    hot_left = HotKeys(left, keys, rows_per_part=tile_rows)
    hot_right = HotKeys(right, keys, rows_per_part=tile_rows)
    if hot_left.parts is None and hot_right.parts is None:
        return left.join(right, list(keys))
    salted_keys = [*keys, "_left_part", "_right_part"]
    left = hot_right.copy(hot_left.deal(left, keys, "_left_part"), keys, "_right_part")
    right = hot_left.copy(
        hot_right.deal(right, keys, "_right_part"), keys, "_left_part"
    )
    # An explicit count stops AQE from coalescing partitions with small input but large output.
    num_partitions = get_shuffle_partitions(spark)
    joined_df = left.repartition(num_partitions, *salted_keys).join(
        right.repartition(num_partitions, *salted_keys), salted_keys
    )
    return joined_df.drop("_left_part", "_right_part")
