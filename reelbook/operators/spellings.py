"""Fuzzy matching of strings that differ by a single edit, without pairwise comparison.

A string's *deletion variants* are the string itself and each of its single-character deletions. Two
strings share a variant if they differ by one deletion, insertion, substitution or transposition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    octet_length,
    overlay,
    sequence,
    shiftright,
    substr,
    when,
    xxhash64,
)

from reelbook.operators.skew import HotKeys, hot_key_rows, join_group_aggregates
from reelbook.storage.scratch import materialize, save


def with_shared_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Return each row once per deletion variant that it shares with other rows.

    Variants are generated once per distinct string, so a frequent string with no near matches gets
    one variant per row rather than one per character. Adds ``spelling`` (the variant's hash),
    ``bearers`` (the number of rows sharing it), ``is_whole`` (whether it is the original string)
    and ``spelling_bytes`` (its length in UTF-8).
    """
    text_counts = save(
        df.filter(col(text_col) != "").groupBy(text_col).count(), most=F.max("count")
    )
    shared_variants_df = join_group_aggregates(
        _generate_deletion_variants(text_counts.rows, text_col),
        ["spelling"],
        F.sum("count").alias("bearers"),
        ((count("*") > 1) | bool_or("is_whole")).alias("is_needed"),
        having=col("is_needed") & (col("bearers") > 1),
    )
    hot_keys = HotKeys(
        text_counts.rows.withColumn("_text_hash", xxhash64(text_col)),
        ["_text_hash"],
        weight="count",
        largest=text_counts.measures["most"],
    )
    lookup_df = materialize(shared_variants_df.drop("count", "is_needed"))
    return hot_keys.join(
        df.withColumn("_text_hash", xxhash64(text_col)), lookup_df
    ).drop("_text_hash")


def variant_blocking_key(variants_df: DataFrame) -> Column:
    """Return a compact blocking key for a shared ``spelling``. Odd values indicate hot keys."""
    is_hot = col("bearers") > hot_key_rows(variants_df.sparkSession)
    return 2 * shiftright("spelling", 33).cast("int") + is_hot.cast("int")


def explode_candidate_blocking_keys(
    df: DataFrame, key: str, is_hot: Column, num_partitions: int
) -> DataFrame:
    """Explode ``marks`` to distinct rows per blocking key (``mark``) that may repeat in ``key``.

    Each row is shuffled once, regardless of its number of blocking keys. Only rows matching
    ``is_hot`` are also partitioned by blocking key. If the blocking key is hot too, the row is
    salted and bypasses the count filter, so that no task receives a large group.
    """
    block_key = col("_part")
    is_hot_block = coalesce(block_key % 2 != 0, lit(False))
    matching_keys = when(
        block_key.isNotNull(), F.filter("marks", lambda x: x == block_key)
    )
    partition_cols = [key, "_part", "_salt"]
    other_cols = [name for name in df.columns if name != "marks"]
    return (
        df.withColumn("_part", explode_outer(when(is_hot, array_distinct("marks"))))
        .withColumn("marks", matching_keys.otherwise(col("marks")))
        .withColumn("_salt", when(is_hot_block, F.hash(*other_cols)))
        .repartition(num_partitions, *partition_cols)
        .distinct()
        .select(*other_cols, "_part", "_salt", explode("marks").alias("mark"))
        .withColumn(
            "_met", count("*").over(Window.partitionBy(*partition_cols, "mark"))
        )
        .filter(is_hot_block | (col("_met") > 1))
        .distinct()
        .select(*other_cols, "mark")
    )


def _generate_deletion_variants(text_counts_df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per distinct variant of each string. Position 0 is the original string."""
    length = F.length(text_col)
    position = col("position")
    one = lit(1)
    positions = sequence(lit(0), length)
    is_repeated_char = substr(text_col, position, one) == substr(
        text_col, position - 1, one
    )
    deletion = when(position > 0, overlay(text_col, lit(""), position, one))
    variant = deletion.otherwise(col(text_col))
    return (
        text_counts_df.withColumn("position", explode(positions))
        .filter((position <= 1) | ~is_repeated_char)
        .select(
            xxhash64(text_col).alias("_text_hash"),
            xxhash64(variant).alias("spelling"),
            octet_length(variant).alias("spelling_bytes"),
            (position == 0).alias("is_whole"),
            "count",
        )
    )
