"""An exact Jaccard self-join by prefix and position filtering (Xiao et al., 2008)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    zeroifnull,
)

from reelbook.operators.skew import (
    join_group_aggregates,
    salted_many_to_many_join,
    salted_join,
)
from reelbook.storage.scratch import materialize, save


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the unique pairs ``id_a``, ``id_b`` with a ``similarity`` of at least ``threshold``.

    ``sets`` has a unique ``id`` and an array of distinct ``items``. With items ordered by ascending
    frequency, two similar sets must share a prefix item: one followed by enough items in both sets
    to reach the threshold. Only prefix items are joined on, so frequent items yield few candidates.
    """
    sets_table = save(
        sets.withColumn("size", F.size("items")), smallest=zeroifnull(F.min("size"))
    )
    inverted_index = join_group_aggregates(
        sets_table.rows.select("id", "size", explode("items").alias("item")),
        ["item"],
        count("*").alias("sets"),
        having=col("sets") > 1,
    )
    # Upper bound on the overlap with another set if this is their rarest shared item.
    max_overlap = row_number().over(
        Window.partitionBy("id").orderBy(desc("sets"), desc("item"))
    )

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size_a + size_b - overlap) * threshold.numerator
        )

    size = col("size")
    min_size = lit(sets_table.measures["smallest"])
    prefixes = materialize(
        inverted_index.select("item", "id", "size", max_overlap.alias("reach")).filter(
            meets_threshold(col("reach"), size, greatest("reach", min_size))
        )
    )
    smaller_set_prefixes = prefixes.filter(meets_threshold(col("reach"), size, size))
    size_a, size_b = col("size_a"), col("size_b")
    candidates = materialize(
        salted_many_to_many_join(
            smaller_set_prefixes.toDF("item", "id_a", "size_a", "reach_a"),
            prefixes.toDF("item", "id_b", "size_b", "reach_b"),
            ["item"],
        )
        .filter((size_a < size_b) | ((size_a == size_b) & (col("id_a") < col("id_b"))))
        .filter(meets_threshold(least("reach_a", "reach_b"), size_a, size_b))
        .select("id_a", "id_b")
        .distinct()
    )

    for side in ("a", "b"):
        lookup = sets_table.rows.select(
            *(col(name).alias(f"{name}_{side}") for name in ("id", "items", "size"))
        )
        candidates = salted_join(candidates, lookup, [f"id_{side}"])
    overlap = col("shared")
    return (
        candidates.withColumn("shared", F.size(array_intersect("items_a", "items_b")))
        .filter(meets_threshold(overlap, size_a, size_b))
        .select(
            "id_a",
            "id_b",
            "shared",
            (overlap / (size_a + size_b - overlap)).alias("similarity"),
        )
    )
