"""Connected components by iterative graph contraction."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from reelbook.operators.skew import HotKeys, join_group_aggregates
from reelbook.storage.scratch import MaterializedTable, materialize, save

logger = logging.getLogger(__name__)

# A large cluster has a low hash, so reusing a seed for a few passes lets it absorb its neighbours.
_PASSES_PER_HASH = 4


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge ``a``, ``b`` in both directions, preserving other columns."""
    reverse = struct(col("b").alias("a"), col("a").alias("b"))
    other_cols = [name for name in edges.columns if name not in ("a", "b")]
    return edges.select(inline(array(struct("a", "b"), reverse)), *other_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``a``, ``b`` with its ``component`` and component ``size``.

    A component is identified by its smallest node. Each pass assigns every node to the lowest-hash
    node in its neighbourhood and keeps only the edges between the resulting clusters. Each new hash
    shrinks the graph by a constant factor, so even a long path takes O(log n) passes.
    """
    remaining = save(_normalize_edges(edges))
    levels: list[MaterializedTable] = []
    while remaining.count or not levels:
        logger.info("pass %d: %d links left", len(levels), remaining.count)
        levels.append(
            _choose_centres(remaining.rows, seed=len(levels) // _PASSES_PER_HASH)
        )
        contracted = save(_contract_edges(remaining.rows, levels[-1]))
        remaining.discard()
        remaining = contracted

    roots = levels[-1].rows.select("node", "centre")
    for level in reversed(levels[:-1]):
        hot_keys = HotKeys(
            level.rows, ["centre"], largest=level.measures["largest_degree"] + 1
        )
        with_roots = hot_keys.join(level.rows, roots.toDF("centre", "root"), "left")
        roots = with_roots.select("node", coalesce("root", "centre").alias("centre"))
    return join_group_aggregates(
        materialize(roots),
        ["centre"],
        F.min("node").alias("component"),
        count("*").alias("size"),
    ).drop("centre")


def _choose_centres(edges: DataFrame, seed: int) -> MaterializedTable:
    hash_a = xxhash64("a", lit(seed))
    hash_b = xxhash64("b", lit(seed))
    lower_hash_node = when(hash_b < hash_a, col("b")).otherwise(col("a"))
    centres = (
        add_reverse_edges(edges)
        .groupBy(col("a").alias("node"))
        .agg(
            min_by(lower_hash_node, least(hash_a, hash_b)).alias("centre"),
            count("*").alias("degree"),
        )
    )
    return save(centres, largest_degree=F.max("degree"))


def _contract_edges(edges: DataFrame, centres: MaterializedTable) -> DataFrame:
    hot_keys = HotKeys(
        centres.rows, ["node"], "degree", centres.measures["largest_degree"]
    )
    for endpoint in ("a", "b"):
        lookup = centres.rows.select(col("node").alias(endpoint), "centre")
        edges = (
            hot_keys.join(edges, lookup, on=[endpoint])
            .drop(endpoint)
            .withColumnRenamed("centre", endpoint)
        )
    return _normalize_edges(edges.filter(col("a") != col("b")))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
