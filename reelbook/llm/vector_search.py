"""Exact top-k inner product search, with cover trees over both the queries and the data.

The top level of the data tree is distributed across the cluster: every vector is assigned to the
cell of its nearest pivot, and each cell has a covering radius. A query first searches its home
shard, in the nearest cell, to get a lower bound on its kth score. It is then routed only to cells
whose upper bound reaches that score. Each task runs a dual-tree search between a block of queries
and one shard of a cell.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from reelbook.llm.arrays import lengths_to_offsets, concat_ranges
from reelbook.llm.cover_tree import NO_SCORE, DualTreeSearch, score_bound
from reelbook.llm.workers import Batches, map_batches, map_cogroups
from reelbook.operators.ranking import top_k_per_group
from reelbook.operators.skew import salted_join
from reelbook.storage.scratch import materialize, save

_MAX_CELLS = 4096
_ROWS_PER_BATCH = 512
_ROUTES_PER_BATCH = 8192
_ROUTED_SCHEMA = "shard long, row long, vec_id long, vector array<long>, floor long"
_RESULT_SCHEMA = "row long, query_id long, vec_id long, score long"


def quantize(embedding: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    all_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class _Cells:
    """Per-cell metadata. Large cells are split into several shards with globally unique ids."""

    pivots: np.ndarray
    radii: np.ndarray
    max_norms: np.ndarray
    n_shards: np.ndarray

    def shard(self, cell_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Assign each row to a shard of its cell, based on the row id."""
        return (
            lengths_to_offsets(self.n_shards)[cell_ids]
            + (row_ids + (row_ids >> 33)) % self.n_shards[cell_ids]
        )


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 8192,
    leaf_size: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Data rows with the query's own id are
    excluded, and ties go to the smaller id. Rows with a null id, vector or component are dropped.
    Shorter and empty vectors are zero-padded, and scores saturate at the 64-bit limits. Duplicate
    data rows are separate candidates, and duplicate queries each get their own results. If either
    input is empty, so is the result. Other columns are ignored.

    A task holds about ``shard_rows`` data vectors and ``block_rows`` queries, even if all vectors
    are equal. The pivots are a sample of at most 4,096 rows, which affects only performance.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = data.sparkSession
    max_width = F.max(size("vector"))
    queries, data = (
        save(_valid_vectors_with_row_ids(df), width=max_width) for df in (queries, data)
    )
    if not (queries.count and data.count):
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    width = max(queries.measures["width"], data.measures["width"], 1)

    # Size cells at half a shard on average, so that few of them need a second shard.
    n_cells = min(math.ceil(2 * data.count / shard_rows), _MAX_CELLS)
    sample = (
        data.rows.orderBy(xxhash64("vec_id", "row")).limit(n_cells).select("vector")
    )
    pivots = np.unique(_to_matrix(sample.toArrow()["vector"], width), axis=0).astype(
        np.float64
    )
    shards, cells = _shard_data(data.rows, pivots, shard_rows)
    search = partial(
        _search_shards, shards, block_rows, partial(_search_tile, width, k, leaf_size)
    )

    unbounded = queries.rows.withColumn("floor", lit(int(NO_SCORE)))
    home_matches = materialize(
        search(
            map_batches(unbounded, partial(_route_queries, cells, True), _ROUTED_SCHEMA)
        )
    )
    lower_bounds = home_matches.groupBy("row").agg(
        when(count("*") >= k, F.min("score")).alias("floor")
    )
    bounded = queries.rows.join(lower_bounds, "row", "left")
    other_matches = search(
        map_batches(bounded, partial(_route_queries, cells, False), _ROUTED_SCHEMA)
    )
    top_k = top_k_per_group(
        home_matches.union(other_matches), ["row"], [desc("score"), "vec_id"], k
    )
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _valid_vectors_with_row_ids(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return vectors.filter(is_valid).withColumn("row", monotonically_increasing_id())


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width), np.int64)
    value_mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix


def _nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (np.square(pivots).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)


def _split_batches(batches: Batches, max_rows: int) -> Batches:
    return (
        batch.slice(offset, max_rows)
        for batch in batches
        for offset in range(0, len(batch), max_rows)
    )


def _shard_data(
    data: DataFrame, pivots: np.ndarray, shard_rows: int
) -> tuple[DataFrame, Broadcast]:
    """Return the data with a ``shard`` assigned to each row, and the broadcast cell metadata."""
    sc = data.sparkSession.sparkContext
    broadcast_pivots = sc.broadcast(pivots)

    def assign_cells(batches: Batches) -> Batches:
        pivots = broadcast_pivots.value
        for batch in _split_batches(batches, _ROWS_PER_BATCH):
            points = _to_matrix(batch["vector"], pivots.shape[1]).astype(np.float64)
            cell_ids = _nearest_pivots(points, pivots)
            norms = [
                np.linalg.norm(vectors, axis=1)
                for vectors in (points - pivots[cell_ids], points)
            ]
            names = [*batch.schema.names, "cell", "distance", "norm"]
            yield pa.record_batch([*batch.columns, cell_ids, *norms], names)

    schema = f"{data.schema.toDDL()}, cell long, distance double, norm double"
    assigned = materialize(map_batches(data, assign_cells, schema))
    cell_stats = assigned.groupBy("cell").agg(
        F.max("distance"), F.max("norm"), count("*")
    )
    nonempty_cells, radii, max_norms, sizes = map(
        np.array, zip(*sorted(cell_stats.collect()))
    )
    cells = sc.broadcast(
        _Cells(pivots[nonempty_cells], radii, max_norms, -(-sizes // shard_rows))
    )

    def assign_shards(batches: Batches) -> Batches:
        for batch in batches:
            cell_ids = nonempty_cells.searchsorted(batch["cell"].to_numpy())
            shard_ids = cells.value.shard(cell_ids, batch["row"].to_numpy())
            yield batch.select(["vec_id", "vector"]).append_column(
                "shard", pa.array(shard_ids)
            )

    return (
        map_batches(
            assigned, assign_shards, "vec_id long, vector array<long>, shard long"
        ),
        cells,
    )


def _route_queries(shared_cells: Broadcast, to_home: bool, batches: Batches) -> Batches:
    """Route each query to its home shard, or to all others whose score bound reaches ``floor``."""
    cells = shared_cells.value
    shard_offsets = lengths_to_offsets(cells.n_shards)
    for batch in _split_batches(
        batches, max(1, _ROUTES_PER_BATCH // shard_offsets[-1])
    ):
        points = _to_matrix(batch["vector"], cells.pivots.shape[1]).astype(np.float64)
        lower_bounds = batch["floor"].fill_null(NO_SCORE).to_numpy()
        home_shards = cells.shard(
            _nearest_pivots(points, cells.pivots), batch["row"].to_numpy()
        )
        query_idx = np.arange(len(batch))
        shard_ids = home_shards
        if not to_home:
            norms = np.linalg.norm(points, axis=1)
            upper_bounds = score_bound(
                points, 0, norms, cells.pivots, cells.radii, cells.max_norms
            )
            query_idx, cell_ids = np.nonzero(upper_bounds >= lower_bounds[:, None])
            query_idx = query_idx.repeat(cells.n_shards[cell_ids])
            shard_ids = concat_ranges(shard_offsets[cell_ids], cells.n_shards[cell_ids])
            is_other_shard = shard_ids != home_shards[query_idx]
            query_idx = query_idx[is_other_shard]
            shard_ids = shard_ids[is_other_shard]
        routed = batch.select(["row", "vec_id", "vector"]).take(query_idx)
        columns = [shard_ids, *routed.columns, lower_bounds[query_idx]]
        yield pa.record_batch(columns, ["shard", *routed.schema.names, "floor"])


def _search_shards(
    shards: DataFrame,
    block_rows: int,
    search_tile: Callable[..., pa.Table],
    routed: DataFrame,
) -> DataFrame:
    """Split each shard's queries into blocks and search each against a replica of the shard."""
    routed = materialize(routed)
    block_counts = materialize(
        routed.groupBy("shard").agg(ceil(count("*") / block_rows).alias("blocks"))
    )
    block_id = pmod(xxhash64("row"), "blocks")
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    return map_cogroups(
        salted_join(routed, block_counts, ["shard"])
        .withColumn("block", block_id)
        .drop("blocks"),
        shards.join(block_counts, "shard")
        .withColumn("block", all_block_ids)
        .drop("blocks"),
        ["shard", "block"],
        search_tile,
        _RESULT_SCHEMA,
    )


def _search_tile(
    width: int, k: int, leaf_size: int, queries: pa.Table, data: pa.Table
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    search = DualTreeSearch(
        _to_matrix(queries["vector"], width),
        query_ids,
        queries["floor"].to_numpy(),
        _to_matrix(data["vector"], width),
        data["vec_id"].to_numpy(),
        k,
        leaf_size,
    )
    query_idx, match_idx = np.nonzero(search.scores != NO_SCORE)
    return pa.table(
        {
            "row": queries["row"].to_numpy()[query_idx],
            "query_id": query_ids[query_idx],
            "vec_id": search.ids[query_idx, match_idx],
            "score": search.scores[query_idx, match_idx],
        }
    )
