"""A conjugate gradient solver for sparse linear systems stored as edge lists."""

import logging
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from reelbook.operators.ordering import BLOCK_COLUMN, with_presorted_row_number
from reelbook.operators.repeated_join import RepeatedJoin
from reelbook.operators.skew import HotKeys, get_shuffle_partitions, salted_join
from reelbook.storage.scratch import materialize, save

logger = logging.getLogger(__name__)

_MAX_ITERATIONS = 1000

# Each iteration reads the previous state twice, so the query plan doubles until a checkpoint.
_CHECKPOINT_INTERVAL = 3


def solve_sparse_system(
    edges: DataFrame, nodes: DataFrame, error_expr: Column, tolerance: float
) -> DataFrame:
    """Solve ``(D - C C^T) x = b``, which must be positive definite, to a guaranteed error bound.

    ``edges`` holds the entries of C as ``node``, ``group`` and ``weight``. ``nodes`` has a row for
    each ``node`` in ``edges`` with its ``diagonal`` entry of D, an initial ``solution``, and the
    corresponding ``residual``. The aggregate ``error_expr`` computes an error bound from these
    columns; once it is within ``tolerance``, the nodes are returned with their ``solution``.

    Uses the Chronopoulos and Gear (1989) variant, which computes both inner products in one pass.
    Nodes get temporary integer ids, because every iteration sends their ids along all the edges.
    """
    indexed_nodes = with_presorted_row_number(
        nodes.withColumn(BLOCK_COLUMN, spark_partition_id()), [BLOCK_COLUMN], "_number"
    )
    id_mapping = indexed_nodes.select("node", "_number")

    def use_integer_ids(df: DataFrame) -> DataFrame:
        return df.drop("node", BLOCK_COLUMN).withColumnRenamed("_number", "node")

    edges = materialize(use_integer_ids(salted_join(edges, id_mapping, ["node"])))
    solved = _run_conjugate_gradient(
        edges, use_integer_ids(indexed_nodes), error_expr, tolerance
    )
    return solved.withColumnRenamed("node", "_number").join(id_mapping, "_number")[
        nodes.columns
    ]


def _run_conjugate_gradient(
    edges: DataFrame, nodes: DataFrame, error_expr: Column, tolerance: float
) -> DataFrame:
    """Iterate with periodic checkpoints, caching the state co-partitioned with the edges."""
    num_partitions = get_shuffle_partitions(nodes.sparkSession)
    checkpoint, norm, step_size = None, None, 1.0
    with (
        RepeatedJoin(edges, HotKeys(edges, ["node"])) as edges_by_node,
        RepeatedJoin(edges, HotKeys(edges, ["group"])) as edges_by_group,
        ExitStack() as caches,
    ):

        def cache(df: DataFrame) -> DataFrame:
            caches.callback(df.persist().unpersist)
            return df

        def copartition_with_edges(df: DataFrame) -> DataFrame:
            partitioned = cache(df.repartition(num_partitions, "node"))
            # Spark only uses a cache's partitioning once the cache is materialized.
            partitioned.count()
            return partitioned

        initial_direction = {"direction": lit(0.0), "direction_product": lit(0.0)}
        state = copartition_with_edges(nodes.withColumns(initial_direction))
        for iteration in range(_MAX_ITERATIONS):
            state, previous_norm = (
                cache(
                    _with_matrix_vector_product(state, edges_by_node, edges_by_group)
                ),
                norm,
            )
            count, norm, curvature, error_bound = state.agg(
                F.count("*"),
                F.sum(col("residual") * _preconditioned_residual()),
                F.sum(col("product") * _preconditioned_residual()),
                error_expr,
            ).first()
            logger.info("step %d: the error is at most %s", iteration, error_bound)
            if not count or error_bound <= tolerance:
                solved = materialize(state.select(*nodes.columns))
                if checkpoint:
                    checkpoint.discard()
                return solved

            beta = norm / previous_norm if iteration else 0.0
            step_size = norm / (curvature - beta * norm / step_size)
            state = _update_state(state, beta, step_size)
            if (iteration + 1) % _CHECKPOINT_INTERVAL == 0:
                checkpoint, previous_checkpoint = save(state), checkpoint
                caches.close()
                if previous_checkpoint:
                    previous_checkpoint.discard()
                state = copartition_with_edges(checkpoint.rows)
    raise ArithmeticError(
        f"the solution isn't within {tolerance} after {_MAX_ITERATIONS} steps"
    )


def _preconditioned_residual() -> Column:
    return col("residual") / col("diagonal")


def _with_matrix_vector_product(
    state: DataFrame, edges_by_node: RepeatedJoin, edges_by_group: RepeatedJoin
) -> DataFrame:
    """Add the matrix times the preconditioned residual; summing via groups avoids forming C C^T."""
    weighted_sum = F.sum(col("weight") * col("amount")).alias("amount")
    messages_to_groups = edges_by_node.join(
        state.select("node", _preconditioned_residual().alias("amount"))
    )
    messages_to_nodes = edges_by_group.join(
        messages_to_groups.groupBy("group").agg(weighted_sum)
    )
    joined = state.join(messages_to_nodes.groupBy("node").agg(weighted_sum), "node")
    return joined.withColumn("product", col("residual") - col("amount")).drop("amount")


def _update_state(state: DataFrame, beta: float, step_size: float) -> DataFrame:
    """Step along a new search direction, in which the previous one is weighted by ``beta``."""
    direction = _preconditioned_residual() + beta * col("direction")
    direction_product = col("product") + beta * col("direction_product")
    return state.withColumns(
        {
            "direction": direction,
            "direction_product": direction_product,
            "solution": col("solution") + step_size * direction,
            "residual": col("residual") - step_size * direction_product,
        }
    )
