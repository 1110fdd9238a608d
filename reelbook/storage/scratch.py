"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A table written there cuts the lineage of an iterative job, outlives the loss of any executor and
tells the planner its real size, so that it is broadcast only when it is small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelbook.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    measures: dict[str, Any]
    path: str

    def discard(self) -> None:
        """Delete the table's files. Call only when nothing will read the table again."""
        files.delete_owned_path(self.rows.sparkSession, self.path)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared checkpoint directory."""
    return files.child(
        get_checkpoint_dir(spark), f"reelbook-{label}-{uuid.uuid4().hex}"
    )


def save(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Write ``df`` as an intermediate table and compute aggregate ``metrics`` in the same pass."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    if (scope_paths := _scratch_scope.get()) is not None:
        scope_paths.append(path)
    observation = Observation()
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    df.observe(observation, F.count("*").alias("_count"), *agg_exprs).write.parquet(
        path
    )
    observed_metrics = dict(observation.get)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return MaterializedTable(
        materialized_df, observed_metrics.pop("_count"), observed_metrics, path
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to an intermediate table and read it back to avoid recomputation."""
    return save(df).rows


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    with scratch_scope(spark) as retain:
        return retain(save(compute())).rows


def read_as_single_scan(tables: Sequence[MaterializedTable]) -> DataFrame:
    """Read the union of tables that share a schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.path for table in tables)
    )


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[MaterializedTable], MaterializedTable]]:
    """Track the intermediate tables written inside the block and delete them on exit.

    Lazy DataFrames may depend on those tables, so write or collect them before leaving the block.
    Yields a function that retains a table by transferring it to the enclosing scope, if any.
    """
    scope_paths: list[str] = []
    parent_scope_paths = _scratch_scope.get()

    def retain(table: MaterializedTable) -> MaterializedTable:
        scope_paths.remove(table.path)
        if parent_scope_paths is not None:
            parent_scope_paths.append(table.path)
        return table

    token = _scratch_scope.set(scope_paths)
    try:
        yield retain
    finally:
        _scratch_scope.reset(token)
        for path in scope_paths:
            files.delete_owned_path(spark, path)
