"""Atomic publishing of a batch job's output tables as a single snapshot."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelbook.concurrency import map_concurrently
from reelbook.storage import files
from reelbook.storage.scratch import new_scratch_path
from reelbook.storage.versions import VersionStore, resolve_current_dir

logger = logging.getLogger(__name__)


def table_path(folder: str, table_name: str) -> str:
    """Return the path of the Parquet table ``table_name`` under ``folder``."""
    return files.child(folder, f"{table_name}.parquet")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new path in the shared checkpoint directory."""
    return str(output_dir) if output_dir else new_scratch_path(spark, "output")


@dataclass(frozen=True)
class Snapshot:
    """The output directory of a single job run."""

    spark: SparkSession
    folder: str

    def write(
        self, table_name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        path = table_path(self.folder, table_name)
        rows.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables concurrently and return the written tables keyed by name."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def discard(self) -> None:
        """Delete this run's uncommitted directory. Call before raising inside ``publishing``."""
        files.delete_owned_path(self.spark, self.folder)


@contextmanager
def publishing(spark: SparkSession, output_dir: str | None) -> Iterator[Snapshot]:
    """Yield a new snapshot that supersedes the previous one if the block succeeds."""
    version_store = VersionStore(spark, resolve_output_dir(spark, output_dir))
    with version_store.writing(0, version_store.next_step()) as snapshot_dir:
        yield Snapshot(spark, snapshot_dir)
    logger.info("published %s", snapshot_dir)


def publish(
    table_name: str,
    rows: DataFrame,
    output_dir: str | None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Publish a single-table snapshot and return a DataFrame backed by the written files."""
    with publishing(rows.sparkSession, output_dir) as snapshot:
        return snapshot.write(table_name, rows, partition_by)


def read_published(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read a table from the latest committed snapshot in ``output_dir``."""
    return spark.read.parquet(
        table_path(resolve_current_dir(spark, output_dir), table_name)
    )
