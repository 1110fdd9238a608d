"""Merge-on-read tables updated in incremental steps, such as streaming micro-batches.

Each step writes only its own changes to a Parquet directory; reads merge the directories with a
regular aggregation. Two rules make a step idempotent when retried after a restart: it reads other
tables as they were ``before`` that step, and only one copy of each step is ever read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reelbook.operators.combine import latest_by, sum_by
from reelbook.storage import files
from reelbook.storage.versions import Version, VersionStore

DataFrameFilter = Callable[[DataFrame], DataFrame]

# Tiered compaction merges every 16 steps into one directory, then every 16 of those, and so on.
# This keeps rewrites per row and directories per read logarithmic in the number of steps.
MERGED_STEPS = 16

_BUCKET_COLUMN = "bucket"


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning of a table into ``count`` bucket directories on the column ``key``."""

    key: str
    count: int

    def number(self) -> Column:
        """Return an expression for each row's bucket ID."""
        return pmod(xxhash64(self.key), lit(self.count)).alias(_BUCKET_COLUMN)


class AppendTable:
    """An append-only table. Setting ``buckets`` enables key lookups with bucket pruning."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        buckets: BucketSpec | None = None,
    ) -> None:
        self._spark = spark
        self._buckets = buckets
        self._versions = VersionStore(spark, folder)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def next_step(self) -> int:
        """Return the number of the next step to commit."""
        return self._versions.next_step()

    def read(
        self, before: int | None = None, scan_filter: DataFrameFilter | None = None
    ) -> DataFrame:
        """Read the current state, or the state before a step. ``scan_filter`` runs pre-merge."""
        rows = self._scan(self._versions.live(before))
        return self._merge(scan_filter(rows) if scan_filter else rows)

    def look_up(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching the materialized table ``keys``, scanning only their buckets."""
        bucket_ids = keys.select(self._buckets.number()).distinct().collect()
        partition_names = {
            f"{_BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in bucket_ids
        }
        bucket_paths = [
            files.child(version.path, name)
            for version in self._versions.live(before)
            for name in partition_names.intersection(
                files.list_names(self._spark, version.path)
            )
        ]
        return self._merge(
            self._open(bucket_paths).join(keys, self._buckets.key, "left_semi")
        )

    def added_since(self, step: int) -> DataFrame:
        """Return the rows added at or after ``step``, plus any older rows compacted with them."""
        return self._scan(
            [version for version in self._versions.live() if version.last >= step]
        )

    def apply(self, step: int, changes: DataFrame) -> DataFrame:
        """Commit a step's changes and return a DataFrame backed by the written files."""
        written_df = self._write(changes, step, step)
        compaction_span = 1
        while (step + 1) % (compaction_span * MERGED_STEPS) == 0:
            compaction_span *= MERGED_STEPS
        if compaction_span > 1:
            self._compact(first=step + 1 - compaction_span, last=step)
        return written_df

    def _merge(self, rows: DataFrame) -> DataFrame:
        return rows

    def _compact(self, first: int, last: int) -> None:
        source_versions = [
            version
            for version in self._versions.live(last + 1)
            if version.first >= first
        ]
        self._write(self._merge(self._scan(source_versions)), first, last)
        self._versions.remove_superseded(keep_steps=MERGED_STEPS)

    def _write(self, rows: DataFrame, first: int, last: int) -> DataFrame:
        rows = rows.to(self._schema)
        if self._buckets:
            rows = rows.select("*", self._buckets.number()).hint(
                "rebalance", _BUCKET_COLUMN
            )
        with self._versions.writing(first, last) as version_dir:
            rows.write.parquet(
                version_dir, partitionBy=_BUCKET_COLUMN if self._buckets else None
            )
        return self._open([version_dir])

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self._open([version.path for version in versions])

    def _open(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )


class OverwriteTable(AppendTable):
    """A small table, such as a ranking, that is fully replaced at each step."""

    def apply(self, step: int, changes: DataFrame) -> DataFrame:
        written_df = self._write(changes, 0, step)
        self._versions.remove_superseded(keep_steps=MERGED_STEPS)
        return written_df


class SumTable(AppendTable):
    """A table of running totals per key, updated with positive or negative deltas at each step."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, folder, schema)
        self._keys = keys

    def _merge(self, rows: DataFrame) -> DataFrame:
        return sum_by(rows, self._keys)


class LatestRecordTable(AppendTable):
    """A table of the latest record per key by ``order``, regardless of which step wrote it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        buckets: BucketSpec | None = None,
    ) -> None:
        super().__init__(spark, folder, schema, buckets)
        self._keys = keys
        self._order = order

    def _merge(self, rows: DataFrame) -> DataFrame:
        return latest_by(rows, self._keys, self._order)


class UpsertTable(LatestRecordTable):
    """A table with one row per key, which later steps can update or delete."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ) -> None:
        schema = f"{schema}, _step bigint, _stands boolean"
        super().__init__(spark, folder, schema, keys, order=["_step", "_stands"])

    def read(
        self, before: int | None = None, scan_filter: DataFrameFilter | None = None
    ) -> DataFrame:
        return (
            super().read(before, scan_filter).filter("_stands").drop("_step", "_stands")
        )

    def revise(self, step: int, deletes_df: DataFrame, upserts_df: DataFrame) -> None:
        """Write tombstones for ``deletes_df`` and upsert ``upserts_df`` in a single step."""
        tombstones_df = deletes_df.withColumn("_stands", lit(False))
        changes = tombstones_df.unionByName(upserts_df.withColumn("_stands", lit(True)))
        self.apply(step, changes.withColumn("_step", lit(step)))
