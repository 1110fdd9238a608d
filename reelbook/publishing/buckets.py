"""Titles, ratings and crew bucketed by title id for shuffle-free joins.

Spark only reads bucketing metadata from its table catalog. Each store therefore has three external
tables with stable names, which readers re-register against the latest snapshot.
"""

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from reelbook.concurrency import map_concurrently
from reelbook.operators.combine import union_all
from reelbook.operators.sizing import can_broadcast
from reelbook.operators.skew import get_shuffle_partitions
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import CREW, RATINGS, TITLES, TableLayout
from reelbook.storage import files
from reelbook.storage.snapshots import publishing, table_path
from reelbook.storage.versions import resolve_current_dir

DEFAULT_BUCKETS = 100

# Maps each bucketed table to its presence flag column in the ``locate_titles`` output.
_PRESENCE_COLUMNS = {TITLES: "in_basics", RATINGS: "in_ratings", CREW: "in_crew"}
_BUCKETING_TABLE = "bucketing"

# Spark appends the bucket id to the file name, as in ``part-..._00042.c000.parquet``.
_BUCKET_FILE_PATTERN = r"_(\d+)\.c\d+"


def write_bucketed(
    spark: SparkSession,
    catalogue: Catalogue,
    store_dir: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Publish titles, ratings and crew, bucketed and sorted by title id.

    For large tables, the number of write tasks is the session's shuffle partitions rounded up to a
    multiple of ``buckets``. Joins still use one task per bucket, so increase ``buckets`` too as the
    catalogue grows.
    """
    tasks_per_bucket = math.ceil(get_shuffle_partitions(spark) / buckets)
    with publishing(spark, store_dir) as snapshot:

        def write_table(layout: TableLayout) -> None:
            df = catalogue.table(layout)
            path = table_path(snapshot.folder, layout.table)
            partitions_per_bucket = 1 if can_broadcast(df) else tasks_per_bucket
            # Repartitioning and bucketing use the same hash, so each task writes a single bucket.
            writer = df.repartition(partitions_per_bucket * buckets, layout.key).write
            table_name = _build_table_name(layout, path)
            writer.bucketBy(buckets, layout.key).sortBy(layout.key).saveAsTable(
                table_name, format="parquet", path=path
            )
            # The table is external, so this removes the catalog entry and keeps the data files.
            spark.sql(f"DROP TABLE {table_name}")

        map_concurrently(spark, write_table, _PRESENCE_COLUMNS)
        snapshot.write(
            _BUCKETING_TABLE, spark.sql("SELECT :n AS buckets", args={"n": buckets})
        )


def read_bucketed(spark: SparkSession, store_dir: str) -> dict[TableLayout, DataFrame]:
    """Register and return the latest snapshot's tables so the planner can use their bucketing."""
    snapshot_dir = resolve_current_dir(spark, store_dir)
    bucketing_df = spark.read.schema("buckets int").parquet(
        table_path(snapshot_dir, _BUCKETING_TABLE)
    )
    buckets = bucketing_df.first().buckets
    tables = {}
    for layout in _PRESENCE_COLUMNS:
        table_name = _build_table_name(layout, files.qualify_path(spark, store_dir))
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        spark.sql(
            f"CREATE TABLE {table_name} ({layout.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({layout.key}) SORTED BY ({layout.key}) INTO {buckets} BUCKETS "
            "LOCATION {path}",
            path=table_path(snapshot_dir, layout.table),
        )
        tables[layout] = spark.table(table_name)
    return tables


def locate_titles(tables: dict[TableLayout, DataFrame]) -> DataFrame:
    """Return each title id with its bucket number and a presence flag per table.

    Each table contributes the ids missing from all earlier tables. Unlike a full outer join, these
    left and anti joins preserve bucketing, so no shuffle is needed.
    """
    bucket_no = regexp_extract("_metadata.file_name", _BUCKET_FILE_PATTERN, 1).cast(
        "int"
    )
    table_flags = [(df, _PRESENCE_COLUMNS[layout]) for layout, df in tables.items()]
    dfs = []
    for i, (df, flag) in enumerate(table_flags):
        ids_df = df.select(
            "tconst", bucket_no.alias("bucket_no"), lit(True).alias(flag)
        )
        for earlier_df, other_flag in table_flags[:i]:
            ids_df = ids_df.join(earlier_df, "tconst", "left_anti").withColumn(
                other_flag, lit(False)
            )
        for later_df, other_flag in table_flags[i + 1 :]:
            presence_df = later_df.select("tconst", lit(True).alias(other_flag))
            ids_df = ids_df.join(presence_df, "tconst", "left")
        dfs.append(ids_df)
    return union_all(dfs).fillna(False)


def _build_table_name(layout: TableLayout, path: str) -> str:
    return f"{layout.table}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
