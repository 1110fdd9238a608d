"""Batch and streaming readers for the Parquet tables and logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from reelbook.functions.lists import join_list
from reelbook.sources import layouts
from reelbook.sources.layouts import TableLayout
from reelbook.storage import files
from reelbook.storage.snapshots import table_path

FILES_PER_BATCH_SETTING = "spark.reelbook.filesPerBatch"
_DEFAULT_FILES_PER_BATCH = 1000


def read_rows(spark: SparkSession, folder: str, layout: TableLayout) -> DataFrame:
    """Read a catalogue table with list columns as strings, even if they are stored as arrays."""
    schema = _get_stored_schema(spark, folder, layout)
    df = spark.read.schema(schema).parquet(table_path(folder, layout.table))
    return df if schema == layout.schema else serialize_list_columns(df, layout)


def serialize_list_columns(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Convert array-typed list columns to delimited strings."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    columns_to_serialize = [
        name for name in layout.list_columns if name in array_columns
    ]
    return df.withColumns({name: join_list(name) for name in columns_to_serialize})


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rating updates received so far."""
    path = table_path(data_dir, layouts.UPDATES_TABLE)
    return spark.read.schema(layouts.UPDATES_SCHEMA).parquet(path)


def read_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the execution timing log."""
    path = table_path(data_dir, layouts.TIMINGS_TABLE)
    return spark.read.schema(layouts.TIMINGS_SCHEMA).parquet(path)


def stream_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating updates as a stream."""
    return _stream(spark, data_dir, layouts.UPDATES_TABLE, layouts.UPDATES_SCHEMA)


def stream_rows(spark: SparkSession, data_dir: str, layout: TableLayout) -> DataFrame:
    """Read a catalogue table as a stream, with list columns as strings.

    ``data_dir`` must be an unversioned directory or a single snapshot. Later snapshots repeat the
    rows of earlier ones, so a stream must never span multiple snapshots.
    """
    stream_df = _stream(
        spark, data_dir, layout.table, _get_stored_schema(spark, data_dir, layout)
    )
    return serialize_list_columns(stream_df, layout)


def stream_lines(spark: SparkSession, data_dir: str, layout: TableLayout) -> DataFrame:
    """Read the numbered lines of a release file as a stream."""
    return _stream(spark, data_dir, f"{layout.table}_lines", layouts.LINES_SCHEMA)


def _get_stored_schema(
    spark: SparkSession, folder: str, layout: TableLayout
) -> StructType:
    array_columns = files.find_nested_columns(
        spark, table_path(folder, layout.table), layout.list_columns
    )
    schema = layout.schema
    for name in array_columns:
        schema[name].dataType = ArrayType(schema[name].dataType)
    return schema


def _stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    if not files.exists(spark, table_path(data_dir, table_name)):
        raise FileNotFoundError(f"{data_dir} lacks the table {table_name}.parquet")
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(_DEFAULT_FILES_PER_BATCH)
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files with a timestamp more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob so the source can be a single file; a literal path would have to be a directory.
    return reader.parquet(files.child(data_dir, f"{{{table_name}.parquet}}"))
