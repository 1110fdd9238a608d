"""Export the catalogue in the tab-separated release format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, monotonically_increasing_id, when

from reelbook.concurrency import map_concurrently
from reelbook.functions.fields import FIELD_SEPARATOR, format_field
from reelbook.operators.combine import union_all
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import LAYOUTS, TableLayout
from reelbook.storage import files
from reelbook.storage.snapshots import publishing

# The bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def format_release_line(layout: TableLayout) -> Column:
    """Serialize a table row as a line of its release file."""
    fields = [format_field(col(field.name), field.data_type) for field in layout.fields]
    return concat_ws(FIELD_SEPARATOR, *fields)


def write_release_file(df: DataFrame, layout: TableLayout, path: str) -> None:
    """Write a table as a directory of UTF-8 part files, each starting with the header line.

    Lines are formatted manually because Spark's CSV writer quotes some values, such as those that
    start with ``#``, even when quoting is disabled.
    """
    is_first_in_partition = (
        monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    )
    header = when(is_first_in_partition, layout.header)
    lines_df = df.select(concat_ws("\n", header, format_release_line(layout)))
    # Spark writes the first partition even if it is empty, so prepend a header-only partition.
    header_df = df.sparkSession.range(0, 1, 1, 1).select(lit(layout.header))
    header_df.union(lines_df).write.option("maxRecordsPerFile", 0).text(
        path, lineSep="\n"
    )


def export_catalogue(
    spark: SparkSession, catalogue: Catalogue, output_dir: str | None
) -> DataFrame:
    """Publish the four tables as a release and return the written lines, excluding headers."""
    with publishing(spark, output_dir) as snapshot:

        def export_table(layout: TableLayout) -> DataFrame:
            path = files.child(snapshot.folder, layout.file)
            write_release_file(catalogue.table(layout), layout, path)
            lines_df = spark.read.schema("raw_line string").text(path, lineSep="\n")
            file_name = lit(layout.table).alias("file_name")
            return lines_df.filter(col("raw_line") != layout.header).select(
                file_name, "raw_line"
            )

        return union_all(map_concurrently(spark, export_table, LAYOUTS).values())
