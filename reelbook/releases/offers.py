"""Stage a release file for merging by deduplicating its lines to one record per id.

An id is ``offered`` (has a usable record) if it has valid lines and they are all identical. It is
``conflicting`` if its valid lines differ: there is no way to pick the correct one, so none is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, when, zeroifnull

from reelbook.operators.skew import HotKeys
from reelbook.sources.layouts import TableLayout
from reelbook.sources.parsing import (
    data_lines,
    is_valid_line,
    extract_line_id,
    parse_fields,
)
from reelbook.sources.release import Release
from reelbook.storage.scratch import MaterializedTable, save

# Metadata about an id's lines. ``troubled`` is true if any of them is malformed or conflicting.
LINE_METADATA_COLUMNS = ("conflicting", "troubled", "line_count")
STAGING_COLUMNS = ("offered", *LINE_METADATA_COLUMNS)


def stage_records(release: Release, layout: TableLayout) -> DataFrame:
    """Return one row per id in the file's data lines, with the ``STAGING_COLUMNS``.

    The table's non-key columns hold the incoming values, or null if there is no usable record.
    Each line is parsed at most once, and only lines with duplicate ids are compared.
    """
    key = layout.key
    values = struct(*layout.columns[1:])
    lines = (
        data_lines(release.text(layout), layout)
        .withColumn(key, extract_line_id())
        .dropna(subset=key)
    )
    duplicates = save(
        lines.groupBy(key).count().filter("count > 1"),
        largest=zeroifnull(F.max("count")),
    )
    hot_keys = HotKeys(duplicates.rows, [key], "count", duplicates.measures["largest"])
    unique_records = parse_fields(
        hot_keys.join(lines, duplicates.rows, "left_anti"), layout
    ).select(
        key,
        is_valid_line().cast("long"),
        when(is_valid_line(), values),
        ~is_valid_line(),
        lit(1),
    )
    versions = (
        hot_keys.join(lines, duplicates.rows, "left_semi")
        .groupBy(key, "raw_line")
        .count()
    )
    deduplicated_records = (
        parse_fields(versions, layout)
        .groupBy(key)
        .agg(
            count_if(is_valid_line()).alias("good"),
            F.max(when(is_valid_line(), values)).alias("values"),
            bool_or(~is_valid_line()).alias("any_bad"),
            F.sum("count").alias("line_count"),
        )
    )
    is_usable = col("good") == 1
    is_conflicting = col("good") > 1
    return deduplicated_records.union(unique_records).select(
        key,
        *(
            when(is_usable, col("values")[name]).alias(name)
            for name in layout.columns[1:]
        ),
        is_usable.alias("offered"),
        is_conflicting.alias("conflicting"),
        (is_conflicting | col("any_bad")).alias("troubled"),
        "line_count",
    )


def save_staged_records(records: DataFrame) -> MaterializedTable:
    """Materialize staged records for reuse, with the maximum line count of any ``troubled`` id."""
    max_line_count = F.max(when(col("troubled"), col("line_count")))
    return save(records, most_troubled_lines=zeroifnull(max_line_count))
