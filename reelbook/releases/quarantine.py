"""Quarantine the rejected lines of a release, unmodified, so that they can be repaired."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from reelbook.concurrency import map_concurrently
from reelbook.operators.combine import union_all
from reelbook.operators.sizing import can_broadcast
from reelbook.operators.skew import HotKeys
from reelbook.sources.layouts import TableLayout
from reelbook.sources.parsing import (
    data_lines,
    is_valid_line,
    extract_line_id,
    parse_fields,
)
from reelbook.sources.release import Release
from reelbook.storage.scratch import MaterializedTable, materialize

QUARANTINE_TABLE = "quarantine"


def bad_lines(parsed: DataFrame, layout: TableLayout) -> DataFrame:
    """Return quarantine rows for the parsed lines that have a rejection ``reason``."""
    file_name = lit(layout.table).alias("file_name")
    return parsed.filter(~is_valid_line()).select(
        file_name, "line_no", "reason", "raw_line"
    )


def find_malformed_lines(release: Release) -> DataFrame:
    """Return the malformed lines of every file in the release."""
    return union_all(
        bad_lines(release.parsed(layout), layout) for layout in release.layouts
    )


def find_rejected_lines(
    release: Release, staged_tables: Mapping[TableLayout, MaterializedTable]
) -> DataFrame:
    """Return the malformed lines, plus valid but conflicting lines with the reason ``conflict``."""
    rejected = map_concurrently(
        release.spark,
        lambda layout: _find_rejected_lines_in_file(
            release, layout, staged_tables[layout]
        ),
        staged_tables,
    )
    return union_all(rejected.values())


def find_duplicate_ids(release: Release) -> DataFrame:
    """Return the ids that appear on multiple lines of a file, whether valid or malformed.

    ``versions`` is the number of distinct lines for the id.
    """
    lines = union_all(
        data_lines(release.lines(layout), layout).withColumn(
            "file_name", lit(layout.table)
        )
        for layout in release.layouts
    )
    versions = lines.groupBy("file_name", "raw_line").agg(
        count("*").alias("line_count"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    return (
        versions.groupBy("file_name", extract_line_id().alias("row_id"))
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("versions"),
            F.min("first_line_no").alias("first_line_no"),
            F.max("last_line_no").alias("last_line_no"),
        )
        .filter(isnotnull("row_id") & (col("line_count") > 1))
    )


def _find_rejected_lines_in_file(
    release: Release, layout: TableLayout, staged: MaterializedTable
) -> DataFrame:
    """Return a file's rejected lines, re-parsing only those with a missing or ``troubled`` id."""
    flagged_ids = staged.rows.filter("troubled").select(
        layout.key, "conflicting", "line_count"
    )
    if not can_broadcast(flagged_ids):
        flagged_ids = materialize(flagged_ids)
    hot_keys = HotKeys(
        flagged_ids, [layout.key], "line_count", staged.measures["most_troubled_lines"]
    )
    # Lines without an id are invalid anyway; use the line number as their key to avoid null skew.
    join_key = coalesce(extract_line_id(), col("line_no").cast("string"))
    lines = data_lines(release.lines(layout), layout).withColumn(layout.key, join_key)
    is_candidate = extract_line_id().isNull() | isnotnull("line_count")
    candidates = hot_keys.join(lines, flagged_ids, "left").filter(is_candidate)
    reason = coalesce("reason", when(col("conflicting"), "conflict"))
    parsed = parse_fields(candidates.drop(layout.key), layout)
    return bad_lines(parsed.withColumn("reason", reason), layout)
