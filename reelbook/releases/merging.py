"""Merge a release with the stored tables, without modifying them in place."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, struct, when

from reelbook.concurrency import map_concurrently
from reelbook.operators.combine import union_all
from reelbook.releases.offers import (
    LINE_METADATA_COLUMNS,
    stage_records,
    save_staged_records,
)
from reelbook.releases.quarantine import QUARANTINE_TABLE, find_rejected_lines
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import RATINGS, TableLayout
from reelbook.sources.release import Release
from reelbook.storage.scratch import MaterializedTable
from reelbook.storage.snapshots import publishing

OUTCOMES = ("inserted", "updated", "unchanged", "held", "deleted")


def compare_with_release(
    catalogue: Catalogue, release: Release, layout: TableLayout
) -> DataFrame:
    """Return one row per stored or incoming id, with its ``outcome`` and its old and new values.

    ``before`` and ``after`` are structs of the non-key columns; ``after`` falls back to ``before``
    if the release has no usable record. A stored id whose incoming lines are all malformed or
    conflicting is ``held``, so that a corrupt line never deletes a row. The outcome is null for an
    id with neither a stored row nor a usable incoming record.
    """
    values = struct(*layout.columns[1:])
    stored = catalogue.table(layout).select(layout.key, values.alias("before"))
    staged = stage_records(release, layout).select(
        layout.key, when(col("offered"), values).alias("offer"), *LINE_METADATA_COLUMNS
    )
    before, incoming = col("before"), col("offer")
    outcome = (
        when(before.isNull(), when(incoming.isNotNull(), "inserted"))
        .when(incoming.eqNullSafe(before), "unchanged")
        .when(incoming.isNotNull(), "updated")
        .when(isnotnull("line_count"), "held")
        .otherwise("deleted")
    )
    return stored.join(staged, layout.key, "full").select(
        layout.key,
        outcome.alias("outcome"),
        "before",
        coalesce(incoming, before).alias("after"),
        *LINE_METADATA_COLUMNS,
    )


def apply_merge(comparison: DataFrame, layout: TableLayout) -> DataFrame:
    """Build the merged table from the result of ``compare_with_release``."""
    return comparison.filter(col("outcome") != "deleted").select(layout.key, "after.*")


def refresh_catalogue(
    catalogue: Catalogue, release: Release, output_dir: str | None
) -> DataFrame:
    """Publish the merged and quarantine tables as one snapshot, and return the outcome counts."""

    def materialize_diff(layout: TableLayout) -> MaterializedTable:
        return save_staged_records(
            compare_with_release(catalogue, release, layout).drop("before")
        )

    diffs = map_concurrently(release.spark, materialize_diff, release.layouts)
    in_output = col("outcome") != "deleted"
    tables = {
        layout.table: apply_merge(diff.rows, layout) for layout, diff in diffs.items()
    }
    tables[QUARANTINE_TABLE] = find_rejected_lines(release, diffs)
    with publishing(release.spark, output_dir) as snapshot:
        snapshot.write_all(tables)
    counts = [
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return union_all(
        diff.rows.select(
            lit(layout.table).alias("table_name"),
            *counts,
            count_if(in_output).alias("rows_after"),
        )
        for layout, diff in diffs.items()
    )


def apply_ratings_upsert(comparison: DataFrame) -> DataFrame:
    """Build the upserted ratings from the result of ``compare_with_release``.

    Nothing is deleted: stored rows without a usable incoming record are marked ``kept``.
    """
    return (
        comparison.filter(isnotnull("outcome"))
        .select("tconst", "after.*", "outcome")
        .replace(["held", "deleted"], "kept", subset="outcome")
    )


def upsert_ratings(
    catalogue: Catalogue, release: Release, output_dir: str | None
) -> DataFrame:
    """Upsert the release's ratings, and publish the result along with the quarantine table."""
    diff = save_staged_records(
        compare_with_release(catalogue, release, RATINGS).drop("before")
    )
    tables = {
        RATINGS.table: apply_ratings_upsert(diff.rows),
        QUARANTINE_TABLE: find_rejected_lines(release, {RATINGS: diff}),
    }
    with publishing(release.spark, output_dir) as snapshot:
        return snapshot.write_all(tables)[RATINGS.table]
