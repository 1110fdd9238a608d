"""Compute the four headline rankings directly from release files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from reelbook.concurrency import map_concurrently
from reelbook.operators.combine import union_all
from reelbook.rankings.crew import prolific_crew, top_directors
from reelbook.rankings.genres import genre_growth, top_genres_by_decade
from reelbook.releases.loading import RANKING_COLUMNS
from reelbook.releases.merging import compare_with_release, apply_merge
from reelbook.releases.offers import STAGING_COLUMNS, stage_records, save_staged_records
from reelbook.releases.quarantine import QUARANTINE_TABLE, find_rejected_lines
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import LAYOUTS, TableLayout
from reelbook.sources.release import Release
from reelbook.storage.scratch import MaterializedTable, materialize
from reelbook.storage.snapshots import publishing

HEADLINE_RANKINGS = {
    "genre_growth": genre_growth,
    "top_genres_by_decade": top_genres_by_decade,
    "top_directors": top_directors,
    "prolific_crew": prolific_crew,
}

# Maps columns of the individual rankings to columns of the combined report.
_REPORT_COLUMN_MAPPING = {
    "genre": "item",
    "nconst": "item",
    "growth": "score",
    "weighted_avg": "score",
    "avg_rating": "score",
    "contributions": "score",
}
_REPORT_COLUMN_TYPES = {
    "decade": "int",
    "place": "int",
    "item": "string",
    "primary_name": "string",
    "score": "double",
}
REPORT_SCHEMA = ", ".join(
    ["analysis string", *map(" ".join, _REPORT_COLUMN_TYPES.items())]
)


def headline_rankings(
    spark: SparkSession, catalogue: Catalogue
) -> dict[str, DataFrame]:
    """Return the catalogue's four headline rankings, keyed by name."""
    return map_concurrently(
        spark, lambda name: HEADLINE_RANKINGS[name](catalogue), HEADLINE_RANKINGS
    )


def publish_report(release: Release, output_dir: str | None) -> DataFrame:
    """Load each file once, publish the rankings and the quarantine table, and return all rankings.

    Identical lines are deduplicated. Invalid lines and ids with conflicting valid lines are
    quarantined.
    """
    staged = _load_staged_records(release)
    rankings = headline_rankings(release.spark, _build_staged_catalogue(staged))
    quarantine = find_rejected_lines(release, staged)
    with publishing(release.spark, output_dir) as snapshot:
        published = snapshot.write_all({**rankings, QUARANTINE_TABLE: quarantine})
    return build_report(published).orderBy("analysis", "decade", "place")


def ranking_changes(catalogue: Catalogue, release: Release) -> DataFrame:
    """Compare ranks for every genre and person in a headline ranking before or after the merge.

    ``movement`` is one of ``entered``, ``left``, ``rose``, ``fell`` or ``held``. This is a dry run:
    nothing is published, so a bad release can be caught before it is applied.
    """

    def merge_table(layout: TableLayout) -> DataFrame:
        merged = apply_merge(compare_with_release(catalogue, release, layout), layout)
        return materialize(merged.select(*RANKING_COLUMNS[layout]))

    versions = {
        "old": catalogue,
        "new": Catalogue.of(map_concurrently(release.spark, merge_table, LAYOUTS)),
    }
    reports = union_all(
        build_report(headline_rankings(release.spark, tables)).withColumn(
            "side", lit(version)
        )
        for version, tables in versions.items()
    )
    pivot_exprs = [
        F.max(when(col("side") == version, col(name))).alias(f"{version}_{name}")
        for name in ("place", "score")
        for version in versions
    ]
    latest_name = max_by("primary_name", col("side") == "new").alias("primary_name")
    old_rank = col("old_place")
    new_rank = col("new_place")
    movement = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "rose")
        .when(new_rank > old_rank, "fell")
        .otherwise("held")
    )
    comparison = reports.groupBy("analysis", "decade", "item").agg(
        latest_name, *pivot_exprs
    )
    return comparison.withColumn("movement", movement)


def _load_staged_records(release: Release) -> dict[TableLayout, MaterializedTable]:
    """Validate and deduplicate each file in full, keeping only the columns the rankings need."""

    def load_table(layout: TableLayout) -> MaterializedTable:
        return save_staged_records(
            stage_records(release, layout).select(
                *RANKING_COLUMNS[layout], *STAGING_COLUMNS
            )
        )

    return map_concurrently(release.spark, load_table, LAYOUTS)


def _build_staged_catalogue(
    staged: Mapping[TableLayout, MaterializedTable],
) -> Catalogue:
    return Catalogue(
        lambda layout: staged[layout].rows.filter("offered").drop(*STAGING_COLUMNS)
    )


def build_report(rankings: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four rankings into one DataFrame with ``REPORT_SCHEMA``."""
    return union_all(
        _to_report_rows(name, rankings[name]) for name in HEADLINE_RANKINGS
    )


def _to_report_rows(analysis: str, ranking: DataFrame) -> DataFrame:
    renamed = ranking.withColumnsRenamed(_REPORT_COLUMN_MAPPING)
    columns = [
        (col(name) if name in renamed.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in _REPORT_COLUMN_TYPES.items()
    ]
    return renamed.select(lit(analysis).alias("analysis"), *columns)
