"""End-to-end strict pipeline: validate releases and rank the latest one that passed."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from reelbook.concurrency import map_concurrently
from reelbook.rankings.report import REPORT_SCHEMA, build_report, headline_rankings
from reelbook.releases.loading import (
    RELEASE_TABLE,
    RANKING_COLUMNS,
    ReleaseValidationError,
    load_strict,
)
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import LAYOUTS, TableLayout
from reelbook.sources.release import Release
from reelbook.storage.scratch import materialize
from reelbook.storage.snapshots import publishing, read_published
from reelbook.storage.versions import VersionStore

logger = logging.getLogger(__name__)


def validate_and_publish_releases(
    releases: Mapping[str, Release], tables_dir: str
) -> None:
    """Publish the named releases in order, logging and skipping any with malformed lines."""
    for name, release in releases.items():
        try:
            load_strict(release, tables_dir, name)
        except ReleaseValidationError as error:
            logger.error("%s: %s", name, error)


def rank_published(
    spark: SparkSession, tables_dir: str, rankings_dir: str
) -> DataFrame:
    """Publish and return the headline rankings of the latest valid release, if there is one.

    Identical rows are deduplicated, and ids with conflicting rows are dropped from their table.
    """
    versions = VersionStore(spark, tables_dir).live()
    if not versions:
        return spark.createDataFrame([], f"release_name string, {REPORT_SCHEMA}")
    catalogue = Catalogue.read(spark, versions[-1].path)
    tables = map_concurrently(
        spark,
        lambda layout: _drop_duplicates_and_conflicts(catalogue.table(layout), layout),
        LAYOUTS,
    )
    with publishing(spark, rankings_dir) as snapshot:
        rankings = snapshot.write_all(headline_rankings(spark, Catalogue.of(tables)))
    name = read_published(spark, versions[-1].path, RELEASE_TABLE).first().release_name
    report = build_report(rankings).select(
        lit(name).cast("string").alias("release_name"), "*"
    )
    return report.orderBy("analysis", "decade", "place")


def _drop_duplicates_and_conflicts(table: DataFrame, layout: TableLayout) -> DataFrame:
    """Deduplicate by id, drop ids with conflicting rows and select the ranking columns.

    Full rows are shuffled and compared only if a check on the id column finds duplicates.
    """
    by_id = table.groupBy(layout.key)
    columns = RANKING_COLUMNS[layout]
    if not by_id.count().filter("count > 1").count():
        return table.select(*columns)
    values = struct(*layout.columns[1:])
    min_max = by_id.agg(F.min(values).alias("lowest"), F.max(values).alias("highest"))
    deduplicated = min_max.filter("lowest = highest").select(layout.key, "lowest.*")
    return materialize(deduplicated.select(*columns))
