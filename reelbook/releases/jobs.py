"""Jobs that validate, load, diff and merge a release in a data directory.

Jobs that compare a release with the stored tables read both from ``data_dir``, unless
``release_dir`` specifies a separate directory for the release.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelbook.quality.profile import profile_catalogue
from reelbook.releases import diffs, loading, merging, quarantine, totals
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import CREW, PEOPLE, RATINGS, TITLES
from reelbook.sources.release import Release
from reelbook.storage.snapshots import resolve_output_dir, publish
from reelbook.storage.versions import VersionStore

logger = logging.getLogger(__name__)


def load_title_basics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the titles file as a typed table, and quarantine its malformed lines."""
    return loading.load_validated(Release(spark, data_dir, [TITLES]), output_dir)[
        TITLES
    ]


def load_title_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ratings file as a typed table, and quarantine its malformed lines."""
    return loading.load_validated(Release(spark, data_dir, [RATINGS]), output_dir)[
        RATINGS
    ]


def load_title_crew(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the crew file as a typed table, and quarantine its malformed lines."""
    return loading.load_validated(Release(spark, data_dir, [CREW]), output_dir)[CREW]


def load_name_basics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the people file as a typed table, and quarantine its malformed lines."""
    return loading.load_validated(Release(spark, data_dir, [PEOPLE]), output_dir)[
        PEOPLE
    ]


def load_catalogue_lenient(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    view_prefix: str = "loaded_",
) -> DataFrame:
    """Load a release's ranking columns leniently, and return row, null and distinct counts.

    The tables are registered as temporary views, such as ``loaded_title_basics``.
    """
    catalogue = loading.load_lenient(Release(spark, data_dir), output_dir)
    catalogue.create_views(view_prefix)
    return profile_catalogue(catalogue).select(
        "table_name", "column_name", "row_count", "null_count", "distinct_count"
    )


def strict_release_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every line of a release, and publish its typed tables only if all are valid.

    A validation failure is logged as an error. The per-file report is returned either way.
    """
    try:
        return loading.load_strict(Release(spark, data_dir), output_dir)
    except loading.ReleaseValidationError as error:
        logger.error("%s", error)
        return error.report


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each malformed line of a release with its file, line number and rejection reason."""
    malformed_lines = quarantine.find_malformed_lines(Release(spark, data_dir))
    return publish(quarantine.QUARANTINE_TABLE, malformed_lines, output_dir)


def repeated_release_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ids in each release file. All analyses assume unique ids."""
    return quarantine.find_duplicate_ids(Release(spark, data_dir))


def title_release_diff(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Return the titles that a release adds, omits or changes, with the changed columns."""
    release = Release(spark, release_dir or data_dir, [TITLES])
    return diffs.title_diff(Catalogue.read(spark, data_dir), release)


def credit_release_diff(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Return the director and writer credits a release adds to or removes from stored titles."""
    release = Release(spark, release_dir or data_dir, [CREW])
    return diffs.credit_diff(Catalogue.read(spark, data_dir), release)


def refresh_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Publish all four tables with a release merged in, and count inserts, updates and deletes."""
    release = Release(spark, release_dir or data_dir)
    return merging.refresh_catalogue(
        Catalogue.read(spark, data_dir), release, output_dir
    )


def upsert_title_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Upsert a ratings file into the stored ratings and publish the result; nothing is deleted."""
    release = Release(spark, release_dir or data_dir, [RATINGS])
    return merging.upsert_ratings(Catalogue.read(spark, data_dir), release, output_dir)


def refresh_genre_decade_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stored totals per decade and genre from a new ratings file."""
    release = Release(spark, release_dir or data_dir, [RATINGS])
    catalogue = Catalogue.read(spark, data_dir)
    totals_dir = resolve_output_dir(spark, output_dir)
    if not VersionStore(spark, totals_dir).live():
        totals.initialize_totals(spark, catalogue, totals_dir)
    return totals.apply_ratings_file(catalogue.titles, release, totals_dir).drop(
        "rating_points"
    )
