"""Job entry points that run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.quality import (
    cleaning,
    consistency,
    person_duplicates,
    profile,
    title_duplicates,
)
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import materialize_and_clean_up


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, distinct counts and min/max stats for each column of the four tables."""
    return profile.profile_catalogue(Catalogue.read(spark, data_dir))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title and person ids that are referenced but have no matching row."""
    return consistency.dangling_references(Catalogue.read(spark, data_dir))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles, ratings and people with well-formed but implausible values."""
    return consistency.implausible_values(Catalogue.read(spark, data_dir))


def ranking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles included in the decade ranking by type, with exclusion reasons for the rest."""
    return consistency.ranking_coverage(Catalogue.read(spark, data_dir))


def known_for_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each person's known-for titles against their credits."""
    return consistency.known_for_check(Catalogue.read(spark, data_dir))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles recorded under multiple ids and the canonical id for each."""
    return title_duplicates.duplicate_titles(Catalogue.read(spark, data_dir))


def resolve_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each person id to a canonical id, merging misspelt duplicates but not namesakes."""
    catalogue = Catalogue.read(spark, data_dir)
    return materialize_and_clean_up(
        spark, lambda: person_duplicates.resolve_duplicate_people(catalogue)
    )


def publish_clean_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the catalogue with titles deduplicated and dangling references quarantined."""
    return cleaning.publish_clean_catalogue(
        spark, Catalogue.read(spark, data_dir), output_dir
    )
