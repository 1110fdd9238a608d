"""Job entry points that run the career analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.careers import cohorts, individuals, partnerships
from reelbook.sources.catalogue import Catalogue


def filmographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each named person's titles per year, with a running total."""
    return individuals.filmographies(Catalogue.read(spark, data_dir))


def career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each career's span, longest active streak and longest gap."""
    return individuals.career_summary(Catalogue.read(spark, data_dir))


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each director's track record prior to each title's release year."""
    return individuals.director_track_record(Catalogue.read(spark, data_dir))


def crew_period_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people active in each combination of the three ranking periods."""
    return cohorts.crew_period_overlap(Catalogue.read(spark, data_dir))


def debut_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each debut-year cohort credited in each later year."""
    return cohorts.debut_cohort_retention(Catalogue.read(spark, data_dir))


def director_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate director credits and mean ratings by decade and age band."""
    return cohorts.director_age_profile(Catalogue.read(spark, data_dir))


def director_writer_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring director-writer pairs and compare ratings with and without the writer."""
    return partnerships.director_writer_partnerships(Catalogue.read(spark, data_dir))
