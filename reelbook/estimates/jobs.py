"""Job entry points that run the approximate aggregations on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.estimates import distributions, headcounts
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.snapshots import publish


def approx_crew_by_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct directors and writers per decade and genre."""
    return headcounts.crew_by_genre_decade(Catalogue.read(spark, data_dir))


def approx_active_crew_by_span(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish yearly crew sketches and merge them to estimate distinct people per year range."""
    sketches = headcounts.yearly_crew_sketches(Catalogue.read(spark, data_dir))
    return headcounts.active_crew_by_span(
        publish("yearly_crew_sketches", sketches, output_dir)
    )


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 25th, 50th, 90th and 99th percentiles of vote counts per title type."""
    return distributions.vote_quantiles(Catalogue.read(spark, data_dir))


def approx_prolific_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the people with at least 0.1% of all credits, using a frequent-items sketch."""
    return distributions.find_frequent_contributors(Catalogue.read(spark, data_dir))
