"""Job entry points that compute the genre trends from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.sources.catalogue import Catalogue
from reelbook.trends import makeup, reception, volume


def genre_counts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosstab underlying the growth ranking: title counts by type, genre and period."""
    return volume.genre_counts_by_period(Catalogue.read(spark, data_dir))


def genre_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's yearly share of movies and series, and year-over-year title growth."""
    return volume.genre_share_by_year(Catalogue.read(spark, data_dir))


def series_on_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running series per genre and year."""
    return volume.series_on_air(Catalogue.read(spark, data_dir))


def genre_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each genre's 1990-2020 linear trend to 2025, alongside the actual counts."""
    return volume.genre_volume_forecast(Catalogue.read(spark, data_dir))


def genre_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's vote-weighted rating over a rolling five-year window."""
    return reception.genre_rating_trend(Catalogue.read(spark, data_dir))


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate titles, votes and weighted rating by type, decade and genre, with all subtotals."""
    return reception.rating_cube(Catalogue.read(spark, data_dir))


def vote_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of votes across titles per decade and genre."""
    return reception.vote_concentration(Catalogue.read(spark, data_dir))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts, lift and weighted rating for genre pairs."""
    return makeup.genre_pairs(Catalogue.read(spark, data_dir))


def runtime_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, exact median and standard deviations of runtime per title type and genre."""
    return makeup.runtime_statistics(Catalogue.read(spark, data_dir))
