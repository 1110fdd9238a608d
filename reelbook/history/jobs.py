"""Job entry points that build the rating history from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.history import month_ends
from reelbook.history.spells import RatingHistory
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.tables import read_updates
from reelbook.storage.snapshots import resolve_output_dir, publish


def rating_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 table of title ratings; reruns merge new and late-arriving updates."""
    history = RatingHistory(spark, resolve_output_dir(spark, output_dir))
    history.add(read_updates(spark, data_dir))
    return history.read()


def month_end_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish month-end rating snapshots, partitioned by month."""
    ratings = Catalogue.read(spark, data_dir).ratings
    snapshots = month_ends.month_end_ratings(ratings, read_updates(spark, data_dir))
    return publish(
        "month_end_ratings", snapshots, output_dir, partition_by=["month_start"]
    )


def month_end_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decade's top three genres as of each month end."""
    catalogue = Catalogue.read(spark, data_dir)
    return month_ends.month_end_top_genres(catalogue, read_updates(spark, data_dir))
