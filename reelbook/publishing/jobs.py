"""Jobs that publish derived tables and files from a data directory and return their output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelbook.publishing import bridges, buckets, export, profiles, sample
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.snapshots import resolve_output_dir, publish


def export_catalogue_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored tables as a tab-separated release that the loaders can read."""
    return export.export_catalogue(spark, Catalogue.read(spark, data_dir), output_dir)


def store_by_title_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write titles, ratings and crew in 100 buckets by title id and return each title's bucket."""
    store_dir = resolve_output_dir(spark, output_dir)
    buckets.write_bucketed(spark, Catalogue.read(spark, data_dir), store_dir)
    return buckets.locate_titles(buckets.read_bucketed(spark, store_dir))


def publish_title_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decades: Sequence[int | None] | None = None,
) -> DataFrame:
    """Publish each title with its rating, genres and crew names, partitioned by decade."""
    profiles_dir = resolve_output_dir(spark, output_dir)
    profiles.publish_profiles(
        spark, Catalogue.read(spark, data_dir), profiles_dir, decades
    )
    return profiles.read_profiles(spark, profiles_dir)


def title_genre_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per title and genre."""
    bridge_df = bridges.title_genre_bridge(Catalogue.read(spark, data_dir))
    return publish("title_genre_bridge", bridge_df, output_dir)


def crew_credit_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per title and credited person, with roles and name."""
    bridge_df = bridges.crew_credit_bridge(Catalogue.read(spark, data_dir))
    return publish("crew_credit_bridge", bridge_df, output_dir)


def catalogue_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a 10% sample of titles with their ratings, crew and people."""
    return sample.publish_sample(spark, Catalogue.read(spark, data_dir), output_dir)
