"""Job entry points that compute the rankings from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.publishing.export import export_catalogue
from reelbook.rankings import crew, genres, report, robustness, strict, titles
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.release import Release
from reelbook.storage import files
from reelbook.storage.snapshots import resolve_output_dir, publish


def catalogue_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four files of a release and publish the four headline rankings."""
    return report.publish_report(Release(spark, data_dir), output_dir)


def rank_strict_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Validate the stored and next releases in order, and rank the last one that passed.

    The output is a catalogue of typed tables, with the four rankings in its ``rankings`` directory.
    """
    next_release = Release(spark, release_dir or data_dir)
    tables_dir = resolve_output_dir(spark, output_dir)
    export_dir = files.child(tables_dir, "stored_release")
    export_catalogue(spark, Catalogue.read(spark, data_dir), export_dir)
    strict.validate_and_publish_releases(
        {"stored": Release(spark, export_dir), "next": next_release}, tables_dir
    )
    return strict.rank_published(spark, tables_dir, files.child(tables_dir, "rankings"))


def ranking_changes(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Preview how merging the next release would change the headline rankings."""
    release = Release(spark, release_dir or data_dir)
    return report.ranking_changes(Catalogue.read(spark, data_dir), release)


def genre_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five genres by growth in movies and series from 1990-2000 to 2010-2020."""
    return genres.genre_growth(Catalogue.read(spark, data_dir))


def top_genres_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three genres per decade by vote-weighted rating."""
    return genres.top_genres_by_decade(Catalogue.read(spark, data_dir))


def top_genres_by_decade_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decade's top genres as an array, including ties for third place."""
    return genres.top_genres_by_decade_nested(Catalogue.read(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated directors with at least three acclaimed titles."""
    return crew.top_directors(Catalogue.read(spark, data_dir))


def prolific_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most credited directors and writers of 1995-2000, 2005-2010 and 2015-2020."""
    return crew.prolific_crew(Catalogue.read(spark, data_dir))


def crew_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full contributions leaderboard, sorted by rank."""
    leaderboard = crew.crew_leaderboard(Catalogue.read(spark, data_dir))
    return publish("crew_leaderboard", leaderboard, output_dir)


def top_crew_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten directors and top ten writers per genre, based on acclaimed titles."""
    return crew.top_crew_by_genre(Catalogue.read(spark, data_dir))


def prolific_crew_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most credited people per period, with their rank in the previous period."""
    return crew.prolific_crew_by_period(Catalogue.read(spark, data_dir))


def top_titles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated titles meeting the vote threshold, per title type and genre."""
    return titles.top_titles_by_genre(Catalogue.read(spark, data_dir))


def rating_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rated title's rating and vote percentiles within its type and decade."""
    return titles.rating_percentiles(Catalogue.read(spark, data_dir))


def top_directors_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten directors for each combination of vote and rating thresholds."""
    return robustness.top_directors_by_threshold(Catalogue.read(spark, data_dir))


def top_genres_without_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three genres per decade with and without each genre's most voted title."""
    return robustness.top_genres_without_hits(Catalogue.read(spark, data_dir))
