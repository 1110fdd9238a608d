"""Entry points for running the streaming jobs on a data directory.

Each job processes the available files, stops and returns its result table. Rerun it with the same
``output_dir`` to process the files that have arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import CREW, TITLES
from reelbook.sources.tables import stream_lines, stream_rows, stream_updates
from reelbook.storage import files
from reelbook.storage.snapshots import resolve_output_dir
from reelbook.storage.versions import VersionStore
from reelbook.streaming.acclaim import AcclaimChanges
from reelbook.streaming.activity import DailyGenreActivity, UpdateBursts
from reelbook.streaming.ratings import LatestRatings, TopDirectors, TopGenresByDecade
from reelbook.streaming.titles import CrewContributions, GenreGrowth, TitleIngest


def stream_title_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming title lines into a typed table and quarantine invalid lines."""
    job = TitleIngest(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_lines(spark, data_dir, TITLES))


def stream_genre_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the growth ranking of all genres as titles arrive."""
    source_dir, state_dir = _resolve_source_and_state_dirs(spark, data_dir, output_dir)
    return GenreGrowth(spark, state_dir).catch_up(
        stream_rows(spark, source_dir, TITLES)
    )


def stream_crew_contributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each person's contributions from separate title and crew streams."""
    source_dir, state_dir = _resolve_source_and_state_dirs(spark, data_dir, output_dir)
    job = CrewContributions(spark, state_dir)
    return job.catch_up(
        stream_rows(spark, source_dir, TITLES), stream_rows(spark, source_dir, CREW)
    )


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply updates to the ratings table, handling duplicates, late arrivals and withdrawals."""
    job = LatestRatings(
        spark, resolve_output_dir(spark, output_dir), Catalogue.read(spark, data_dir)
    )
    return job.catch_up(stream_updates(spark, data_dir))


def stream_top_genres_by_decade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top three genres per decade as ratings change."""
    catalogue = Catalogue.read(spark, data_dir)
    job = TopGenresByDecade(spark, resolve_output_dir(spark, output_dir), catalogue)
    return job.catch_up(stream_updates(spark, data_dir))


def stream_top_directors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top ten directors as ratings change."""
    job = TopDirectors(
        spark, resolve_output_dir(spark, output_dir), Catalogue.read(spark, data_dir)
    )
    return job.catch_up(stream_updates(spark, data_dir))


def stream_acclaim_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each update that moves a title into or out of the acclaimed set."""
    job = AcclaimChanges(
        spark, resolve_output_dir(spark, output_dir), Catalogue.read(spark, data_dir)
    )
    return job.catch_up(stream_updates(spark, data_dir))


def stream_daily_genre_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count updates per day and genre, routing those over a day late to a separate table."""
    catalogue = Catalogue.read(spark, data_dir)
    job = DailyGenreActivity(spark, resolve_output_dir(spark, output_dir), catalogue)
    return job.catch_up(stream_updates(spark, data_dir))


def stream_update_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of five or more updates to a title, which may indicate a voting campaign."""
    job = UpdateBursts(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_updates(spark, data_dir))


def _resolve_source_and_state_dirs(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[str, str]:
    """Return the source directory for catalogue tables and the job's state directory.

    Each published catalogue version is a full snapshot, so it is processed from scratch in a state
    subdirectory named after it. A restart on the same snapshot resumes from its checkpoint.
    """
    state_dir = resolve_output_dir(spark, output_dir)
    snapshots = VersionStore(spark, data_dir).live()
    if not snapshots:
        return data_dir, state_dir
    return snapshots[-1].path, files.child(state_dir, snapshots[-1].name)
