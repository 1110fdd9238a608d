"""Streaming jobs over title and crew records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reelbook.defaults import CREW_PERIODS
from reelbook.functions.years import Period, in_any_period
from reelbook.operators.combine import latest_by
from reelbook.operators.ordering import with_row_number
from reelbook.plans.credits import ROLE_COLUMNS, explode_by_person
from reelbook.rankings.genres import compute_growth_by_genre, growth_order
from reelbook.releases.quarantine import QUARANTINE_TABLE, bad_lines
from reelbook.sources.layouts import TITLES
from reelbook.sources.parsing import is_valid_line, parse_lines, split_list_columns
from reelbook.storage.scratch import materialize
from reelbook.storage.steps import (
    AppendTable,
    LatestRecordTable,
    SumTable,
    OverwriteTable,
)
from reelbook.streaming.base import StreamJob


class TitleIngest(StreamJob):
    """Parse a stream of title lines into a typed table, keeping the last valid line per title."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._titles = LatestRecordTable(
            spark,
            self._path(TITLES.table),
            f"{TITLES.schema.toDDL()}, line_no bigint",
            keys=["tconst"],
            order=["line_no"],
        )
        self._quarantine = AppendTable(
            spark,
            self._path(QUARANTINE_TABLE),
            "file_name string, line_no bigint, reason string, raw_line string",
        )

    def result(self) -> DataFrame:
        return split_list_columns(self._titles.read(), TITLES)

    def quarantine(self) -> DataFrame:
        """Return all invalid lines seen so far, each exactly once."""
        return self._quarantine.read()

    def _apply(self, batch: DataFrame, step: int) -> None:
        parsed = parse_lines(batch, TITLES)
        self._quarantine.apply(step, bad_lines(parsed, TITLES))
        titles = parsed.filter(is_valid_line()).select(*TITLES.columns, "line_no")
        self._titles.apply(step, latest_by(titles, ["tconst"], ["line_no"]))


class GenreGrowth(StreamJob):
    """Rank all genres by growth from a stream of titles. Spark's state is two counts per genre."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._ranking = OverwriteTable(
            spark,
            self._path("genre_growth"),
            "place int, genre string, earlier_titles bigint, later_titles bigint, growth bigint",
        )

    def result(self) -> DataFrame:
        return self._ranking.read().orderBy("place")

    def _prepare(self, *streams: DataFrame) -> DataFrame:
        (titles,) = streams
        return compute_growth_by_genre(titles)

    def _apply(self, batch: DataFrame, step: int) -> None:
        # Sorting reads its input twice, so materialize the stateful batch to compute it only once.
        self._ranking.apply(
            step, with_row_number(materialize(batch), growth_order(), "place")
        )


class CrewContributions(StreamJob):
    """Join the title and crew streams to count each person's titles in the given periods.

    The stream-stream join has no watermark, so Spark's join state grows with the catalogue.
    Both sides are pruned to what the count needs before the join.
    """

    def __init__(
        self, spark: SparkSession, folder: str, periods: Sequence[Period] = CREW_PERIODS
    ) -> None:
        super().__init__(spark, folder)
        self._periods = periods
        self._counts = SumTable(
            spark,
            self._path("contributions"),
            "nconst string, contributions bigint",
            ["nconst"],
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _prepare(self, *streams: DataFrame) -> DataFrame:
        titles, crew = streams
        titles_in_periods = titles.filter(
            in_any_period("start_year", self._periods)
        ).select("tconst")
        credited_crew = crew.dropna(how="all", subset=list(ROLE_COLUMNS.values()))
        return explode_by_person(
            credited_crew.join(titles_in_periods, "tconst")
        ).select("nconst")

    def _apply(self, batch: DataFrame, step: int) -> None:
        self._counts.apply(
            step, batch.groupBy("nconst").agg(count("*").alias("contributions"))
        )
