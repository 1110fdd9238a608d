"""Streaming jobs that track each title's current rating from the rating update feed."""

import math
from abc import abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from reelbook import defaults
from reelbook.functions.ratings import is_rated
from reelbook.operators.combine import latest_by
from reelbook.operators.ranking import top_k
from reelbook.plans.credits import join_person_names
from reelbook.rankings.crew import (
    aggregate_acclaimed_films,
    ranking_order,
    compute_mean_film_ratings,
)
from reelbook.rankings.genres import genre_decade_totals, rank_decade_totals
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import CREW, PEOPLE, TITLES, TableLayout
from reelbook.storage.scratch import materialize, scratch_scope
from reelbook.storage.steps import (
    AppendTable,
    BucketSpec,
    LatestRecordTable,
    SumTable,
    OverwriteTable,
)
from reelbook.streaming.base import StreamJob

BUCKET_ROWS_SETTING = "spark.reelbook.stateBucketRows"
_DEFAULT_BUCKET_ROWS = 100_000
_MAX_BUCKETS = 16_384

_ORDER_COLUMNS = ["published_at", "update_id"]
_RATING_SCHEMA = """
    tconst string, average_rating decimal(3,1), num_votes int,
    published_at timestamp_ntz, update_id bigint
"""


class LatestRatings(StreamJob):
    """Maintain current ratings by upserting each title's latest update over the catalogue's.

    A withdrawn rating is stored as a tombstone (a row without a rating), so that an older,
    late-arriving update cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str, catalogue: Catalogue) -> None:
        super().__init__(spark, folder)
        self._catalogue = catalogue

    @cached_property
    def _ratings(self) -> LatestRecordTable:
        folder = self._path("title_ratings")
        buckets = self._buckets("tconst")
        return LatestRecordTable(
            self._spark, folder, _RATING_SCHEMA, ["tconst"], _ORDER_COLUMNS, buckets
        )

    def _buckets(self, key: str) -> BucketSpec | None:
        """Return the bucket spec for the state tables: None, as this job does no key lookups."""
        return None

    def result(self) -> DataFrame:
        return self._ratings.read().filter(is_rated()).drop("update_id")

    def _begin(self) -> None:
        if self._ratings.next_step() == 0:
            null_order_columns = {name: lit(None) for name in _ORDER_COLUMNS}
            self._ratings.apply(
                0, self._catalogue.ratings.withColumns(null_order_columns)
            )

    def _apply(self, batch: DataFrame, step: int) -> None:
        self._store_newest(batch, step)

    def _store_newest(self, batch: DataFrame, step: int) -> DataFrame:
        return self._ratings.apply(
            step, latest_by(batch.drop("received_at"), ["tconst"], _ORDER_COLUMNS)
        )


class _RatingRanking(LatestRatings):
    """Base class for rankings over aggregated current ratings, published after every micro-batch.

    Each batch updates the totals incrementally by retracting superseded ratings and adding the
    new ones. The ratings and an initial snapshot of the catalogue's ``copied_columns`` are
    hash-bucketed, so a batch reads only the buckets that contain its titles and people.
    """

    copied_columns: dict[TableLayout, list[str]]
    totals_schema: str
    totals_keys: list[str]
    ranking_schema: str

    def __init__(self, spark: SparkSession, folder: str, catalogue: Catalogue) -> None:
        super().__init__(spark, folder, catalogue)
        self._totals = SumTable(
            spark, self._path("totals"), self.totals_schema, self.totals_keys
        )
        self._ranking = OverwriteTable(
            spark, self._path("ranking"), self.ranking_schema
        )

    def result(self) -> DataFrame:
        if self._ranking.next_step() == 0:
            return self._rank(self._totals.read())
        return self._ranking.read()

    @abstractmethod
    def _total(self, ratings: DataFrame) -> DataFrame:
        """Aggregate materialized ratings, which may have a ``sign`` column, into totals."""

    @abstractmethod
    def _rank(self, totals: DataFrame) -> DataFrame:
        """Compute the ranking from the totals."""

    @cached_property
    def _bucket_count(self) -> int:
        """Number of buckets, derived from the initial catalogue size and stored with the tables."""
        metadata_table = OverwriteTable(
            self._spark, self._path("bucketing"), "buckets int"
        )
        if metadata_table.next_step() == 0:
            max_rows = max(
                self._catalogue.table(layout).count() for layout in self.copied_columns
            )
            rows_per_bucket = int(
                self._spark.conf.get(BUCKET_ROWS_SETTING, str(_DEFAULT_BUCKET_ROWS))
            )
            n_buckets = min(math.ceil(max_rows / rows_per_bucket) or 1, _MAX_BUCKETS)
            metadata_table.apply(
                0, self._spark.sql("SELECT :n AS buckets", args={"n": n_buckets})
            )
        return metadata_table.read().first().buckets

    def _buckets(self, key: str) -> BucketSpec:
        return BucketSpec(key, self._bucket_count)

    def _copy_of(self, layout: TableLayout) -> AppendTable:
        schema = StructType(
            [layout.schema[name] for name in self.copied_columns[layout]]
        )
        return AppendTable(
            self._spark, self._path(layout.table), schema, self._buckets(layout.key)
        )

    def _begin(self) -> None:
        super()._begin()
        if self._totals.next_step() == 0:
            for layout in self.copied_columns:
                self._copy_of(layout).apply(0, self._catalogue.table(layout))
            with scratch_scope(self._spark):
                self._totals.apply(0, self._total(self._ratings.added_since(0)))

    def _apply(self, batch: DataFrame, step: int) -> None:
        latest_updates = self._store_newest(batch, step)
        self._totals.apply(
            step, self._total(materialize(self._signed_changes(latest_updates, step)))
        )
        self._ranking.apply(step, self._rank(self._totals.read()))

    def _signed_changes(self, latest_updates: DataFrame, step: int) -> DataFrame:
        """Return the old rating (sign -1) and new rating (+1) of titles with a newer update."""

        def signed_rating(sign: int) -> Column:
            return struct(
                *_ORDER_COLUMNS, "average_rating", "num_votes", lit(sign).alias("sign")
            )

        previous_ratings = self._ratings.look_up(latest_updates, before=step)
        old, new = col("old"), col("new")
        return (
            latest_updates.select("tconst", signed_rating(1).alias("new"))
            .join(
                previous_ratings.select("tconst", signed_rating(-1).alias("old")),
                "tconst",
                "left",
            )
            .filter(old.isNull() | (new.dropFields("sign") > old.dropFields("sign")))
            .select("tconst", inline(array(old, new)))
            .filter(is_rated())
        )


class TopGenresByDecade(_RatingRanking):
    """Rank the top genres of each decade by current ratings."""

    copied_columns = {TITLES: ["tconst", "start_year", "genres"]}
    totals_schema = """
        decade int, genre string,
        title_count bigint, total_votes bigint, rating_points decimal(24,1)
    """
    totals_keys = ["decade", "genre"]
    ranking_schema = (
        "decade int, place int, genre string, title_count bigint, weighted_avg double"
    )

    def _total(self, ratings: DataFrame) -> DataFrame:
        return genre_decade_totals(self._copy_of(TITLES).look_up(ratings), ratings)

    def _rank(self, totals: DataFrame) -> DataFrame:
        return rank_decade_totals(totals).orderBy("decade", "place")


class TopDirectors(_RatingRanking):
    """Rank the top directors by current ratings."""

    copied_columns = {CREW: ["tconst", "directors"], PEOPLE: ["nconst", "primary_name"]}
    totals_schema = (
        "nconst string, primary_name string, film_count bigint, rating_tenths bigint"
    )
    totals_keys = ["nconst", "primary_name"]
    ranking_schema = """
        place int, nconst string, primary_name string, film_count bigint, avg_rating double
    """

    def _total(self, ratings: DataFrame) -> DataFrame:
        acclaimed = ratings.filter(defaults.ACCLAIM_THRESHOLDS.reached())
        totals = materialize(
            aggregate_acclaimed_films(self._copy_of(CREW).look_up(acclaimed), ratings)
        )
        return join_person_names(totals, self._copy_of(PEOPLE).look_up(totals))

    def _rank(self, totals: DataFrame) -> DataFrame:
        return top_k(
            compute_mean_film_ratings(totals),
            ranking_order("avg_rating"),
            defaults.CREW_TOP_N,
        )
