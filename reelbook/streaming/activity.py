"""Streaming jobs for rating update activity: daily counts and burst detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date

from reelbook.functions.ratings import is_rated
from reelbook.functions.times import (
    interval_literal,
    start_of_day,
    in_date_range,
    time_bucket,
)
from reelbook.history.update_log import (
    UpdateLog,
    earliest_update_per_title,
    save_cutoffs,
)
from reelbook.operators.combine import sum_by
from reelbook.operators.sizing import prefilter
from reelbook.plans.titles import explode_genres
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import UPDATES_SCHEMA
from reelbook.storage.scratch import save
from reelbook.storage.steps import AppendTable, UpsertTable, SumTable
from reelbook.streaming.base import StreamJob


class DailyGenreActivity(StreamJob):
    """Counts updates, distinct titles and withdrawals per publication date and genre.

    Updates received more than ``max_delay`` after publication are excluded from the counts and
    written to a separate late updates table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalogue: Catalogue,
        max_delay: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, folder)
        self._catalogue = catalogue
        self._is_late = col("received_at") > col("published_at") + interval_literal(
            max_delay
        )
        self._log = UpdateLog(spark, self._path("updates"))
        self._late = AppendTable(spark, self._path("late_updates"), UPDATES_SCHEMA)
        self._daily = SumTable(
            spark,
            self._path("daily_genre_activity"),
            "activity_date date, genre string, updates bigint, titles bigint, withdrawals bigint",
            keys=["activity_date", "genre"],
        )

    def result(self) -> DataFrame:
        return self._daily.read()

    def late_updates(self) -> DataFrame:
        """Return the deduplicated updates that exceeded ``max_delay``."""
        return self._late.read()

    def _apply(self, batch_df: DataFrame, step: int) -> None:
        new_updates_df = self._log.record(step, batch_df)
        self._late.apply(step, new_updates_df.filter(self._is_late))

        activity_date = to_date("published_at").alias("activity_date")
        daily_counts = save(
            new_updates_df.filter(~self._is_late)
            .groupBy("tconst", activity_date)
            .agg(
                count("*").alias("updates"), count_if(~is_rated()).alias("withdrawals")
            ),
            first_day=F.min("activity_date"),
            last_day=F.max("activity_date"),
        )
        # A title increments a date's distinct count only in the first step that sees that pair.
        already_counted_df = (
            self._log.read(step)
            .filter(
                in_date_range("published_at", **daily_counts.measures) & ~self._is_late
            )
            .select("tconst", activity_date, lit(0).alias("titles"))
            .transform(prefilter, daily_counts.rows, ["tconst", "activity_date"])
            .distinct()
        )
        activity_df = explode_genres(
            daily_counts.rows.join(
                already_counted_df, ["tconst", "activity_date"], "left"
            )
            .fillna({"titles": 1})
            .join(self._catalogue.titles, "tconst")
        ).select("activity_date", "genre", "updates", "titles", "withdrawals")
        self._daily.apply(step, sum_by(activity_df, ["activity_date", "genre"]))


class UpdateBursts(StreamJob):
    """Sessionizes each title's updates into bursts with no gap longer than ``max_gap``.

    Bursts below ``min_updates`` are also stored, because a late update may extend or merge them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = timedelta(minutes=30),
        min_updates: int = 5,
    ) -> None:
        super().__init__(spark, folder)
        self._max_gap = max_gap
        self._min_updates = min_updates
        self._log = UpdateLog(spark, self._path("updates"))
        self._bursts = UpsertTable(
            spark,
            self._path("bursts"),
            "tconst string, first_at timestamp_ntz, last_at timestamp_ntz, updates bigint, "
            "min_rating decimal(3,1), max_rating decimal(3,1)",
            keys=["tconst", "first_at"],
        )

    def result(self) -> DataFrame:
        return self._bursts.read().filter(col("updates") >= self._min_updates)

    def _apply(self, batch_df: DataFrame, step: int) -> None:
        new_updates_df = self._log.record(step, batch_df)
        cutoffs = save_cutoffs(earliest_update_per_title(new_updates_df))
        session_end = col("last_at") + interval_literal(self._max_gap)

        def filter_affected_bursts(bursts_df: DataFrame) -> DataFrame:
            """Return the bursts that the new updates could affect.

            Safe to apply before merging: bursts only grow, so if an old version of a burst passes
            the filter, its latest version does too.
            """
            min_last_at = start_of_day(
                cutoffs.measures["first_day"]
            ) - interval_literal(self._max_gap)
            recent_df = bursts_df.filter(col("last_at") >= min_last_at)
            return (
                recent_df.join(cutoffs.rows, "tconst")
                .filter(session_end >= col("since"))
                .drop("since")
            )

        affected_bursts_df = self._bursts.read(step, filter_affected_bursts)
        partial_bursts_df = affected_bursts_df.unionByName(self._slots(new_updates_df))
        self._bursts.revise(step, affected_bursts_df, self._join_up(partial_bursts_df))

    def _slots(self, updates_df: DataFrame) -> DataFrame:
        """Pre-aggregate each title's updates into time buckets of length ``max_gap``.

        Updates in the same bucket always belong to the same burst. This limits skew, since even a
        hot title is left with at most one row per bucket.
        """
        bucketed_df = updates_df.select(
            "tconst",
            time_bucket("published_at", self._max_gap).alias("piece"),
            col("published_at").alias("first_at"),
            col("published_at").alias("last_at"),
            lit(1).alias("updates"),
            col("average_rating").alias("min_rating"),
            col("average_rating").alias("max_rating"),
        )
        return _merge_partial_bursts(bucketed_df)

    def _join_up(self, partial_bursts_df: DataFrame) -> DataFrame:
        title_window = Window.partitionBy("tconst").orderBy("first_at", "last_at")
        preceding_window = title_window.rowsBetween(Window.unboundedPreceding, -1)
        prev_session_end = F.max("last_at").over(preceding_window) + interval_literal(
            self._max_gap
        )
        flagged_df = partial_bursts_df.withColumn(
            "after_pause", col("first_at") > prev_session_end
        )
        return _merge_partial_bursts(
            flagged_df.withColumn("piece", count_if("after_pause").over(title_window))
        )


def _merge_partial_bursts(partial_bursts_df: DataFrame) -> DataFrame:
    return (
        partial_bursts_df.groupBy("tconst", "piece")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("updates").alias("updates"),
            F.min("min_rating").alias("min_rating"),
            F.max("max_rating").alias("max_rating"),
        )
        .drop("piece")
    )
