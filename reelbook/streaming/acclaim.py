"""Streaming detection of titles crossing the rating and vote count thresholds for acclaim."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from reelbook.defaults import ACCLAIM_THRESHOLDS
from reelbook.functions.ratings import AcclaimThresholds
from reelbook.history.update_log import (
    UpdateLog,
    earliest_update_per_title,
    save_cutoffs,
)
from reelbook.operators.combine import latest_by
from reelbook.operators.runs import find_consecutive_runs
from reelbook.operators.skew import salted_join
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import materialize
from reelbook.storage.steps import UpsertTable
from reelbook.streaming.base import StreamJob

_ORDER_COLUMNS = ["published_at", "update_id"]


class AcclaimChanges(StreamJob):
    """Records one row for each update at which a title ``entered`` or ``left`` the acclaimed set.

    A late update can add, move or cancel subsequent changes. Each batch therefore replays a title
    from its earliest new update, deriving the state at that point from the stored changes. Titles
    that are initially acclaimed are stored as ``entered`` with a null ``update_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalogue: Catalogue,
        thresholds: AcclaimThresholds = ACCLAIM_THRESHOLDS,
    ) -> None:
        super().__init__(spark, folder)
        self._catalogue = catalogue
        self._acclaim = thresholds
        self._log = UpdateLog(spark, self._path("updates"))
        self._changes = UpsertTable(
            spark,
            self._path("acclaim_changes"),
            "update_id bigint, tconst string, published_at timestamp_ntz, change_type string",
            keys=["tconst", "update_id"],
        )

    def result(self) -> DataFrame:
        return self._changes.read().filter(isnotnull("update_id"))

    def _begin(self) -> None:
        if self._changes.next_step() == 0:
            acclaimed_df = self._catalogue.ratings.filter(
                self._acclaim.reached()
            ).select(
                "tconst",
                *(lit(None).alias(name) for name in _ORDER_COLUMNS),
                lit("entered").alias("change_type"),
            )
            self._changes.revise(0, self._changes.read(), acclaimed_df)

    def _apply(self, batch_df: DataFrame, step: int) -> None:
        cutoffs = save_cutoffs(
            earliest_update_per_title(self._log.record(step, batch_df))
        )
        existing_df = materialize(
            self._changes.read(
                step, lambda df: salted_join(df, cutoffs.rows, ["tconst"])
            )
        )
        is_before_cutoff = isnull("published_at") | (col("published_at") < col("since"))
        prior_change_df = latest_by(
            existing_df.filter(is_before_cutoff), ["tconst"], _ORDER_COLUMNS
        )
        initial_states_df = cutoffs.rows.join(prior_change_df, "tconst", "left").select(
            "tconst", coalesce("change_type", lit("left")).alias("change_type")
        )
        state = (
            when(self._acclaim.reached(), "entered")
            .otherwise("left")
            .alias("change_type")
        )
        replayed_df = self._log.tails(cutoffs).select("tconst", *_ORDER_COLUMNS, state)

        # The initial state has a null timestamp and sorts first, so each later run marks a change.
        states_df = replayed_df.unionByName(initial_states_df, allowMissingColumns=True)
        runs_df = find_consecutive_runs(
            states_df, ["tconst"], _ORDER_COLUMNS, "change_type"
        )
        changes_df = runs_df.select("tconst", "first.*", "change_type").filter(
            isnotnull("update_id")
        )
        self._changes.revise(
            step, existing_df.filter(~is_before_cutoff).drop("since"), changes_df
        )
