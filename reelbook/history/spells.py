"""Per-title rating history as validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from reelbook.functions.ratings import is_rated
from reelbook.history.update_log import (
    UpdateLog,
    earliest_update_per_title,
    save_cutoffs,
)
from reelbook.operators.combine import latest_by
from reelbook.operators.runs import find_consecutive_runs
from reelbook.operators.skew import HotKeys
from reelbook.storage import files
from reelbook.storage.steps import UpsertTable

_INTERVAL_SCHEMA = """
    tconst string, valid_from timestamp_ntz, valid_to timestamp_ntz,
    average_rating decimal(3,1), updates bigint, last_votes int
"""


def build_rating_intervals(updates: DataFrame) -> DataFrame:
    """Build one interval per run of a title's updates with the same rating and no withdrawal.

    An interval is valid until the first update after its run. If a title has several updates with
    the same timestamp, only the one with the highest ``update_id`` is kept.
    """
    rating = when(is_rated(), col("average_rating")).alias("average_rating")
    deduplicated = latest_by(
        updates.select("tconst", "published_at", "update_id", rating, "num_votes"),
        keys=["tconst", "published_at"],
        order=["update_id"],
    ).drop("update_id")
    runs = find_consecutive_runs(
        deduplicated, ["tconst"], ["published_at"], "average_rating"
    )
    return runs.filter(isnotnull("average_rating")).select(
        "tconst",
        col("first.published_at").alias("valid_from"),
        col("next.published_at").alias("valid_to"),
        "average_rating",
        col("length").alias("updates"),
        col("last.num_votes").alias("last_votes"),
    )


class RatingHistory:
    """A persisted ``build_rating_intervals`` table that accepts update batches in any order."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._log = UpdateLog(spark, files.child(base_dir, "updates"))
        self._spells = UpsertTable(
            spark,
            files.child(base_dir, "rating_history"),
            _INTERVAL_SCHEMA,
            ["tconst", "valid_from"],
        )

    def read(self) -> DataFrame:
        """Return the current state of the history table."""
        return self._spells.read()

    def add(self, updates: DataFrame) -> None:
        """Ingest a batch, which may overlap earlier ones, and recompute the affected intervals."""
        step = self._log.next_step()
        first_unapplied = self._spells.next_step()
        self._log.record(step, updates)
        existing = self._spells.read()
        if first_unapplied == 0:
            self._spells.revise(
                step, existing, build_rating_intervals(self._log.read())
            )
            return

        # Recompute each title from the last interval that starts before its earliest new update.
        # New updates include any that an interrupted run logged but did not apply.
        affected_titles = earliest_update_per_title(
            self._log.added_since(first_unapplied)
        )
        hot_keys = HotKeys(self._spells.added_since(0), ["tconst"])
        interval_starts = (
            hot_keys.join(existing, affected_titles)
            .filter(col("valid_from") < col("since"))
            .groupBy("tconst")
            .agg(F.max("valid_from").alias("spell_start"))
        )
        since = coalesce("spell_start", "since").alias("since")
        cutoffs = save_cutoffs(
            affected_titles.join(interval_starts, "tconst", "left").select(
                "tconst", since
            )
        )
        stale = hot_keys.join(existing, cutoffs.rows).filter("valid_from >= since")
        self._spells.revise(
            step, stale.drop("since"), build_rating_intervals(self._log.tails(cutoffs))
        )
