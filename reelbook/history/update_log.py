"""An append-only log that stores every rating update exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from reelbook.functions.times import start_of_day, in_date_range
from reelbook.operators.sizing import prefilter
from reelbook.operators.skew import salted_join
from reelbook.sources.layouts import UPDATES_SCHEMA
from reelbook.storage.scratch import MaterializedTable, save
from reelbook.storage.steps import AppendTable


class UpdateLog(AppendTable):
    """A log that deduplicates updates however late they arrive, which a watermark cannot do.

    Lookups are limited to a range of ``published_at``. The feed arrives roughly in that order, so
    Parquet statistics let them skip most of the log.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        super().__init__(spark, table_dir, UPDATES_SCHEMA)

    def record(self, step: int, updates: DataFrame) -> DataFrame:
        """Append and return the updates not already recorded by an earlier step."""
        unseen = updates.distinct()
        if self._versions.live(before=step):
            day = to_date("published_at")
            first_day, last_day = updates.select(F.min(day), F.max(day)).first()
            seen = self.read(step).filter(
                in_date_range("published_at", first_day, last_day)
            )
            unseen = unseen.join(
                prefilter(seen, updates, ["update_id"]), "update_id", "left_anti"
            )
        return self.apply(step, unseen)

    def tails(self, cutoffs: MaterializedTable) -> DataFrame:
        """Return each title's updates at or after its ``since`` cutoff from ``save_cutoffs``."""
        recent = self.read().filter(
            col("published_at") >= start_of_day(cutoffs.measures["first_day"])
        )
        joined = salted_join(recent, cutoffs.rows, ["tconst"])
        return joined.filter(col("published_at") >= col("since")).drop("since")


def earliest_update_per_title(updates: DataFrame) -> DataFrame:
    """Return each title's earliest update time, ``since``, from which its history may be stale."""
    return updates.groupBy("tconst").agg(F.min("published_at").alias("since"))


def save_cutoffs(cutoffs: DataFrame) -> MaterializedTable:
    """Materialize the per-title (``tconst``, ``since``) cutoffs and record the earliest date."""
    return save(cutoffs, first_day=F.min(to_date("since")))
