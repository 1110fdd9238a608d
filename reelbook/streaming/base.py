"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelbook.operators.skew import get_shuffle_partitions
from reelbook.storage import files
from reelbook.storage.scratch import is_local, scratch_scope

_OFF_HEAP_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_start_lock = Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that incrementally maintain the tables in one directory.

    The checkpoint is stored in the same directory, so a restarted job resumes where the previous
    run stopped. Step 0 of its tables holds the initial state; micro-batch ``n`` is step
    ``n + 1``.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        self._begin()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
            .option("checkpointLocation", self._path("checkpoint"))
            .trigger(**trigger)
        )
        with _start_lock, _default_state_settings(self._spark):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, step: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def _begin(self) -> None:
        """Write the initial state, if the job has one and it hasn't been written yet."""

    def _prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``_apply``."""
        (stream_df,) = streams
        return stream_df

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self._spark):
            self._apply(batch_df, batch_id + 1)

    def _path(self, name: str) -> str:
        return files.child(self._folder, name)


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Default the state store provider and shuffle partitions, if unset, while a query starts.

    Both are fixed for the lifetime of a checkpoint. State that is never evicted must be stored
    off-heap, and Spark's default of 200 partitions is too many for one machine and too few for a
    large cluster.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, get_shuffle_partitions(spark))
    )
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _OFF_HEAP_STATE_STORE,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
