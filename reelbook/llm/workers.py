"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from reelbook.llm.rows import sanitize_text
from reelbook.operators.skew import get_shuffle_partitions
from reelbook.shipping import ship_library

Batches = Iterator[pa.RecordBatch]

# Target slice size. Vectorized code needs many times its input size in working memory.
SLICE_BYTES = 1 << 20

# Both the JVM (off-heap) and Python hold several copies of an Arrow batch. This limit applies
# unless the session already sets one. It does not affect results.
BATCH_BYTES = 7 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` after configuring the session and shipping this library to executors."""
    _prepare(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound group sizes."""
    return _repartition_and_group(df, keys).applyInArrow(
        lambda group: func(group), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` to each cogroup. The caller must bound group sizes."""
    cogrouped = _repartition_and_group(left, keys).cogroup(
        _repartition_and_group(right, keys)
    )
    return cogrouped.applyInArrow(
        lambda left_group, right_group: func(left_group, right_group), schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to slices of texts, with nulls as empty strings."""
    _prepare(spark)

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        spans = _spans_by_bytes(texts, slice_bytes)
        return pa.concat_arrays([func(texts[start:stop]) for start, stop in spans])

    return lambda text: apply_to_slices(sanitize_text(text))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about ``slice_bytes`` in ``column``."""
    for batch in batches:
        for start, stop in _spans_by_bytes(batch[column], slice_bytes):
            yield batch.slice(start, stop - start)


def spans_by_size(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Return consecutive index ranges, each under ``target_size`` excluding its last element."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def _repartition_and_group(df: DataFrame, keys: list[str]) -> GroupedData:
    _prepare(df.sparkSession)
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _spans_by_bytes(values: pa.Array, slice_bytes: int) -> list[tuple[int, int]]:
    # A fixed per-row overhead also bounds the number of empty values in a slice.
    return spans_by_size(
        pc.binary_length(values).fill_null(0).to_numpy() + 32, slice_bytes
    )


def _prepare(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    ship_library(spark)
