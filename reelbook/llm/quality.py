"""A quality classifier: a calibrated Gaussian-kernel ridge model over document statistics."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, stddev_pop, xxhash64

from reelbook.llm.kernel_ridge import FOLDS, CalibratedRidge, FourierFeatures
from reelbook.llm.rows import binary_labels, select_id_and_text
from reelbook.llm.text_statistics import STATISTICS, text_statistics
from reelbook.llm.workers import Batches, map_batches, slice_batches
from reelbook.operators.skew import salted_join
from reelbook.storage.scratch import materialize, save

# Each task emits megabytes of normal equations, so amortize that cost over many rows.
_EXAMPLES_PER_TASK = 20_000
_MIN_STDDEV = 0.01


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and ``inputs``, the statistics of each row's full ``text``.

    This is the only pass over the texts. Null text is treated as empty. Null ids and duplicate
    rows are kept, and other columns are ignored.
    """

    def extract_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(STATISTICS)
            inputs = pa.ListArray.from_arrays(
                offsets, text_statistics(batch["text"]).ravel()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "inputs": inputs})

    schema = "doc_id long, inputs array<float>"
    return materialize(map_batches(select_id_and_text(docs), extract_features, schema))


def fit_quality_model(
    doc_features: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> CalibratedRidge:
    """Fit a model on the ``doc_features`` rows matched in ``labels`` (``doc_id``, ``quality``).

    The kernel ``bandwidth`` is in standard deviations, computed over all documents. Null ids and
    labels are skipped, conflicting labels resolve to positive, and duplicate rows count each time.
    With no examples every score is 0.5; with a single class, every score is that class's label.
    """
    inputs = col("inputs")
    stddevs = doc_features.agg(
        *(stddev_pop(inputs[i]) for i in range(len(STATISTICS)))
    ).first()
    bandwidths = bandwidth * np.maximum(
        [stddev or 0 for stddev in stddevs], _MIN_STDDEV
    )
    # Assign duplicate texts to the same fold to prevent data leakage during calibration.
    fold = pmod(xxhash64("inputs"), lit(FOLDS)).alias("fold")
    labelled = salted_join(doc_features, binary_labels(labels, "quality"), ["doc_id"])
    examples = save(labelled.select("inputs", "label", fold))
    model = CalibratedRidge.fit(
        examples.rows.coalesce(math.ceil(examples.count / _EXAMPLES_PER_TASK) or 1),
        FourierFeatures.draw(bandwidths, n_features, seed),
        penalty,
    )
    examples.discard()
    return model


def score_quality(doc_features: DataFrame, model: CalibratedRidge) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that it is high quality.

    Identical texts get identical scores. Empty input returns an empty DataFrame.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            inputs = batch["inputs"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": model(inputs)})

    return map_batches(doc_features, score_batches, "doc_id long, score double")
