"""Calibrated Gaussian kernel ridge regression using random Fourier features.

Each task accumulates the normal equations for its partition, and only those partial sums are
merged and solved. Sums are tracked per fold, which gives every row an out-of-fold score without an
extra training pass. Isotonic regression on those scores calibrates them into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit

from reelbook.llm.workers import Batches, map_batches

FOLDS = 5

_ROWS_PER_BATCH = 4096
_SCORE_BINS = 200


@dataclass(frozen=True, eq=False)
class FourierFeatures:
    """A feature map whose inner products approximate ``exp(-|x - y|^2 / (2 * bandwidth^2))``."""

    directions: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random Fourier features with a separate bandwidth per input dimension."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(bandwidths), n_features // 2)
        )
        return cls(samples / bandwidths[:, None])

    @property
    def size(self) -> int:
        """The number of features, including the intercept."""
        return 2 * self.directions.shape[1] + 1

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        """Return a cosine and a sine per direction, followed by a constant 1 for the intercept."""
        angles = inputs @ self.directions
        sinusoids = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([sinusoids, np.ones((len(inputs), 1))])


@dataclass(frozen=True, eq=False)
class CalibratedRidge:
    """A ridge model with an isotonic map from raw ``scores`` to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, features: FourierFeatures, penalty: float
    ) -> "CalibratedRidge":
        """Fit on all rows of a materialized DataFrame of ``inputs``, 0/1 ``label`` and ``fold``."""
        equations = _normal_equations(examples, features)
        total = equations.sum(axis=0)
        fold_weights = np.array(
            [_solve_ridge(total - held_out, penalty) for held_out in equations]
        )
        score_batches = partial(_score_out_of_fold, features, fold_weights)
        # The targets are 0 and 1, so clipping scores to [-1, 2] and binning them loses very little.
        score_bin = F.round(least(greatest("score", lit(-1)), lit(2)) * _SCORE_BINS)
        bins = (
            map_batches(examples, score_batches, "score double, label int")
            .groupBy((score_bin / _SCORE_BINS).alias("score"))
            .agg(F.sum("label"), count("*"))
        )
        return cls(
            features,
            _solve_ridge(total, penalty),
            *fit_isotonic(sorted(bins.collect()))
        )

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each input row."""
        probabilities = np.interp(
            self.features(inputs) @ self.weights, self.scores, self.chances
        )
        # Round to preserve ties: floating-point error in a matrix product varies by row position.
        return probabilities.round(9)


def fit_isotonic(bins: list[tuple[float, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of an isotonic fit to ``(score, positives, total)`` bins sorted by score.

    Uses the pool adjacent violators algorithm. Empty input gives a constant 0.5.
    """
    pools: list[tuple[float, float, int, int]] = []
    for high, positives, total in bins:
        low = high
        while pools and pools[-1][2] * total >= positives * pools[-1][3]:
            low, _, prev_positives, prev_total = pools.pop()
            positives, total = positives + prev_positives, total + prev_total
        pools.append((low, high, positives, total))
    knots = {
        edge: positives / total for *edges, positives, total in pools for edge in edges
    }
    return tuple(map(np.array, zip(*(knots or {0.0: 0.5}).items())))


def _iter_example_batches(
    batches: Batches, features: FourierFeatures
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the feature matrix, labels and folds in chunks of at most ``_ROWS_PER_BATCH`` rows."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            inputs = chunk["inputs"].flatten().to_numpy().reshape(len(chunk), -1)
            yield features(inputs), chunk["label"].to_numpy(), chunk["fold"].to_numpy()


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the augmented matrix ``[Z'Z | Z'y]`` for each fold."""
    size = features.size
    shape = (FOLDS * size, size + 1)
    schema = "row long, sums array<double>"

    def to_record_batch(row_indices: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(len(row_indices) + 1, dtype=np.int32) * shape[1]
        row_values = pa.ListArray.from_arrays(offsets, sums[row_indices].ravel())
        return pa.record_batch({"row": row_indices, "sums": row_values})

    def sum_batches(batches: Batches) -> np.ndarray:
        sums = np.zeros(shape)
        for batch in batches:
            values = batch["sums"].flatten().to_numpy().reshape(-1, shape[1])
            np.add.at(sums, batch["row"].to_numpy(), values)
        return sums

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros(shape)
        for feature_matrix, labels, folds in _iter_example_batches(batches, features):
            for fold in np.unique(folds):
                augmented = np.column_stack(
                    [feature_matrix[folds == fold], labels[folds == fold]]
                )
                sums[fold * size : (fold + 1) * size] += augmented[:, :-1].T @ augmented
        yield to_record_batch(np.flatnonzero(sums.any(axis=1)), sums)

    def merge_sums(batches: Batches) -> Batches:
        sums = sum_batches(batches)
        yield to_record_batch(np.flatnonzero(sums.any(axis=1)), sums)

    # Reduce each matrix row in a single task, so that the driver collects it only once.
    partial_sums = map_batches(examples, sum_partition, schema)
    merged = map_batches(partial_sums.repartition("row"), merge_sums, schema)
    return sum_batches(merged.toArrow().to_batches()).reshape(FOLDS, size, size + 1)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    # The intercept gets a negligible penalty, just enough to keep the system solvable with no data.
    penalties = np.append(np.full(len(equations) - 1, penalty), 1e-9)
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def _score_out_of_fold(
    features: FourierFeatures, weights: np.ndarray, batches: Batches
) -> Batches:
    for feature_matrix, labels, folds in _iter_example_batches(batches, features):
        yield pa.record_batch(
            {"score": (feature_matrix * weights[folds]).sum(axis=1), "label": labels}
        )
