"""Sparse logistic regression over the words and word prefixes that predict a label.

Spark counts every term in the training examples by label, and only terms that are significantly
more frequent in the positive class become features. Fitting the weights jointly then suppresses
terms that merely co-occur with the predictive ones, such as the words of a much duplicated example.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, zeroifnull

from reelbook.llm.arrays import lengths_to_offsets
from reelbook.llm.workers import Batches, map_batches, slice_batches
from reelbook.storage.scratch import save

# A term is a word prefix of one of these lengths, or a whole word with a trailing space.
_PREFIX_LENGTHS = (4, 5, 6, 7, 8)

_MIN_POSITIVE_TEXTS = 2
_MIN_RATE_RATIO = 5.0
_MIN_LOG_LIKELIHOOD_RATIO = 9.0

# Longer texts have more spurious matches, so counts are length-normalized above about this size.
_TYPICAL_WORDS = 200
_L2_PENALTY = 0.1
_COORDINATE_DESCENT_PASSES = 60
_TEXT_SLICE_BYTES = 2 << 20


@dataclass(frozen=True, eq=False)
class TermClassifier:
    """A logistic regression model: the selected ``terms``, their ``weights`` and a ``bias``."""

    terms: list[str]
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, examples: DataFrame, max_terms: int) -> "TermClassifier":
        """Fit on a materialized, bounded table of space-separated ``text`` and a 0/1 ``label``."""
        terms = _select_discriminative_terms(examples, max_terms)
        schema = "label int, columns array<int>, values array<double>"
        features = map_batches(
            examples, partial(_feature_rows, terms), schema
        ).toArrow()
        columns, values = (
            features[name].combine_chunks() for name in ("columns", "values")
        )
        weights, bias = _fit_logistic(
            features["label"].to_numpy(),
            columns.value_parent_indices().to_numpy(),
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
            len(terms),
        )
        return cls(
            [t for t, weight in zip(terms, weights) if weight],
            weights[weights > 0],
            bias,
        )

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        rows, columns, values = _extract_sparse_features(texts, self.terms)
        return _sigmoid(
            self.bias + np.bincount(rows, values * self.weights[columns], len(texts))
        )


class _WordOccurrences:
    """Dictionary-encoded words of a text batch, with the row and word index of each occurrence."""

    def __init__(self, texts: pa.Array) -> None:
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        encoded = word_lists.flatten().dictionary_encode()
        self.lengths = word_lists.value_lengths().to_numpy()
        self.rows = word_lists.value_parent_indices().to_numpy()
        self.words = encoded.indices.to_numpy()
        self._ended = pc.binary_join_element_wise(encoded.dictionary, " ", "")

    def terms(self) -> list[pa.Array]:
        """Return the whole-word terms, then one array per prefix length (null if too short)."""
        sizes = pc.utf8_length(self._ended)
        return [
            self._ended,
            *(
                pc.if_else(
                    pc.greater(sizes, n),
                    pc.utf8_slice_codeunits(self._ended, 0, n),
                    None,
                )
                for n in _PREFIX_LENGTHS
            ),
        ]

    def count(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, term id, count) arrays, given a term id per distinct word (-1 for none)."""
        term_ids = term_ids[self.words]
        matched = term_ids >= 0
        pairs, counts = np.unique(
            self.rows[matched] << 32 | term_ids[matched], return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _extract_sparse_features(
    texts: pa.Array, terms: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero features in COO format, as (row, column, value) arrays."""
    words = _WordOccurrences(texts)
    vocab = pa.array(terms, pa.string())
    term_counts = [
        words.count(pc.index_in(array, vocab).fill_null(-1).to_numpy())
        for array in words.terms()
    ]
    rows, columns, counts = map(np.concatenate, zip(*term_counts))
    return rows, columns, np.log1p(counts / (1 + words.lengths[rows] / _TYPICAL_WORDS))


def _feature_rows(terms: list[str], batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _TEXT_SLICE_BYTES):
        rows, columns, values = _extract_sparse_features(batch["text"], terms)
        row_order = np.argsort(rows, kind="stable")
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch))).astype(
            np.int32
        )
        flat_arrays = [columns[row_order].astype(np.int32), values[row_order]]
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array) for array in flat_arrays
        ]
        yield pa.record_batch(
            [batch["label"], *list_arrays], ["label", "columns", "values"]
        )


def _count_terms(batches: Batches) -> Batches:
    """Yield each term's positive document count and its sublinear term frequency per label."""
    for batch in slice_batches(batches, "text", 2 * _TEXT_SLICE_BYTES):
        words = _WordOccurrences(batch["text"])
        labels = batch["label"].to_numpy()
        for term_array in words.terms():
            terms = term_array.dictionary_encode()
            rows, term_ids, counts = words.count(terms.indices.fill_null(-1).to_numpy())
            term_freqs = np.sqrt(np.minimum(counts, 9))
            sum_by_term = partial(np.bincount, term_ids)
            is_positive = labels[rows]
            yield pa.record_batch(
                {
                    "term": terms.dictionary,
                    "texts": sum_by_term(is_positive).astype(np.float64),
                    "positive": sum_by_term(term_freqs * is_positive).astype(
                        np.float64
                    ),
                    "negative": sum_by_term(term_freqs * (1 - is_positive)).astype(
                        np.float64
                    ),
                }
            )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most strongly associated with label 1, using a likelihood ratio test."""
    schema = "term string, texts double, positive double, negative double"
    sums = [F.sum(name).alias(name) for name in ("texts", "positive", "negative")]
    counts = save(
        map_batches(examples, _count_terms, schema).groupBy("term").agg(*sums),
        positive=F.sum("positive"),
        negative=F.sum("negative"),
    )
    if not (counts.measures["positive"] and counts.measures["negative"]):
        return []
    positive_rate = counts.measures["positive"] / sum(counts.measures.values())
    positive = col("positive")
    negative = col("negative")
    log_likelihood_ratio = sum(
        zeroifnull(observed * log(observed / (positive + negative) / expected_rate))
        for observed, expected_rate in (
            (positive, positive_rate),
            (negative, 1 - positive_rate),
        )
    )
    candidates = counts.rows.filter(
        (col("texts") >= _MIN_POSITIVE_TEXTS)
        & (positive / positive_rate >= _MIN_RATE_RATIO * negative / (1 - positive_rate))
        & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    top_terms = candidates.orderBy(
        F.round(log_likelihood_ratio, 6).desc(), "term"
    ).limit(max_terms)
    terms = [row.term for row in top_terms.collect()]
    counts.discard()
    return terms


def _fit_logistic(
    labels: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by coordinate descent with Newton steps."""
    column_order = np.argsort(columns, kind="stable")
    offsets = lengths_to_offsets(np.bincount(columns, minlength=n_features))
    features = [
        (rows[part], values[part]) for part in np.split(column_order, offsets)[1:-1]
    ]
    weights = np.zeros(n_features)
    # A prior of two pseudo-observations, mostly negative, keeps the bias finite even with no data.
    prior_count, prior_rate = 2, 0.25
    bias = float(np.log(prior_rate / (1 - prior_rate)))
    logits = np.full(len(labels), bias)
    for _ in range(_COORDINATE_DESCENT_PASSES):
        probs = _sigmoid(logits)
        base_prob = _sigmoid(bias)
        gradient = (probs - labels).sum() + prior_count * (base_prob - prior_rate)
        hessian = (probs * (1 - probs)).sum() + prior_count * base_prob * (
            1 - base_prob
        )
        step = np.clip(-gradient / hessian, -1, 1)
        bias += step
        logits += step
        for column, (row_ids, feature_values) in enumerate(features):
            probs = _sigmoid(logits[row_ids])
            gradient = (
                probs - labels[row_ids]
            ) @ feature_values + _L2_PENALTY * weights[column]
            hessian = (probs * (1 - probs)) @ feature_values**2 + _L2_PENALTY
            step = max(np.clip(-gradient / hessian, -1, 1), -weights[column])
            weights[column] += step
            logits[row_ids] += step * feature_values
    return weights, float(bias)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
