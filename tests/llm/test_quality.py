"""Tests that the quality classifier matches reference formulas and detects low-quality text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelbook.llm import queries
from reelbook.llm.kernel_ridge import (
    FOLDS,
    CalibratedRidge,
    FourierFeatures,
    fit_isotonic,
)
from reelbook.llm.quality import (
    extract_quality_features,
    fit_quality_model,
    score_quality,
)
from reelbook.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support import frame, read_rows, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def scores(spark, rows, labels):
    features_df = extract_quality_features(documents(spark, rows))
    model = fit_quality_model(features_df, documents(spark, labels, LABELS_SCHEMA))
    return collect_tuples(score_quality(features_df, model))


def test_statistics_of_short_text():
    empty_stats, text_stats = text_statistics(pa.array(["", "Ab ab 12.\nx $\nx $"]))
    stats = dict(zip(STATISTICS, text_stats.tolist()))
    assert not empty_stats.any()
    assert stats["upper_case_share"] ** 2 == pytest.approx(1 / 17)
    assert stats["symbol_share"] ** 2 == pytest.approx(2 / 17)
    assert stats["plain_word_share"] == pytest.approx(4 / 7)
    assert (
        stats["repeated_line_share"]
        == stats["ended_line_share"]
        == pytest.approx(1 / 3)
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(40, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 8000, seed=0)(points)[:, :-1]
    squared_distances = np.square((points[:, None] - points) / bandwidths).sum(axis=-1)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 2)).max() < 0.05


def test_isotonic_fit_matches_min_max_formula():
    rng = np.random.default_rng(0)
    totals = rng.integers(1, 9, 30)
    positives = rng.binomial(totals, np.linspace(0.1, 0.9, 30))
    knots = fit_isotonic(list(zip(range(30), positives.tolist(), totals.tolist())))

    def positive_rate(start, stop):
        return positives[start:stop].sum() / totals[start:stop].sum()

    for i in range(30):
        expected = max(
            min(positive_rate(a, b) for b in range(i + 1, 31)) for a in range(i + 1)
        )
        assert np.interp(i, *knots) == pytest.approx(expected)


def test_distributed_ridge_matches_direct_solution_and_true_probabilities(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(12_000, 2))
    # Use a ring-shaped decision boundary, which a linear model cannot fit.
    probabilities = np.where(
        np.abs(np.linalg.norm(inputs, axis=1) - 1.2) < 0.5, 0.9, 0.2
    )
    labels = (rng.random(len(inputs)) < probabilities).astype(int)
    rows = [
        (x, y, n % FOLDS)
        for n, (x, y) in enumerate(zip(inputs.tolist(), labels.tolist()))
    ]
    examples_df = frame(
        spark, "inputs array<double>, label int, fold int", rows
    ).repartition(5)
    features = FourierFeatures.draw(np.full(2, 0.5), 200, seed=0)
    model = CalibratedRidge.fit(examples_df, features, penalty=0.5)
    design = features(inputs)
    expected_weights = np.linalg.solve(
        design.T @ design + np.diag([0.5] * 200 + [0]), design.T @ labels
    )
    assert np.allclose(model.weights, expected_weights, atol=1e-6)
    assert np.abs(model(inputs) - probabilities).mean() < 0.05


def test_scores_edge_cases_and_gives_spam_low_scores(spark):
    # Synthetic spam: all-caps text with exclamation marks, and repeated words.
    spam = [generate_text(n, 60).upper().replace(" ", "!! ") for n in range(20)]
    spam += ["buy " * n for n in range(20, 60, 2)]
    rows = [
        *enumerate([generate_text(n, 20 + 3 * n) for n in range(100)] + spam),
        *make_edge_case_documents(),
    ]
    labels = [(n, int(n < 100)) for n in range(140) if n % 5] + [
        (None, 1),
        (0, None),
        (1, 1),
    ]
    scored_rows = scores(spark, rows, labels)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    score_by_id = dict(scored_rows)
    assert all((score_by_id[n] >= 0.5) == (n < 100) for n in range(0, 140, 5))
    assert score_by_id[1000] == score_by_id[1001]


def test_handles_no_labels_single_class_and_no_documents(spark):
    rows = [(1, "bako mitu"), (2, None)]
    assert sorted(scores(spark, rows, [])) == [(1, 0.5), (2, 0.5)]
    assert sorted(scores(spark, rows, [(1, 0)])) == [(1, 0.0), (2, 0.0)]
    assert scores(spark, [], [(1, 1)]) == []


def test_accuracy_on_held_out_documents(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(large_dir, "labels")
    }
    predictions = queries.quality_scores(spark, large_dir).collect()
    assert len(predictions) == len(read_rows(large_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    is_correct = [
        true_labels[r.doc_id] == r.predicted
        for r in predictions
        if r.held_out and r.doc_id in true_labels
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)
