"""Tests for word deobfuscation and toxicity scoring of the deobfuscated text.

The insults and their obfuscated forms are synthetic test data.
"""

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from reelbook.llm import character_model, queries
from reelbook.llm.deobfuscation import build_lattice
from reelbook.llm.rows import fold
from reelbook.llm.toxicity import ToxicityModel, drop_toxic
from tests.llm.support import (
    documents,
    for_any_texts,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, read_rows, collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "stupid", "loser", "worthless", "scum"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "ID!OT!!!": "idiot",
    "$tup1d": "stupid",
    "s t u p i d": "stupid",
    "s.t.u.p.i.d": "stupid",
    "stu-pid": "stupid",
    "stuuuuupiiid": "stupid",
    "l 0 s 3 r,": "loser",
    "l000ser": "loser",
    "w0rthle$$": "worthless",
    "worthlesssss": "worthless",
    "sc*m": "scum",
    "s*c*u*m": "scum",
    "(s c u m)": "scum",
}


def generate_toxic_text(seed, insults):
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 100).split()
    for insult in rng.sample(insults, 3):
        words.insert(rng.randrange(len(words)), f"ko {insult}")
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 20 + n % 100)
                if n % 5
                else generate_toxic_text(n, INSULTS)
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (5, 1),
        (999, 1),
    ]
    docs_df = documents(spark, rows + make_edge_case_documents())
    return ToxicityModel.learn(docs_df, documents(spark, labels, LABELS_SCHEMA))


def restore(model, text):
    return model.deobfuscator.restore(pa.array([text]))[0].as_py().split()


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_restores_obfuscated_words(model, disguise):
    assert restore(model, f"Bako {disguise} mitu") == [
        "bako",
        OBFUSCATIONS[disguise],
        "mitu",
    ]


def test_keeps_plain_words_and_drops_numbers(model):
    assert restore(model, "Bako, SHALEN! 1984 (dorvi).\nPo") == [
        "bako",
        "shalen",
        "dorvi",
        "po",
    ]


def test_unicode_numerals_next_to_symbols_are_not_treated_as_obfuscation(model):
    assert restore(model, "1½ bako 10² (¾) $Ⅷ 1d10t") == [
        "½",
        "bako",
        "²",
        "¾",
        "ⅷ",
        "idiot",
    ]


@for_any_texts
def test_arbitrary_text_gets_valid_score(model, texts):
    scores = model.classifier.chances(model.deobfuscator.restore(pa.array(texts)))
    assert len(scores) == len(texts) and ((0 <= scores) & (scores <= 1)).all()


@pytest.mark.parametrize("word", ["1d10t", "b4kooo$", "m*t*", "s.c.u.m", "10$$3r"])
def test_viterbi_finds_minimum_cost_path(model, word):
    costs = model.deobfuscator.character_costs
    lattice = build_lattice(word)

    def score_path(path):
        tokens, cost = "".join(text for text, _ in path).split(), sum(
            cost for _, cost in path
        )
        for token in tokens:
            symbols = [
                character_model.symbol_of(character) for character in f"   {token} "
            ]
            for ngram in zip(*(symbols[start:] for start in range(4))):
                cost += float(costs[np.ravel_multi_index(ngram, (32,) * 4)])
        return cost, " ".join(tokens)

    assert (
        model.deobfuscator.decode(lattice) == min(map(score_path, product(*lattice)))[1]
    )


def test_character_model_is_normalized_and_fitted_on_all_documents(spark):
    docs_df = documents(
        spark, [(1, "ab " * 300), (2, "x, " * 50 + "AÇ " * 100), (3, None)]
    )
    probabilities = np.exp(-character_model.fit_character_costs(docs_df)).reshape(
        (32,) * 4
    )
    assert np.allclose(probabilities.sum(axis=-1), 1, atol=1e-4)
    assert math.isclose(probabilities[0, 0, 1, 2], 0.75, abs_tol=0.01)
    assert math.isclose(probabilities[0, 0, 1, 3], 0.25, abs_tol=0.01)


def test_drops_obfuscated_insults_and_keeps_clean_edge_cases(spark, model):
    clean_rows = make_edge_case_documents() + [
        (n, generate_text(n, n % 150)) for n in range(3000, 3100)
    ]
    toxic_rows = [
        (n, generate_toxic_text(n, list(OBFUSCATIONS))) for n in range(4000, 4100)
    ]
    docs_df = documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_detects_toxicity_at_end_of_long_text(spark, model):
    rows = [
        (1, generate_text(1, 50_000)),
        (2, f"{generate_text(1, 50_000)} {'1d10t scum stupid ' * 300}"),
    ]
    assert collect_tuples(
        drop_toxic(documents(spark, rows), model).select("doc_id")
    ) == [(1,)]


@pytest.mark.parametrize("rows", [[], [(1, "bako"), (2, None), (3, "")]])
def test_predicts_non_toxic_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    model = ToxicityModel.learn(docs_df, documents(spark, [], LABELS_SCHEMA))
    scores = [
        score for (score,) in collect_tuples(docs_df.select(model.score(spark, "text")))
    ]
    assert len(scores) == len(rows) and all(0 < score < 0.5 for score in scores)


def test_recall_and_precision_on_held_out_documents(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")
    }
    predictions = queries.toxicity_scores(spark, large_dir).collect()
    assert len(predictions) == len(read_rows(large_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    pairs = [
        (true_labels[r.doc_id], r.predicted)
        for r in predictions
        if r.held_out and r.doc_id in true_labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives > 0.85 * (true_positives + pairs.count((1, 0)))
    assert true_positives > 0.9 * (true_positives + pairs.count((0, 1)))


def test_held_out_labels_do_not_leak_into_training(spark, typical_dir):
    docs_df, labels_df = (
        queries.read_table(spark, typical_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(fold("doc_id", 5) == 0, 1 - col("toxic")).otherwise(
        col("toxic")
    )
    baseline = queries.train_toxicity_model(docs_df, labels_df).classifier
    retrained = queries.train_toxicity_model(
        docs_df, labels_df.withColumn("toxic", flipped_label)
    ).classifier
    assert baseline.terms == retrained.terms and np.allclose(
        baseline.weights, retrained.weights
    )
