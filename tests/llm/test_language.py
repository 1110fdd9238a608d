"""Tests for rank-order profile distances and language identification accuracy."""

import zlib
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest

from reelbook.llm import language, queries
from reelbook.llm.language import LanguageProfiles, filter_by_language
from tests.llm.support import (
    documents,
    for_any_texts,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, read_rows, collect_tuples

LABELLED_SCHEMA = "lang string, text string"

# Three synthetic languages, one of them in Cyrillic script.
SYLLABLES = {
    "aa": "ba ko mi tu re sha len dor vi po",
    "bb": "th ing er ou wh st and é que",
    "cc": "да не ко сти в",
}
EXAMPLES = [
    (lang, generate_text(n, 100, syllables))
    for lang, syllables in SYLLABLES.items()
    for n in range(5)
]


def build_ngram_profile(texts, size):
    counts = Counter()
    for word in "".join(
        c.lower()[0] if c.isalpha() else " " for c in " ".join(texts)
    ).split():
        padded = f" {word} "
        counts.update(word)
        counts.update(
            padded[start : start + n]
            for n in (2, 3)
            for start in range(len(padded) - n + 1)
        )
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def brute_force_language(text, profiles, document_size, penalty):
    doc_profile = build_ngram_profile([text or ""], document_size)
    if not doc_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(ranks[g] - rank) if g in ranks else penalty
                for g, rank in doc_profile.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, 1 - distance / (penalty * len(doc_profile))


def identify(spark, profiles, rows):
    prediction = profiles.identify(spark, "text")
    return documents(spark, rows).select(
        "doc_id", prediction["lang"], prediction["score"]
    )


def test_distances_match_brute_force_on_edge_cases(spark):
    examples = [*EXAMPLES, EXAMPLES[0], (None, "zzz"), ("dd", None), ("dd", "123")]
    profiles = LanguageProfiles.learn(
        documents(spark, examples, LABELLED_SCHEMA), 80, 50
    )
    reference_profiles = {
        lang: build_ngram_profile([t for l, t in examples if l == lang], 80)
        for lang in SYLLABLES
    }
    rows = make_edge_case_documents() + [
        (n, generate_text(n, n, SYLLABLES[l])) for l in SYLLABLES for n in range(12)
    ]
    expected = [
        (doc_id, *brute_force_language(text, reference_profiles, 50, 80))
        for doc_id, text in rows
    ]
    assert_same_rows(identify(spark, profiles, rows), expected)


@pytest.fixture(scope="module")
def learned(spark):
    reference_profiles = {
        lang: build_ngram_profile([t for l, t in EXAMPLES if l == lang], 80)
        for lang in SYLLABLES
    }
    return (
        LanguageProfiles.learn(documents(spark, EXAMPLES, LABELLED_SCHEMA), 80, 50),
        reference_profiles,
    )


@pytest.mark.parametrize("piece", [1, 7, 1000])
@for_any_texts
def test_chunk_size_does_not_affect_distances(learned, piece, texts):
    profiles, reference_profiles = learned
    with patch.object(language, "_CHARACTERS_AT_ONCE", piece):
        predictions = profiles.nearest(pa.array(texts)).to_pylist()
    expected = [
        brute_force_language(text, reference_profiles, 50, 80) for text in texts
    ]
    assert [
        (prediction["lang"], prediction["score"]) for prediction in predictions
    ] == expected


def test_breaks_ties_alphabetically(spark):
    profiles = LanguageProfiles.learn(
        documents(spark, [("zz", "abc"), ("yy", "abc")], LABELLED_SCHEMA)
    )
    assert collect_tuples(identify(spark, profiles, [(1, "ABC!")])) == [(1, "yy", 1.0)]


def test_empty_tables(spark):
    profiles = LanguageProfiles.learn(documents(spark, [], LABELLED_SCHEMA))
    assert collect_tuples(identify(spark, profiles, [(1, "words")])) == [
        (1, "und", 0.0)
    ]
    assert collect_tuples(identify(spark, profiles, [])) == []
    filtered_df = filter_by_language(
        documents(spark, [(1, "words"), (2, "12"), (3, None)]), profiles
    )
    assert collect_tuples(filtered_df.select("doc_id")) == [(1,)]


def test_filter_drops_documents_outside_target_languages(spark):
    profiles = LanguageProfiles.learn(documents(spark, EXAMPLES, LABELLED_SCHEMA))
    rows = [
        (1, generate_text(50, 8)),
        (2, generate_text(50, 8, SYLLABLES["cc"])),
        (3, None),
        (4, "1 + 2"),
    ]
    docs_df = documents(spark, [*rows, (5, "日本語"), rows[0]])
    filtered_df = filter_by_language(docs_df, profiles)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id"), [(1,), (1,), (2,)])
    assert_same_rows(
        filter_by_language(docs_df, profiles, ["cc"]).select("doc_id"), [(2,)]
    )


def test_accuracy_on_held_out_documents(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(large_dir, "documents")
    }
    predictions = queries.document_languages(spark, large_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) > 0.99 * len(is_correct)
