"""Tests that winnowing finds the same overlapping windows as a brute-force comparison."""

import random
import re

import pytest
from pyspark.sql.functions import col

from reelbook.llm import decontamination, queries
from reelbook.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    assert_matches_sql,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, frame, physical_plan, collect_tuples

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(docs, items, window=10):
    window_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            window_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, window_index)):
            for start in range(len(words) - length + 1):
                if item_ids := window_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def compute_overlap(spark, docs, items, **options):
    overlap_df = find_contamination(
        documents(spark, docs), documents(spark, items, BENCHMARK_SCHEMA), **options
    )
    return overlap_df.select("doc_id", "n_words", "n_hit", "item_ids")


def test_matches_ten_shared_words_but_not_nine(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = [
        (1, "x ONE, two; three four five six seven eight nine ten! y"),
        (2, "one two three four five six seven eight nine x ten eleven twelve"),
        (3, f"{item} x three four five six seven eight nine ten eleven twelve"),
        (4, "Été chaud, été CHAUD"),
    ]
    benchmark_df = frame(
        spark, BENCHMARK_SCHEMA, [(9, item), (10, item), (11, "été chaud")]
    )
    overlap_df = find_contamination(documents(spark, docs), benchmark_df).orderBy(
        "doc_id"
    )
    assert collect_tuples(
        overlap_df.select("n_hit", "spans.start", "spans.end", "item_ids")
    ) == [
        (10, [1], [11], ["10", "9"]),
        (0, [], [], []),
        (22, [0, 13], [12, 23], ["10", "9"]),
        (2, [2], [4], ["11"]),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_matches_brute_force_on_small_vocabulary_and_edge_cases(
    spark, as_if_large, max_broadcast_bytes
):
    rng = random.Random(1)

    def random_text(length, letters="abc"):
        return " ".join(rng.choices(letters, k=length))

    items = [(n, random_text(rng.randint(10, 30))) for n in range(30)]
    items += [(100 + n, random_text(n, "abcdefg")) for n in (3, 4, 5, 6, 7, 9)]
    items += [
        (200, "a " * 12),
        (201, "x"),
        (None, generate_text(1, 30)),
        (5, generate_text(4, 20)),
        (7, None),
    ]
    docs = [
        (n, random_text(rng.randint(0, 200))) for n in range(60)
    ] + make_edge_case_documents()
    docs += [
        (300 + n, f"{random_text(n % 7)} {item} {random_text(n % 4)}")
        for n, (_, item) in enumerate(items)
    ]
    docs += [(400 + n, "A " * 40) for n in range(30)]
    overlap_df = compute_overlap(
        spark, docs, items, max_broadcast_bytes=max_broadcast_bytes
    )
    assert_same_rows(overlap_df, brute_force_overlap(docs, items))


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_merges_contiguous_hits_in_long_text_into_spans(spark, max_broadcast_bytes):
    zeros = "0 " * 10_000
    ten_words = "a b c d e f g h i j "
    docs_df = documents(spark, [(1, f"{zeros} gap {zeros} gap {ten_words * 100}")] * 2)
    benchmark_df = frame(
        spark, BENCHMARK_SCHEMA, [(1, f"x y {'0 ' * 30} z"), (2, ten_words)]
    )
    overlap_df = find_contamination(
        docs_df, benchmark_df, max_broadcast_bytes=max_broadcast_bytes
    )
    expected = (21_000, [0, 10_001, 20_002], [10_000, 20_001, 21_002], ["1", "2"])
    assert (
        collect_tuples(
            overlap_df.select("n_hit", "spans.start", "spans.end", "item_ids")
        )
        == [expected] * 2
    )


def test_chunking_preserves_all_hits(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_PICKS_AT_ONCE", 2)
    monkeypatch.setattr(decontamination, "_STRETCH_WORDS", 3)
    items = [(n, generate_text(n, 10 + n)) for n in range(20)]
    docs = [
        (n, f"{generate_text(-n - 50, n)} {item} {generate_text(n + 99, n % 3)}")
        for n, item in items
    ]
    assert_same_rows(
        compute_overlap(spark, docs, items), brute_force_overlap(docs, items)
    )


def test_custom_window_and_ngram_lengths(spark):
    items = [(1, generate_text(1, 40))]
    docs = [(n, generate_text(1, 40)[: 5 * n]) for n in range(20)]
    assert_same_rows(
        compute_overlap(spark, docs, items, window=4, gram=4),
        brute_force_overlap(docs, items, 4),
    )


def test_empty_tables(spark):
    assert collect_tuples(compute_overlap(spark, [], [(1, "a b")])) == []
    assert collect_tuples(compute_overlap(spark, [(1, "a b")], [])) == [(1, 2, 0, [])]


def test_winnowing_selects_few_ngrams_but_covers_every_window(spark):
    words_df = frame(spark, "words array<string>", [(generate_text(1, 5000).split(),)])
    [(positions,)] = collect_tuples(
        words_df.select(Winnowing(gram=5, run=6).picks(col("words")))
    )
    assert len(positions) < 5000 / 3
    assert max(b - a for a, b in zip([-1, *positions], [*positions, 4996])) <= 6


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = make_edge_case_documents()
    docs_df = documents(spark, rows)
    benchmark_df = frame(
        spark, BENCHMARK_SCHEMA, [(1, generate_text(2, 40)), (2, generate_text(1, 30))]
    )
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert filtered_df.columns == docs_df.columns
    clean_rows = [
        row
        for row in rows
        if row[1] not in (generate_text(2, 40), generate_text(1, 30))
    ]
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_query_matches_sql_without_python_udfs(spark, typical_dir):
    overlap_df = queries.benchmark_overlap(spark, typical_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(overlap_df))
    assert_matches_sql(overlap_df, "benchmark_overlap", typical_dir)
