"""Tests that SimHash fingerprints and near-duplicate groups match reference implementations."""

from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, shiftleft

from reelbook.llm import queries, simhash
from reelbook.llm.gray_index import GrayIndex
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, frame, read_rows, collect_tuples


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def union_find_groups(n_nodes, edges):
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def reference_groups(fingerprints, max_distance=4):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return union_find_groups(len(values), np.argwhere(np.triu(adjacency, 1)).tolist())


def brute_force_duplicates(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints)
    for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups):
        member_ids = [
            n
            for (n, _), other_group in zip(rows, groups)
            if other_group == group and n is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def generate_fingerprint_chains(n_chains, seed=0):
    """Generate distinct fingerprints in chains with steps of 1 to 6 bits, plus one dense cluster."""
    rng = np.random.default_rng(seed)
    fingerprints = set()

    def random_mask(n_bits):
        return sum(1 << int(bit) for bit in rng.choice(64, n_bits, replace=False))

    for _ in range(n_chains):
        value = random_mask(32)
        for _ in range(5):
            fingerprints.add(value := value ^ random_mask(rng.integers(1, 7)))
    fingerprints |= {random_mask(rng.integers(5)) for _ in range(2 * n_chains)}
    return np.array(sorted(fingerprints), np.uint64)


def sort_by_gray_code(values):
    ranks = values.copy()
    for shift in range(1, 64):
        ranks ^= values >> np.uint64(shift)
    return values[ranks.argsort()]


@pytest.mark.parametrize("max_distance", [1, 4, 7])
def test_gray_index_finds_all_groups(max_distance):
    values = sort_by_gray_code(generate_fingerprint_chains(300))
    assert GrayIndex(values).groups(max_distance).tolist() == reference_groups(
        values, max_distance
    )


def test_pruning_improves_with_index_size():
    def visits_per_pair(size, equal_bits=0):
        index = GrayIndex(
            sort_by_gray_code(
                np.random.default_rng(0).integers(0, 2**64, size, np.uint64)
            )
        )
        index.groups(4, equal_bits)
        return index.visited_nodes / (size**2 / 2)

    assert visits_per_pair(20_000) < visits_per_pair(2000) < visits_per_pair(200) < 1
    assert (
        visits_per_pair(20_000, equal_bits=simhash.prefix_masks(20_000, 4)[-1]) < 0.01
    )


def test_neighbours_by_gray_rank_differ_in_one_bit(spark):
    codes_df = spark.range(64).select(shiftleft("id", 58).alias("code"))
    sorted_codes = [
        code
        for (code,) in collect_tuples(codes_df.orderBy(simhash.gray_rank(col("code"))))
    ]
    assert sorted_codes[0] == 0
    assert all(
        ((a ^ b) % 2**64).bit_count() == 1
        for a, b in zip(sorted_codes, sorted_codes[1:])
    )


@pytest.mark.parametrize("how_many", [10, 10**9, 10**11])
def test_any_four_bit_flips_leave_some_prefix_unchanged(how_many):
    masks = simhash.prefix_masks(how_many, 4)
    for bits in combinations(range(0, 64, 3), 4):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize("how_many", [10, 10**9])
def test_links_fingerprints_across_small_segments(spark, as_if_large, how_many):
    values = generate_fingerprint_chains(200)
    signed_values = values.view(np.int64).tolist()
    fingerprints_df = frame(
        spark, "fingerprint long", [(value,) for value in signed_values]
    )
    edges = collect_tuples(
        simhash.link_fingerprints(fingerprints_df, how_many, 4, segment_rows=50)
    )
    node_ids = {value: n for n, value in enumerate(signed_values)}
    assert union_find_groups(
        len(values), [(node_ids[a], node_ids[b]) for a, b in edges]
    ) == reference_groups(values)


def make_duplicate_and_edge_case_rows():
    near_dups = [
        (100 + n, f"{generate_text(9, 2000)} {generate_text(n, n)}") for n in range(25)
    ]
    exact_dups = [
        (50 - n, generate_text(8, 50).upper() if n % 2 else generate_text(8, 50))
        for n in range(25)
    ]
    return [
        *make_edge_case_documents(),
        *near_dups,
        *exact_dups,
        (7, "a b c d e"),
        (None, generate_text(8, 50)),
    ]


def test_groups_match_brute_force_on_edge_cases(spark, as_if_large):
    rows = make_duplicate_and_edge_case_rows()
    groups_df = simhash.near_duplicate_groups(documents(spark, rows), segment_rows=4)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    assert_same_rows(
        groups_df.select("doc_id", fingerprint_hex, "component_id"),
        brute_force_duplicates(rows),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_duplicate_and_edge_case_rows()
    docs_df = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    groups = reference_groups([reference_fingerprint(text) for _, text in rows])
    component_ids = {
        group: component_id
        for group, (_, _, component_id) in zip(groups, brute_force_duplicates(rows))
    }
    actual = [
        (groups[rows.index(row)], row[0])
        for row in collect_tuples(deduped_df.select("doc_id", "text"))
    ]
    assert sorted(actual) == sorted(component_ids.items())


def test_no_documents(spark):
    assert collect_tuples(simhash.drop_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark, typical_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(typical_dir, "documents")]
    assert_same_rows(
        queries.simhash_groups(spark, typical_dir), brute_force_duplicates(rows)
    )
