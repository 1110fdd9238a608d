"""Tests that dual-tree search matches brute force while scoring far fewer pairs."""

import math
from itertools import combinations

import numpy as np
import pytest

from reelbook.llm import queries
from reelbook.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from reelbook.llm.vector_search import quantize, top_k_inner_products
from tests.llm.support import assert_matches_sql, documents
from tests.support import assert_same_rows, frame, collect_tuples

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def generate_clustered_vectors(n, width=8, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, width))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    return (centres[rng.integers(30, size=n)] + rng.normal(0, 20, (n, width))).astype(
        np.int64
    )


def brute_force_top_k(query_rows, data_rows, k):
    def filter_valid(rows):
        return [
            (n, vector)
            for n, vector in rows
            if None not in (n, vector, *(vector or ()))
        ]

    def clamped_dot_product(a, b):
        return max(1 - 2**63, min(sum(x * y for x, y in zip(a, b)), 2**63 - 1))

    for query_id, query in filter_valid(query_rows):
        candidates = [
            (-clamped_dot_product(query, vector), n)
            for n, vector in filter_valid(data_rows)
            if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_cover_tree_nesting_covering_and_separation_invariants():
    points = generate_clustered_vectors(3000, width=3)
    tree = CoverTree(points, leaf_size=8)
    assert (tree.points == points[tree.order]).all()
    stack = [tree.root]
    while stack:
        node = stack.pop()
        stack += node.children
        assert (
            np.linalg.norm(tree.points[node.rows] - node.centre, axis=1).max()
            <= node.radius
        )
        if not node.children:
            assert node.stop - node.start <= 8
            continue
        assert (node.children[0].centre == node.centre).all()
        internal_children = [child for child in node.children if child.children]
        assert all(
            child.radius <= node.radius / 2 + 1e-9 for child in internal_children
        )
        for a, b in combinations(node.children, 2):
            assert np.linalg.norm(a.centre - b.centre) > node.radius / 2 - 1e-9


def test_prunes_most_pairs_on_clustered_data():
    data = generate_clustered_vectors(20_000)
    ids = np.arange(20_000)
    search = DualTreeSearch(
        data[:500], ids[:500], np.full(500, NO_SCORE), data, ids, 5, 32
    )
    scores = data[:500] @ data.T
    np.fill_diagonal(scores, NO_SCORE + 1)
    assert (search.ids == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()
    assert search.scored_pairs < 0.15 * scores.size


@pytest.mark.parametrize("kind", ["clusters", "ties", "odd"])
def test_small_shards_and_blocks_match_brute_force(spark, as_if_large, kind):
    rng = np.random.default_rng(1)
    points = (
        generate_clustered_vectors(600)
        if kind == "clusters"
        else rng.integers(-2, 3, (600, 4))
    )
    points[1::3] = points[0]
    rows = list(enumerate(points.tolist()))
    if kind == "odd":
        rows += [
            (700, None),
            (707, [1, None]),
            (None, [9, 9, 9, 9]),
            (714, []),
            (721, [5]),
        ]
        rows += [
            (14, [0, 0, 0, 3, 8]),
            (728, [2**30 + 1, -(2**30), 3]),
            (-7, [2**62, 2**62]),
        ]
        rows.append(rows[7])
    query_rows = [row for row in rows if (row[0] or 0) % 7 == 0]
    input_dfs = documents(spark, query_rows, VECTORS_SCHEMA), documents(
        spark, rows, VECTORS_SCHEMA
    )
    top_k_df = top_k_inner_products(
        *input_dfs, k=5, shard_rows=64, block_rows=30, leaf_size=8
    )
    assert_same_rows(top_k_df, brute_force_top_k(query_rows, rows, 5))


def test_fewer_candidates_than_k_and_empty_inputs(spark):
    rows = [(1, [1, 2]), (2, [-3, -4])]
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    assert_same_rows(
        top_k_inner_products(vectors_df, vectors_df, 5),
        [(1, 1, 2, -11), (2, 1, 1, -11)],
    )
    assert collect_tuples(top_k_inner_products(empty_df, vectors_df, 5)) == []
    assert collect_tuples(top_k_inner_products(vectors_df, empty_df, 5)) == []


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.001], [], [1e30], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = frame(spark, "x array<float>", [(row,) for row in rows])
    quantized = [
        vector for (vector,) in collect_tuples(embeddings_df.select(quantize("x", 256)))
    ]
    assert quantized == [[128, -1], [], [2**63 - 1], None, None, None, None]


def test_query_matches_sql(spark, large_dir):
    top_k_df = queries.nearest_embeddings(spark, large_dir)
    assert_matches_sql(top_k_df, "nearest_embeddings", large_dir)
