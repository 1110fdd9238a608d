"""Tests for the generic operators: correctness against plain Python, and skew handling."""

import itertools
import random
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    spark_partition_id,
    when,
)

from reelbook.operators.ordering import with_row_number, with_running_totals
from reelbook.operators.runs import find_consecutive_runs
from reelbook.operators.similarity import find_similar_sets
from reelbook.operators.sizing import join_filtered_subset
from reelbook.operators.skew import (
    join_group_aggregates,
    salted_many_to_many_join,
    salted_join,
)
from reelbook.operators.spellings import with_shared_variants
from reelbook.operators.statistics import summary_statistics
from tests.support import (
    assert_same_rows,
    frame,
    physical_plan,
    settings,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_partition_share(df):
    sizes = Counter(
        row[-1]
        for row in collect_tuples(df.withColumn("partition", spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def skewed(spark):
    """Build a DataFrame with key 0 in half the rows, a few null keys and many infrequent keys."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 101 > 0, col("id") % 500)
    return spark.range(6000).withColumn("key", key)


@pytest.fixture
def lists():
    rng = random.Random(1)
    sizes = [rng.randint(0, 5) for _ in range(150)] + [14, 14, 20, 25, 30, 40]
    pool = range(50)
    return [(n, rng.sample(pool, k), rng.sample(pool, k)) for n, k in enumerate(sizes)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = frame(
        spark, "key bigint, note string", [(0, "x"), (0, "y"), (1, "z"), (None, "null")]
    )
    expected = collect_tuples(skewed.join(lookup_df, "key", how))
    assert_same_rows(salted_join(skewed, lookup_df, ["key"], how), expected)


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "full")


def test_hot_key_is_distributed_across_partitions(spark, skewed):
    lookup_df = spark.range(500).toDF("key")
    assert largest_partition_share(skewed.join(lookup_df, "key")) > 0.5
    assert largest_partition_share(salted_join(skewed, lookup_df, ["key"])) < 0.2
    joined_df = join_group_aggregates(skewed, ["key"], count("*").alias("size"))
    assert largest_partition_share(joined_df) < 0.2
    assert collect_tuples(joined_df.filter("id = 0")) == [(0, 0, 3000)]


@pytest.mark.parametrize(("kept", "is_broadcast"), [(10, True), (50_000, False)])
def test_filtered_subset_is_broadcast_only_below_threshold(spark, kept, is_broadcast):
    df = spark.range(100_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        joined_df = join_filtered_subset(df, df.filter(col("id") < kept), "id")
        assert ("Broadcast" in physical_plan(joined_df), joined_df.count()) == (
            is_broadcast,
            kept,
        )


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(120, 120), (2, 2000), (2000, 2)]
)
def test_salted_many_to_many_join_returns_all_matches_without_skew(
    spark, left_rows, right_rows
):
    left_df = frame(spark, "key int, a int", [(1, i) for i in range(left_rows)])
    right_df = frame(spark, "key int, b int", [(1, i) for i in range(right_rows)])
    joined_df = salted_many_to_many_join(left_df, right_df, ["key"])
    assert_same_rows(
        joined_df, itertools.product([1], range(left_rows), range(right_rows))
    )
    assert largest_partition_share(joined_df) < 0.2


def test_rows_are_numbered_without_gaps(skewed):
    sorted_rows = sorted(
        collect_tuples(skewed), key=lambda row: (row[1] is not None, row[1], -row[0])
    )
    numbered_df = with_row_number(skewed, ["key", desc("id")], "number")
    assert_same_rows(
        numbered_df, [(*row, number) for number, row in enumerate(sorted_rows, 1)]
    )


@pytest.mark.parametrize("value_type", ["int", "bigint"])
def test_running_totals_accumulate_across_blocks(spark, value_type):
    values = [-(2**31), -65537, -1, 0, 65535, 65536, 70000, 2**31 - 1]
    rows = [(key, value, n) for key in ("a", None) for n, value in enumerate(values, 1)]
    histogram_df = frame(spark, f"key string, value {value_type}, n bigint", rows)
    expected = [(key, value, n, n * (n + 1) // 2, 36) for key, value, n in rows]
    assert_same_rows(
        with_running_totals(histogram_df, ["key"], "value", ["n"]), expected
    )


def test_summary_statistics_are_exact(spark):
    groups = {
        "even": [1.0, 2.0, 3.0, 4.0],
        "odd": [5.0, 5.0, 900.0],
        "equal": [0.1] * 3,
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    stat_funcs = (
        len,
        statistics.mean,
        statistics.median,
        statistics.pstdev,
        statistics.stdev,
    )
    stats_df = summary_statistics(
        frame(spark, "key string, x double", rows), ["key"], "x"
    )
    expected = [
        (key, *(func(values) for func in stat_funcs)) for key, values in groups.items()
    ]
    assert_same_rows(stats_df, expected)
    assert collect_tuples(stats_df.filter("key = 'equal'"))[0][-2:] == (0.0, 0.0)


def test_consecutive_runs_are_merged_across_blocks(spark):
    rng = random.Random(2)
    sequences = {
        "steady": [1] * 400 + [None] * 300 + [1],
        "restless": rng.choices([1, 2, None], k=300),
        "single": [None],
    }
    rows, expected = [], []
    for key, values in sequences.items():
        rows += [(key, position, value) for position, value in enumerate(values)]
        for value, run in itertools.groupby(range(len(values)), values.__getitem__):
            first, *_, last = [*run] * 2
            next_position = last + 1 if last + 1 < len(values) else None
            expected.append((key, value, last - first + 1, first, last, next_position))
    points_df = frame(spark, "key string, at int, value int", rows)
    runs_df = find_consecutive_runs(points_df, ["key"], ["at"], "value")
    assert_same_rows(
        runs_df["key", "value", "length", "first.at", "last.at", "next.at"], expected
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(1, 2), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(spark, lists, threshold):
    sets = {set_id: set(elements) for set_id, elements, _ in lists if elements}
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(sets.items(), 2)
        if Fraction(len(x & y), len(x | y)) >= threshold
    ]
    pairs_df = find_similar_sets(
        frame(spark, "id int, items array<int>", lists), threshold
    )
    id_cols = [least("id_a", "id_b"), greatest("id_a", "id_b")]
    assert_same_rows(pairs_df.select(*id_cols, "shared", "similarity"), expected)


def test_texts_share_variant_iff_equal_after_at_most_one_deletion_each(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aab𝒜", k=rng.randint(0, 9))) for _ in range(150)]
    texts += ["lonely copies"] * 30

    def generate_variants(text):
        deletions = [text[:i] + text[i + 1 :] for i in range(len(text))]
        return {text, *deletions} if text else set()

    df = frame(
        spark, "id int, text string", [*enumerate(texts), (-1, None), (-2, None)]
    )
    actual = collect_tuples(
        with_shared_variants(df, "text").select("spelling", "bearers", "id")
    )
    matches = set()
    for (_, block_size), block in itertools.groupby(
        sorted(actual), key=lambda row: row[:2]
    ):
        ids = [row[2] for row in block]
        assert len(ids) == len(set(ids)) == block_size
        matches.update(itertools.combinations(ids, 2))
    all_pairs = itertools.combinations(range(len(texts)), 2)
    assert matches == {
        (a, b)
        for a, b in all_pairs
        if generate_variants(texts[a]) & generate_variants(texts[b])
    }
    assert sum(texts[row[2]] == "lonely copies" for row in actual) == 30
