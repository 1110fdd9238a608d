"""Tests for shuffles and edge cases in the career jobs. All titles and people are synthetic."""

import pytest

from reelbook import Catalogue
from reelbook.careers.individuals import career_summary, filmographies
from reelbook.operators.skew import HOT_KEY_SETTING, find_hot_keys
from reelbook.sources.layouts import CREW, PEOPLE, TITLES
from tests.support import (
    assert_same_rows,
    frame,
    physical_plan,
    settings,
    collect_tuples,
)


def make_catalogue(spark, titles, crew, people):
    return Catalogue.of(
        {
            TITLES: frame(spark, "tconst string, start_year int", titles),
            CREW: frame(spark, CREW.schema, crew),
            PEOPLE: frame(spark, "nconst string, primary_name string", people),
        }
    )


@pytest.fixture
def odd_catalogue(spark):
    """Build a catalogue with nulls in every column, an empty list and a duplicate id per table."""
    titles = [
        ("t1", 1995),
        ("t1", 1995),
        ("t2", 1996),
        ("t3", 2000),
        ("t4", None),
        (None, 1990),
    ]
    crew = [
        ("t1", "a,a", "a,,b"),
        ("t2", None, "a"),
        ("t2", "a", "c,d"),
        ("t3", "a", None),
    ]
    crew += [("t3", ",", ""), ("t4", "a", None), (None, "a", None)]
    people = [("a", "Al"), ("a", "Ally"), ("b", None), ("c", ""), (None, "Nobody")]
    return make_catalogue(spark, titles, crew, people)


@pytest.fixture
def even_catalogue(spark):
    """Build a catalogue of twenty people with one title each."""
    ids = [(f"t{i}", f"n{i}") for i in range(20)]
    titles = [(tconst, 2000) for tconst, _ in ids]
    people = [(nconst, "Al") for _, nconst in ids]
    return make_catalogue(spark, titles, ids, people)


def count_shuffles(df):
    return physical_plan(df).count("Exchange hashpartitioning")


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(100_000).selectExpr("if(id % 5 = 0, 'hot', string(id)) AS key")
    assert find_hot_keys(df, "key") == ["hot"]
    assert find_hot_keys(df.limit(0), "key") == []


def test_finds_partition_sized_hot_key_in_small_table(spark):
    df = spark.range(100).selectExpr("if(id % 5 = 0, 'hot', string(id)) AS key")
    assert find_hot_keys(df, "key") == ["hot"]


def test_filmographies_shuffle_each_input_and_credits_once(as_if_large, even_catalogue):
    assert count_shuffles(filmographies(even_catalogue)) == 4


@pytest.mark.parametrize("hot_rows", ["0", "2", "100"])
def test_filmographies_handle_edge_cases_at_any_hot_key_threshold(
    spark, as_if_large, odd_catalogue, hot_rows
):
    yearly_rows = [(1995, ["t1", "t1"], 2), (1996, ["t2", "t2"], 4), (2000, ["t3"], 5)]
    expected = [("a", name, *row) for name in ("Al", "Ally") for row in yearly_rows]
    with settings(
        spark, {HOT_KEY_SETTING: hot_rows, "spark.sql.shuffle.partitions": "1"}
    ):
        assert_same_rows(
            filmographies(odd_catalogue), [*expected, ("c", "", 1996, ["t2"], 1)]
        )


def test_filmographies_split_only_hot_keys_across_partitions(spark, as_if_large):
    titles = [(f"t{year}", year) for year in range(1960, 2000)]
    crew = [
        (tconst, "busy", "calm" if year % 8 == 0 else None) for tconst, year in titles
    ]
    df = filmographies(
        make_catalogue(spark, titles, crew, [("busy", "Bo"), ("calm", "Cy")])
    )
    person_partitions = set(
        collect_tuples(df.selectExpr("nconst", "spark_partition_id()"))
    )
    person_ids = [nconst for nconst, _ in person_partitions]
    assert person_ids.count("calm") == 1
    assert person_ids.count("busy") > 4


def test_career_summary_joins_titles_to_single_crew_column(even_catalogue):
    node = career_summary(even_catalogue)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.child()
    assert list(node.right().schema().fieldNames()) == ["tconst", "directors"]


def test_career_summary_counts_duplicate_rows_and_skips_nulls(
    as_if_large, odd_catalogue
):
    multi_title_rows = [("a", 5, 1995, 2000, 3, 2, 3), ("b", 2, 1995, 1995, 1, 1, 0)]
    single_title_rows = [(nconst, 1, 1996, 1996, 1, 1, 0) for nconst in "cd"]
    assert_same_rows(
        career_summary(odd_catalogue), multi_title_rows + single_title_rows
    )
