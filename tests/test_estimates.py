"""Tests comparing approximate aggregations with exact results from DuckDB."""

import bisect
from collections import Counter

from pyspark.sql.functions import col, lit, when

from reelbook import Catalogue
from reelbook.definitions import load_sql_definition
from reelbook.estimates import distributions, headcounts, jobs
from reelbook.sources.layouts import CREW, TITLES
from reelbook.storage.snapshots import read_published
from tests.support import assert_same_rows, run_sql, collect_tuples


def test_crew_by_genre_decade_has_approximate_crew_and_exact_title_counts(
    spark, data_dir
):
    expected = sorted(
        collect_tuples(
            run_sql(data_dir, load_sql_definition("exact_crew_by_genre_decade"))
        )
    )
    actual = sorted(collect_tuples(jobs.approx_crew_by_genre_decade(spark, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        abs(a[3] - b[3]) <= max(2, 0.05 * b[3]) for a, b in zip(actual, expected)
    )


def test_active_crew_by_span_is_estimated_from_stored_sketches(
    spark, data_dir, tmp_path
):
    people_by_year = {}
    for _, nconst, year in collect_tuples(
        run_sql(data_dir, load_sql_definition("credits"))
    ):
        if year is not None and 1900 <= year <= 2029:
            people_by_year.setdefault(year, set()).add(nconst)
    expected, years = [], sorted(people_by_year)
    for position, from_year in enumerate(years):
        active_people = set()
        for to_year in years[position:]:
            active_people |= people_by_year[to_year]
            expected.append((from_year, to_year, len(active_people)))

    actual = sorted(
        collect_tuples(jobs.approx_active_crew_by_span(spark, data_dir, tmp_path))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        abs(a[2] - b[2]) <= max(2, 0.05 * b[2]) for a, b in zip(actual, expected)
    )
    sketches_df = read_published(spark, tmp_path, "yearly_crew_sketches")
    assert all(len(sketch) < 17_000 for _, sketch in collect_tuples(sketches_df))
    assert_same_rows(headcounts.active_crew_by_span(sketches_df), actual)


def test_vote_quantiles_are_within_rank_error_bound(spark, data_dir):
    votes_by_type = dict(
        collect_tuples(run_sql(data_dir, load_sql_definition("sorted_votes_by_type")))
    )
    quantiles_df = jobs.approx_vote_quantiles(spark, data_dir)
    assert_same_rows(
        quantiles_df.drop("votes"),
        [
            (title_type, pct, len(votes))
            for title_type, votes in votes_by_type.items()
            for pct in (25, 50, 90, 99)
        ],
    )
    for title_type, pct, title_count, votes in collect_tuples(quantiles_df):
        assert votes in votes_by_type[title_type]
        assert (
            bisect.bisect_left(votes_by_type[title_type], votes)
            <= title_count * (pct + 0.1) / 100 + 1
        )
        assert (
            bisect.bisect_right(votes_by_type[title_type], votes)
            >= title_count * (pct - 0.1) / 100 - 1
        )


def assert_within_bounds(estimates, exact_counts):
    """Assert that every contributor with at least 0.1% of all credits is reported.

    Each estimate must reach that threshold, never undercount, and overcount by less than a
    quarter of the threshold.
    """
    threshold = exact_counts.total() / 1000
    assert estimates.keys() >= {
        nconst for nconst, count in exact_counts.items() if count >= threshold
    }
    assert all(
        0 <= estimate - exact_counts[nconst] < threshold / 4
        for nconst, estimate in estimates.items()
    )
    assert min(estimates.values()) >= threshold


def test_finds_frequent_contributors_when_cardinality_exceeds_sketch_capacity(
    spark, large_dir
):
    credits = run_sql(large_dir, load_sql_definition("period_credits"))[
        "nconst"
    ].to_pylist()
    estimates = dict(collect_tuples(jobs.approx_prolific_crew(spark, large_dir)))
    assert_within_bounds(estimates, Counter(credits))


def test_finds_contributor_at_threshold_in_high_cardinality_data(spark):
    id_col = col("id")
    director = (
        when(id_col % 1000 == 0, "enough")
        .when((id_col % 1000 == 1) & (id_col > 1), "one_short")
        .when(id_col % 3 == 0, "everywhere")
        .otherwise(id_col.cast("string"))
    )
    titles_df = spark.range(400_000).withColumn("tconst", id_col.cast("string"))
    crew_df = titles_df.select(
        "tconst", director.alias("directors"), lit("").alias("writers")
    )
    catalogue = Catalogue.of(
        {TITLES: titles_df.withColumn("start_year", lit(2015)), CREW: crew_df}
    )
    estimates = dict(
        collect_tuples(distributions.find_frequent_contributors(catalogue))
    )
    assert_within_bounds(
        estimates, Counter(dict(collect_tuples(crew_df.groupBy("directors").count())))
    )
    assert estimates.keys() - {"one_short"} == {"enough", "everywhere"}
