"""Edge case tests for the headline rankings, using small datasets. All names are fictional."""

from decimal import Decimal

import pytest

from reelbook import Catalogue
from reelbook.functions.ratings import AcclaimThresholds
from reelbook.functions.years import Period
from reelbook.rankings import crew, genres, jobs
from reelbook.rankings.report import HEADLINE_RANKINGS
from reelbook.sources.layouts import CREW, LAYOUTS, PEOPLE, RATINGS, TITLES
from reelbook.sources.parsing import split_list_columns
from reelbook.storage.versions import resolve_current_dir
from tests.support import (
    assert_matches_definition,
    frame,
    physical_plan,
    read_rows,
    collect_tuples,
)


def title(
    year=2015, genres=None, rating=None, votes=10_000, kind="movie", **crew_lists
):
    rating = rating and Decimal(rating)
    columns = {
        "start_year": year,
        "genres": genres,
        "average_rating": rating,
        "num_votes": votes,
    }
    return {"title_type": kind, **columns, **crew_lists}


def build_catalogue(spark, titles, **names_by_id):
    rows = [{"tconst": f"tt{index}", **fields} for index, fields in enumerate(titles)]
    rated_rows = [row for row in rows if row["average_rating"]]
    tables = {
        TITLES: rows,
        RATINGS: rated_rows,
        CREW: rows,
        PEOPLE: names_by_id.items(),
    }
    return Catalogue.of(
        {layout: frame(spark, layout.schema, tables[layout]) for layout in LAYOUTS}
    )


def test_genre_growth_uses_inclusive_period_bounds_and_can_be_negative(spark):
    years = [1989, 1990, 2000, 2001, 2009, 2010, 2020, 2021, None]
    titles = [title(year, f"g{year},g{year},") for year in years]
    titles.append(title(genres="x", kind="short"))
    assert collect_tuples(genres.genre_growth(build_catalogue(spark, titles))) == [
        (1, "g2010", 1),
        (2, "g2020", 1),
        (3, "g1990", -1),
        (4, "g2000", -1),
    ]


def test_genre_growth_accepts_custom_title_types_and_periods(spark):
    titles = [
        title(1950, "War", kind="short"),
        *[title(1960, "War,Music", kind="short")] * 2,
    ]
    result_df = genres.genre_growth(
        build_catalogue(spark, titles),
        ["short"],
        Period(1950, 1959),
        Period(1960, 1969),
        places=1,
    )
    assert collect_tuples(result_df) == [(1, "Music", 2)]


def test_top_genres_breaks_ties_by_name_unless_keep_ties_is_set(spark):
    titles = [
        title(genres="D,C", rating="7.1", votes=3),
        title(genres="B,A", rating="7.1"),
    ] * 5
    catalogue = build_catalogue(spark, titles)
    assert collect_tuples(genres.top_genres_by_decade(catalogue)) == [
        (2010, rank, genre, 7.1) for rank, genre in enumerate("ABC", 1)
    ]
    assert collect_tuples(genres.top_genres_by_decade(catalogue, keep_ties=True)) == [
        (2010, 1, genre, 7.1) for genre in "ABCD"
    ]


def test_genre_requires_five_rated_titles_and_ranks_last_without_votes(spark):
    titles = [
        *[title(genres="Few", rating="9.9")] * 4,
        title(genres="Few"),
        *[title(genres="Ignored", rating="9.9", votes=0)] * 5,
        *[title(genres="Loved", rating="2.0", votes=2_000_000_000)] * 4,
        title(genres="Loved", rating="7.0", votes=2_000_000_000),
    ]
    assert collect_tuples(
        genres.top_genres_by_decade(build_catalogue(spark, titles))
    ) == [
        (2010, 1, "Loved", 3.0),
        (2010, 2, "Ignored", None),
    ]


def test_vote_threshold_is_inclusive_and_rating_threshold_is_exclusive(spark):
    cases = {"in": ("8.6", 10_000), "few_votes": ("8.6", 9_999), "low": ("8.5", 10_000)}
    titles = [
        title(rating=r, votes=v, directors=name) for name, (r, v) in cases.items()
    ] * 3
    catalogue = build_catalogue(spark, titles, **{name: name for name in cases})
    assert collect_tuples(crew.top_directors(catalogue)) == [(1, "in", "in", 3, 8.6)]
    assert (
        collect_tuples(crew.top_directors(catalogue, AcclaimThresholds(10_000, 8.6)))
        == []
    )


def test_mean_rating_ties_are_broken_by_name_then_id(spark):
    titles = [title(rating=rating, directors="b,c") for rating in ("8.6", "8.7", "8.8")]
    titles += [title(rating="8.7", directors="a")] * 7
    catalogue = build_catalogue(spark, titles, a="Zed", b="Ames", c="Ames")
    assert [row[1] for row in collect_tuples(crew.top_directors(catalogue))] == [
        "b",
        "c",
        "a",
    ]


def test_duplicate_id_counts_twice_as_director_but_once_as_contributor(spark):
    catalogue = build_catalogue(
        spark, [title(rating="9.0", directors="a,a", writers="a")] * 2, a="A"
    )
    assert collect_tuples(crew.top_directors(catalogue)) == [(1, "a", "A", 4, 9.0)]
    assert collect_tuples(crew.top_directors(catalogue, count_repeats=False)) == []
    writers_df = crew.top_directors(catalogue, min_films=2, role="writer")
    assert collect_tuples(writers_df) == [(1, "a", "A", 2, 9.0)]
    assert collect_tuples(crew.prolific_crew(catalogue)) == [(1, "a", "A", 2)]


def test_prolific_crew_excludes_null_names_and_unmatched_ids(spark):
    titles = [
        *[title(directors="nameless", writers="unknown")] * 2,
        title(writers="named"),
    ]
    catalogue = build_catalogue(spark, titles, nameless=None, named="N")
    assert collect_tuples(crew.prolific_crew(catalogue, places=1)) == [
        (1, "named", "N", 1)
    ]
    assert collect_tuples(crew.prolific_crew(catalogue, roles=["director"])) == []


@pytest.mark.parametrize("name", HEADLINE_RANKINGS)
def test_ranking_accepts_array_columns_and_returns_sorted_rows(spark, odd_dir, name):
    catalogue = Catalogue.read(spark, odd_dir)
    array_catalogue = Catalogue.of(
        {
            layout: split_list_columns(catalogue.table(layout), layout)
            for layout in LAYOUTS
        }
    )
    ranking_df = HEADLINE_RANKINGS[name](array_catalogue)
    assert_matches_definition(ranking_df, name, odd_dir)
    assert collect_tuples(ranking_df) == sorted(collect_tuples(ranking_df))


@pytest.mark.parametrize(
    ("build", "expected"),
    [
        (
            genres.genre_growth,
            ["In(title_type", "<title_type:string,start_year:int,genres:string>"],
        ),
        (
            genres.top_genres_by_decade,
            ["WindowGroupLimit", "<tconst:string,start_year:int,genres:string>"],
        ),
        (
            lambda catalogue: crew.aggregate_acclaimed_films(
                catalogue.crew, catalogue.ratings
            ),
            ["IsNotNull(directors)", "<tconst:string,directors:string>"],
        ),
        (crew.count_contributions, ["LeftSemi", "<tconst:string,start_year:int>"]),
        (crew.top_directors, ["TakeOrderedAndProject"]),
        (crew.prolific_crew, ["TakeOrderedAndProject"]),
    ],
)
def test_plans_use_column_pruning_and_pushdown_without_broadcast(
    spark, as_if_large, odd_dir, build, expected
):
    plan = physical_plan(build(Catalogue.read(spark, odd_dir)))
    assert [fragment for fragment in expected if fragment not in plan] == []
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    ("score_of", "is_named"),
    [
        pytest.param(lambda n: n, lambda n: True, id="clear winners"),
        pytest.param(lambda n: 1, lambda n: True, id="all tie"),
        pytest.param(
            lambda n: n // 998, lambda n: True, id="a long tie for the last place"
        ),
        pytest.param(
            lambda n: n, lambda n: n < 50 or n == 999, id="the best are nameless"
        ),
    ],
)
def test_candidate_prefilter_does_not_change_ranking(
    spark, as_if_large, score_of, is_named
):
    scores = [(f"nm{n}", score_of(n)) for n in range(1000)]
    names = {
        f"nm{n}": f"Name {(n - 500) * 7 % 1000}" for n in range(1000) if is_named(n)
    }
    result_df = crew.get_top_named_people(
        frame(spark, "nconst string, score bigint", scores),
        frame(spark, "nconst string, primary_name string", names.items()),
        "score",
        places=3,
    )
    expected_ranking = sorted(
        (-score, names[key], key) for key, score in scores if key in names
    )
    assert [row[1] for row in collect_tuples(result_df)] == [
        key for *_, key in expected_ranking[:3]
    ]


def test_cache_partitioned_by_id_joins_without_shuffle(spark, as_if_large, odd_dir):
    catalogue = Catalogue.read(spark, odd_dir).cached(partitions=4)
    try:
        assert (
            physical_plan(crew.count_contributions(catalogue)).count(
                "ENSURE_REQUIREMENTS"
            )
            == 1
        )
        joined_df = catalogue.crew.join(catalogue.titles, "tconst")
        assert "ENSURE_REQUIREMENTS" not in physical_plan(joined_df)
        assert_matches_definition(
            crew.prolific_crew(catalogue), "prolific_crew", odd_dir
        )
    finally:
        catalogue.unpersist()
    assert not catalogue.titles.storageLevel.useMemory


def test_leaderboard_files_are_sorted_by_rank(
    spark, as_if_large, typical_dir, tmp_path
):
    row_count = jobs.crew_leaderboard(spark, typical_dir, tmp_path).count()
    stored_rows = read_rows(resolve_current_dir(spark, tmp_path), "crew_leaderboard")
    assert [row["place"] for row in stored_rows] == list(range(1, row_count + 1))
