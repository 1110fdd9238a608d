"""Test jobs on small synthetic datasets against hand-calculated results.

The rows cover edge cases: ties, nulls, duplicate list items and period boundaries.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal as D
from itertools import product

import pytest

from reelbook.registry import all_jobs
from tests.support import SCHEMAS, assert_same_rows, write_tables

JOBS = all_jobs()
NOON = datetime(2025, 1, 31, 12)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job and asserts that it produces the expected rows.

    ``titles`` populates the basics, ratings and crew tables. Pass other tables by keyword.
    """

    def assert_job_output(job_name, expected, titles=(), where="true", **tables):
        tables = {
            **dict.fromkeys(SCHEMAS, ()),
            "title_basics": titles,
            "title_ratings": [row for row in titles if "num_votes" in row],
            "title_crew": [
                row for row in titles if row.keys() & {"directors", "writers"}
            ],
            **tables,
        }
        data_dir = write_tables(tmp_path / job_name, **tables)
        assert_same_rows(JOBS[job_name](spark, data_dir).filter(where), expected)

    return assert_job_output


def title(tconst, year=2000, genres=None, rating=None, votes=10_000, **overrides):
    rating_fields = {"average_rating": D(rating), "num_votes": votes} if rating else {}
    base_fields = {
        "title_type": "movie",
        "is_adult": 0,
        "start_year": year,
        "genres": genres,
    }
    return {"tconst": tconst, **base_fields, **rating_fields, **overrides}


def make_titles(count, prefix, *args, **kwargs):
    return [title(f"{prefix}{index}", *args, **kwargs) for index in range(count)]


def update(update_id, tconst, rating, votes, offset_minutes):
    published_at = NOON + timedelta(minutes=offset_minutes)
    return update_id, tconst, rating and D(rating), votes, published_at, published_at


def lines(*texts):
    return [
        (line_number, text.replace("|", "\t"))
        for line_number, text in enumerate(texts, 1)
    ]


CAREER_TITLES = [
    title("t1", 1995, rating="9.0", directors="a,a", writers="a,b"),
    title("t2", 1996, rating="8.5", directors="a"),
    title("t10", 1996, directors="a"),
    title("t3", 2005, directors="a,b"),
    title("t4", 2030, writers="b"),
    title("t5", None, directors="c"),
]
PEOPLE = [
    ("a", "Ada", 1976, None, None, "t2,t4,gone,t2"),
    ("b", None, 2006, 2001),
    ("d", "Dan"),
]


def test_career_aggregations(check):
    check(
        "career_summary",
        [("a", 4, 1995, 2005, 3, 2, 8), ("b", 2, 1995, 2005, 2, 1, 9)],
        CAREER_TITLES,
    )
    check("crew_period_overlap", [(True, True, False, 2, 6)], CAREER_TITLES)
    cohort = [(1995, 0, 2, 2, 1.0), (1995, 1, 1, 2, 0.5), (1995, 10, 2, 2, 1.0)]
    check("debut_cohort_retention", cohort, CAREER_TITLES)
    yearly_rows = [(1995, ["t1"], 1), (1996, ["t10", "t2"], 3), (2005, ["t3"], 4)]
    check(
        "filmographies",
        [("a", "Ada", *row) for row in yearly_rows],
        CAREER_TITLES,
        name_basics=PEOPLE,
    )


def test_director_age_profile_and_track_record(check):
    age_profile = [(1990, 10, 1, 1, 9.0), (1990, 20, 2, 1, 8.5), (2000, 20, 1, 1, None)]
    check("director_age_profile", age_profile, CAREER_TITLES, name_basics=PEOPLE)
    track_records = [
        ("t1", "a", 1995, 0, 0, None, None),
        ("t2", "a", 1996, 1, 1, 9.0, 1),
        ("t10", "a", 1996, 1, 1, 9.0, 1),
        ("t3", "a", 2005, 3, 1, 8.75, 9),
        ("t3", "b", 2005, 0, 0, None, None),
    ]
    check("director_track_record", track_records, CAREER_TITLES)


def test_bridge_tables(check):
    credits = [("t1", "a", True, True, "Ada"), ("t1", "b", False, True, None)]
    check(
        "crew_credit_bridge",
        credits,
        [CAREER_TITLES[0], title("t", writers=",")],
        name_basics=PEOPLE,
    )
    genres = [("t", "Drama", 1, 3), ("t", "War", 2, 3), ("t", " war", 3, 3)]
    check(
        "title_genre_bridge",
        genres,
        [title("t", None, "Drama,,War,Drama, war"), title("u")],
    )


def test_referential_integrity_and_value_checks(check):
    tables = {
        "name_basics": PEOPLE,
        "title_ratings": [("t1", D("1.0"), 5), ("x", D("0.9"), 0)],
    }
    dangling = [
        ("rating_title", "x", 1),
        ("known_for", "gone", 1),
        ("director", "c", 1),
    ]
    check("dangling_references", dangling, CAREER_TITLES, **tables)
    edge_cases = [
        title("odd", is_adult=2, end_year=1999, runtime_minutes=0),
        title("ok", end_year=2000),
    ]
    violations = [
        ("adult_flag", "odd"),
        ("ends_before_start", "odd"),
        ("no_runtime", "odd"),
    ]
    violations += [("rating_range", "x"), ("no_votes", "x")]
    violations += [("dies_before_birth", "b"), ("credited_before_birth", "b")]
    check("implausible_values", violations, CAREER_TITLES + edge_cases, **tables)
    known_for = [("a", 3, 1, "t1", False), ("b", 0, 0, "t1", False)]
    check("known_for_check", known_for, CAREER_TITLES, name_basics=PEOPLE)


def test_ranking_coverage_and_column_profile(check):
    titles = [title("a", None), title("b", 1899, "é😀"), title("c", 1900, ",,,")]
    titles += [title("d", 2029, " "), title("e", 2029, " ", "5.0", title_type=None)]
    check(
        "ranking_coverage",
        [("movie", 4, 1, 1, 1, 1, 0), (None, 1, 0, 0, 0, 0, 1)],
        titles,
    )
    profiles = [
        ("title_basics", "genres", 5, 1, 3, None, None, 3),
        ("title_basics", "start_year", 5, 1, 3, 1899, 2029, None),
        ("name_basics", "birth_year", 0, 0, 0, None, None, None),
    ]
    check(
        "column_profile",
        profiles,
        titles,
        f"column_name IN {tuple(row[1] for row in profiles)}",
    )


def test_crew_ranks_across_periods(check):
    titles = make_titles(2, "x", 2000, directors="b") + [
        title("y", 1995, directors="a,nameless")
    ]
    titles += [title("z", 2010, writers="a,b,c"), title("gap", 2001, writers="c")]
    ranks = [(1995, 1, "b", "Bo", 2, None), (1995, 2, "a", "Al", 1, None)]
    ranks += [(2005, 1, "a", "Al", 1, 2), (2005, 2, "c", "Al", 1, None)]
    ranks += [(2005, 3, "b", "Bo", 1, 1)]
    people = [("a", "Al"), ("b", "Bo"), ("c", "Al"), ("nameless", None)]
    check("prolific_crew_by_period", ranks, titles, name_basics=people)


def test_title_percentiles_and_genre_ranks(check):
    titles = [title("a", 2000, "X", "7.0"), title("b", 2009, "X,X", "7.0", 20_000)]
    titles += [
        title("c", 2005, "X", "9.0", 9999),
        title("d", 2000, "X", "1.0", title_type=None),
    ]
    percentiles = [("a", 2 / 3, 2 / 3), ("b", 2 / 3, 1.0), ("c", 1.0, 1 / 3)]
    movie_rows = [(tconst, "movie", 2000, 3, *rest) for tconst, *rest in percentiles]
    check("rating_percentiles", [*movie_rows, ("d", None, 2000, 1, 1.0, 1.0)], titles)
    top_titles = [(1, "b", None, D("7.0"), 20_000), (2, "a", None, D("7.0"), 10_000)]
    check("top_titles_by_genre", [("movie", "X", *row) for row in top_titles], titles)


def test_top_crew_at_rating_and_vote_thresholds(check):
    titles = make_titles(3, "x", 2000, "X", "8.6", directors="a", writers="b,b")
    titles += make_titles(3, "y", 2000, "X", "8.5", 100_000, directors="b")
    people = [("a", "Al"), ("b", "Bo")]
    al, bo = ("a", "Al", 3, 8.6), ("b", "Bo", 3, 8.5)
    top_crew = [("X", "director", 1, *al), ("X", "writer", 1, "b", "Bo", 3, 8.6)]
    check("top_crew_by_genre", top_crew, titles, name_basics=people)
    ranks = [
        (10_000, D("8.4"), 1, *al),
        (10_000, D("8.4"), 2, *bo),
        (10_000, D("8.5"), 1, *al),
    ]
    ranks += [(100_000, D("8.4"), 1, *bo)]
    threshold_filter = "min_votes > 1000 AND rating_above > 8"
    check(
        "top_directors_by_threshold",
        ranks,
        titles,
        threshold_filter,
        name_basics=people,
    )


def test_top_genres_with_ties_and_a_dominant_title(check):
    titles = make_titles(5, "x", 2000, "A,B,C", "6.0", 10) + make_titles(
        4, "y", 2009, "H,Few", "2.0", 10
    )
    titles += [title("hit", 2005, "H", "9.0", 160)] + make_titles(
        5, "z", 2000, "Unvoted", "9.0", 0
    )
    top_genres = [
        {"genre": genre, "weighted_avg": 7.6 if genre == "H" else 6.0}
        for genre in "HABC"
    ]
    check("top_genres_by_decade_nested", [(2000, top_genres)], titles)
    ranks = [("H", "hit", 7.6, 2.0, 1, None), ("C", "x0", 6.0, 6.0, None, 3)]
    ranks += [("A", "x0", 6.0, 6.0, 2, 1), ("B", "x0", 6.0, 6.0, 3, 2)]
    check("top_genres_without_hits", [(2000, *row) for row in ranks], titles)


def test_month_end_and_final_rating_snapshots(check):
    titles = make_titles(5, "a", 2000, "A", "6.0", 10) + make_titles(
        5, "b", 2000, "B", "5.0", 10
    )
    # Midnight (NOON + 720 minutes) falls in February. The highest update ID wins timestamp ties.
    updates = [update(3, "a0", None, 10, 720), update(2, "b0", "9.0", 60, 719)]
    updates += [update(1, "b0", "1.0", 10, 719), updates[1]]
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    snapshots = [(month, "b0", D("9.0"), 60) for month in (january, february)]
    snapshots += [(january, "a0", D("6.0"), 10)]
    check(
        "month_end_ratings",
        snapshots,
        titles,
        "tconst LIKE '_0'",
        rating_updates=updates,
    )
    top_genre = (2000, 1, "B", 5, 7.4)
    ranks = [
        (january, *top_genre),
        (january, 2000, 2, "A", 5, 6.0),
        (february, *top_genre),
    ]
    check("month_end_top_genres", ranks, titles, rating_updates=updates)
    check("stream_top_genres_by_decade", [top_genre], titles, rating_updates=updates)


def test_acclaim_status_transitions(check):
    values = [
        ("8.6", 10_000),
        ("8.5", 10_000),
        ("9.0", 9999),
        ("8.6", 10_000),
        (None, 10_000),
    ]
    updates = [update(n, "t", *value, n // 2) for n, value in enumerate(values)]
    changes = [
        (n, "t", updates[n][4], kind)
        for n, kind in ((1, "left"), (3, "entered"), (4, "left"))
    ]
    acclaimed = [title("t", rating="9.0")]
    check(
        "stream_acclaim_changes", changes, acclaimed, rating_updates=updates[::-1] * 2
    )


def test_burst_sessions_close_after_gap_over_thirty_minutes(check):
    updates = [update(n, "t", f"{n}.0" if n else None, 1, 30 * n) for n in range(5)]
    updates += [update(10 + n, "t", "9.0", 1, 151 + n) for n in (0, 1, 2, 3, 3)]
    burst = ("t", NOON, NOON + timedelta(hours=2), 5, D("1.0"), D("4.0"))
    check("stream_update_bursts", [burst], rating_updates=updates)


def test_parses_raw_lines_and_reports_duplicate_ids(check):
    ratings = lines(
        "tconst", "a|7|+5", "a|7|+5", "a|7.25|1", "b|1|2147483648", r"\N|1|1", "|1|1"
    )
    check("load_title_ratings", [("a", D("7.0"), 5)] * 2, title_ratings_lines=ratings)
    check(
        "repeated_release_ids",
        [("title_ratings", "a", 3, 2, 2, 4)],
        title_ratings_lines=ratings,
    )
    crew = lines("a|x,,x|,", r"b|\N|", "c|x", "d|x|y|")
    check(
        "load_title_crew",
        [("a", ["x", "x"], []), ("b", None, None)],
        title_crew_lines=crew,
    )
    people = lines('a| "Al|-4||actor,|', "b||||||", "c|||||t1", "d|Dan|19x0|||")
    loaded = [
        ("a", ' "Al', -4, None, ["actor"], None),
        ("c", None, None, None, None, ["t1"]),
    ]
    check("load_name_basics", loaded, name_basics_lines=people)


def test_title_and_credit_release_diffs(check):
    stored = [
        title(tconst, 2000, "A,B", directors="x,y")
        for tconst in ("same", "edited", "cut")
    ]
    titles = lines(
        "same|movie|||0|+2000|||A,B", "edited|movie|||0||||B,A", "cut|", "new||||1||||"
    )
    title_changes = [("edited", "changed", ["start_year", "genres"])]
    title_changes += [("cut", "missing", []), ("new", "added", [])]
    check("title_release_diff", title_changes, stored, title_basics_lines=titles)
    crew = lines("same|y,x,x|", "edited|x|y", "cut|x|", "cut|y|", "new|x|")
    credit_changes = [
        ("edited", "director", "y", "removed"),
        ("edited", "writer", "y", "added"),
    ]
    check("credit_release_diff", credit_changes, stored, title_crew_lines=crew)


def test_task_speedups(check):
    durations = {
        ("baseline", "T"): [900.0, 10.0, 14.0],
        ("rewrite", "T"): [900.0, 4.0, 4.0, None],
    }
    durations |= {("baseline", "U"): [1.0, 2.0], ("rewrite", "U"): [1.0, 4.0]}
    durations |= {("rewrite", "V"): [1.0, 1.0]}
    timings = [
        (0, 1, *key, n, NOON, ms)
        for key in durations
        for n, ms in enumerate(durations[key])
    ]
    speedups = [(1, "T", 12.0, 4.0, 3.0, 4.0), (1, "U", 2.0, 4.0, 0.5, None)]
    check("task_speedups", speedups, task_timings=timings)


def test_genre_counts_shares_and_forecast(check):
    years = [1989, 1990, 2000, 2001, 2009, 2010, 2020, 2020, 2021, None]
    titles = [title(f"t{n}", year, "A,A") for n, year in enumerate(years)]
    check("genre_counts_by_period", [("movie", "A", 1, 2, 2, 3, 1, 1, 1)], titles)
    titles += [
        title("u", 2021, "A,B"),
        title("v", 2021),
        title("w", 2021, "B", title_type="short"),
    ]
    shares = [(2020, "A", 2, 1.0, 2), (2021, "A", 2, 1.0, 0), (2021, "B", 1, 0.5, 1)]
    check("genre_share_by_year", shares, titles, "start_year >= 2020")
    # Least-squares slope: each fitted genre has one title, 15 years from the midpoint of the
    # 31-year window, and the squared deviations of the years sum to 2480.
    boundary_titles = [
        title("a", 2020, "Up"),
        title("b", 1990, "Down"),
        title("c", 2021, "Up,New"),
    ]
    slope = 15 / 2480
    forecasts = [
        ("Up", 2021, slope, 1 / 31 + 16 * slope, 1),
        ("Down", 2021, -slope, 0.0, 0),
    ]
    check("genre_volume_forecast", forecasts, boundary_titles, "forecast_year = 2021")


def test_genre_rating_and_vote_aggregations(check):
    titles = make_titles(4, "x", 2000, "A", "5.0", 1) + [
        title("hit", 2004, "A", "9.0", 4)
    ]
    titles += [title("unvoted", 2005, "A", "0.0", 0)]
    check("genre_rating_trend", [("A", 2004, 5, 7.0)], titles)
    check("vote_concentration", [(2000, "A", 5, 8, 1, 0.3)], titles)
    cube_titles = [title("a", 2000, "A,B", "8.0", 3), title("b", 2009, "B")]
    stats = [("A", 1, 1, 3, 8.0), ("B", 2, 1, 3, 8.0), (None, 2, 1, 3, 8.0)]
    cube = [
        (*cell, *row)
        for cell in product(["movie", None], [2000, None])
        for row in stats
    ]
    check("rating_cube", cube, cube_titles)


def test_runtime_statistics_and_series_on_air(check):
    runtimes = [("A", 10), ("A,B", 20), ("A", 0), ("A", None)]
    titles = [
        title(f"t{n}", None, g, runtime_minutes=m) for n, (g, m) in enumerate(runtimes)
    ]
    stats = [("A", 2, 15.0, 15.0, 5.0, 50**0.5), ("B", 1, 20.0, 20.0, 0.0, None)]
    check("runtime_statistics", [("movie", *row) for row in stats], titles)
    year_ranges = [(2027, None), (2028, 2000), (2029, 3000), (2030, None)]
    series = [
        title(f"t{a}", a, "A", title_type="tvSeries", end_year=b)
        for a, b in year_ranges
    ]
    check(
        "series_on_air",
        [("A", 2027, 1, 1), ("A", 2028, 2, 1), ("A", 2029, 2, 1)],
        series,
    )


def test_merges_duplicate_titles_and_drops_dangling_references(check):
    titles = [
        title(
            "t10",
            2000,
            None,
            "5.0",
            7,
            primary_title="Same",
            directors="a",
            writers="b,ghost",
        ),
        title(
            "t9",
            2000,
            None,
            "6.0",
            8,
            primary_title=" SAME",
            directors="a,a",
            writers="a,b",
        ),
        title("t3", directors="ghost"),
    ]
    people = [("a", "Al", None, None, None, "t9,gone,,t3,t10")]
    people += [("b", None, None, None, None, "gone")]
    rows = [
        ("title_basics", r"t10|movie|Same|\N|0|2000|\N|\N|\N"),
        ("title_basics", r"t3|movie|\N|\N|0|2000|\N|\N|\N"),
        ("title_ratings", "t10|6.0|8"),
        ("title_crew", "t10|a|b,a"),
        ("title_crew", r"t3|\N|\N"),
        ("name_basics", r"a|Al|\N|\N|\N|t10,t3"),
        ("name_basics", r"b|\N|\N|\N|\N|\N"),
    ]
    expected = [
        (table, line.split("|")[0], line.replace("|", "\t")) for table, line in rows
    ]
    check("publish_clean_catalogue", expected, titles, name_basics=people)
