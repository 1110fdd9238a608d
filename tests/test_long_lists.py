"""Tests for rows with lists so long that generating all item pairs would be infeasible."""

from decimal import Decimal

from reelbook.careers.jobs import director_writer_partnerships
from reelbook.trends.jobs import genre_pairs
from tests.support import assert_matches_definition, assert_same_rows, write_tables

LIST_LENGTH = 20_000


def make_long_list(prefix):
    return ",".join(f"{prefix}{i}" for i in range(LIST_LENGTH))


def write_long_list_catalogue(data_dir, long_row, short_rows):
    defaults = {"start_year": 2000, "average_rating": Decimal("7.0"), "num_votes": 1}
    rows = [
        {"tconst": f"tt{i}", **defaults, **row}
        for i, row in enumerate([long_row, *short_rows])
    ]
    return write_tables(
        data_dir, title_basics=rows, title_ratings=rows, title_crew=rows
    )


def test_long_genre_list_counts_towards_pair(spark, tmp_path):
    data_dir = write_long_list_catalogue(
        tmp_path, {"genres": make_long_list("g")}, [{"genres": "g1,g19999"}] * 4
    )
    assert_same_rows(genre_pairs(spark, data_dir), [("g1", "g19999", 5, 1.0, 7.0)])


def test_finds_pairs_occurring_only_in_repeated_long_genre_lists(spark, tmp_path):
    genres = [f"g{i}" for i in range(15)]
    genre_lists = [genres] * 5 + [[*genres[1:], "x"]] * 3 + [["x", *genres]] * 2
    data_dir = write_long_list_catalogue(
        tmp_path, {}, [{"genres": ",".join(names)} for names in genre_lists]
    )
    assert_matches_definition(genre_pairs(spark, data_dir), "genre_pairs", data_dir)


def test_long_crew_lists_count_towards_partnership(spark, tmp_path):
    large_crew = {"directors": make_long_list("d"), "writers": make_long_list("w")}
    data_dir = write_long_list_catalogue(
        tmp_path, large_crew, [{"directors": "d7", "writers": "w19999"}] * 2
    )
    partnerships_df = director_writer_partnerships(spark, data_dir)
    assert_same_rows(partnerships_df, [("d7", "w19999", 3, 3, 7.0, None)])
