"""Tests that a catalogue published by one job can be read by downstream jobs."""

from decimal import Decimal

import pytest

from reelbook import Catalogue
from reelbook.rankings import genres
from reelbook.rankings.crew import count_contributions
from reelbook.rankings.report import HEADLINE_RANKINGS, build_report, headline_rankings
from reelbook.registry import all_jobs
from reelbook.storage.snapshots import read_published
from tests.support import (
    SCHEMAS,
    assert_matches_definition,
    assert_same_rows,
    collect_tuples,
    write_tables,
)

JOBS = all_jobs()


def create_catalogue_and_release(data_dir, rating_lines, stored_rating="9.0"):
    """Write a catalogue and a release of new ratings.

    The catalogue has two synthetic directors with three titles each, highly rated by default.
    """
    credits = [(f"{director}{i}", director) for director in "ab" for i in range(3)]
    return write_tables(
        data_dir,
        **dict.fromkeys(SCHEMAS, ())
        | {
            "title_ratings": [
                (tconst, Decimal(stored_rating), 10_000) for tconst, _ in credits
            ],
            "title_crew": credits,
            "name_basics": [("a", "Al"), ("b", "Bo")],
            "title_ratings_lines": enumerate(
                line.replace(" ", "\t") for line in rating_lines
            ),
            "title_crew_lines": enumerate(
                f"{tconst}\t{director}\t" for tconst, director in credits
            ),
            "name_basics_lines": enumerate(["a\tAl\t\t\t\t", "b\tBo\t\t\t\t"]),
        },
    )


VALID_LINES = [f"a{n} 9.3 10000" for n in range(3)] + [
    f"b{n} 9.1 10000" for n in range(3)
]
MALFORMED_LINES = ["a0 9.", *VALID_LINES[1:]]


def test_rankings_and_streams_run_on_validated_release(spark, typical_dir, tmp_path):
    release_dir = str(tmp_path / "release")
    published_dir = str(tmp_path / "loaded")
    JOBS["export_catalogue_files"](spark, typical_dir, release_dir)
    JOBS["strict_release_check"](spark, release_dir, published_dir)
    for name in [*HEADLINE_RANKINGS, "stream_genre_growth", "known_for_check"]:
        assert_matches_definition(JOBS[name](spark, published_dir), name, typical_dir)


def test_restarted_streams_reflect_refreshed_catalogue(
    spark, odd_dir, typical_dir, tmp_path
):
    published_dir = str(tmp_path / "catalogue")
    for source_dir in (odd_dir, None, typical_dir):
        if source_dir:
            JOBS["refresh_catalogue"](spark, source_dir, published_dir)
        catalogue = Catalogue.read(spark, published_dir)
        growth_df = JOBS["stream_genre_growth"](
            spark, published_dir, str(tmp_path / "growth")
        )
        assert_same_rows(
            growth_df.drop("place"),
            collect_tuples(genres.compute_growth_by_genre(catalogue.titles)),
        )
        counts_df = JOBS["stream_crew_contributions"](
            spark, published_dir, str(tmp_path / "counts")
        )
        assert_same_rows(counts_df, collect_tuples(count_contributions(catalogue)))
        assert not (growth_df.isEmpty() or counts_df.isEmpty())


def test_stream_reports_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="rating_updates.parquet"):
        JOBS["stream_update_bursts"](spark, str(tmp_path / "nowhere"))


def test_preview_retains_top_director_with_malformed_rating_line(spark, tmp_path):
    data_dir = create_catalogue_and_release(tmp_path / "data", MALFORMED_LINES[:-1])
    preview_df = JOBS["ranking_changes"](spark, data_dir)
    assert_same_rows(
        preview_df.drop("analysis", "decade"),
        [("a", "Al", 1, 1, 9.0, 9.2, "held"), ("b", "Bo", 2, None, 9.0, None, "left")],
    )


def test_preview_matches_rankings_after_merge(spark, typical_dir, tmp_path):
    JOBS["refresh_catalogue"](spark, typical_dir, str(tmp_path))
    expected_df = build_report(
        headline_rankings(spark, Catalogue.read(spark, str(tmp_path)))
    )
    preview_df = JOBS["ranking_changes"](spark, typical_dir).filter(
        "new_place IS NOT NULL"
    )
    columns = ["analysis", "decade", "new_place", "item", "primary_name", "new_score"]
    assert_same_rows(preview_df.select(columns), collect_tuples(expected_df))


@pytest.mark.parametrize(
    "rating_lines, stored_rating, expected",
    [
        (MALFORMED_LINES, "9.0", [("stored", 1, "a", 9.0), ("stored", 2, "b", 9.0)]),
        (
            VALID_LINES + ["a0 9.3 +10000", "b0 9.2 10000"],
            "9.0",
            [("next", 1, "a", 9.3)],
        ),
        (MALFORMED_LINES, "-1.0", []),
    ],
)
def test_ranks_latest_valid_release(
    spark, tmp_path, caplog, rating_lines, stored_rating, expected
):
    data_dir = create_catalogue_and_release(
        tmp_path / "data", rating_lines, stored_rating
    )
    ranked_df = JOBS["rank_strict_release"](spark, data_dir, str(tmp_path / "out"))
    assert (
        collect_tuples(ranked_df.select("release_name", "place", "item", "score"))
        == expected
    )
    is_rejected = "next: release refused: title_ratings" in caplog.text
    assert is_rejected == (rating_lines == MALFORMED_LINES)


def test_rejected_release_falls_back_to_stored_catalogue(spark, typical_dir, tmp_path):
    ranked_df = JOBS["rank_strict_release"](spark, typical_dir, str(tmp_path))
    assert_matches_definition(
        ranked_df.drop("release_name"), "headline_rankings", typical_dir
    )
    for top_directors_df in (
        JOBS["top_directors"](spark, str(tmp_path)),
        read_published(spark, tmp_path / "rankings", "top_directors"),
    ):
        assert_matches_definition(top_directors_df, "top_directors", typical_dir)


def test_clean_catalogue_quarantines_all_dangling_references(
    spark, typical_dir, tmp_path
):
    JOBS["publish_clean_catalogue"](spark, typical_dir, str(tmp_path))
    assert JOBS["dangling_references"](spark, str(tmp_path)).isEmpty()
    dangling_df = JOBS["dangling_references"](spark, typical_dir).filter(
        "link_name LIKE '%_title'"
    )
    quarantine_df = read_published(spark, tmp_path, "quarantine")
    assert_same_rows(
        quarantine_df.dropna().select("unknown_id"),
        collect_tuples(dangling_df.select("missing_id")),
    )
    assert quarantine_df.select("column_name").distinct().count() == 4
    duplicates_df = JOBS["duplicate_titles"](spark, typical_dir).filter(
        "tconst != kept_tconst"
    )
    merged_titles_df = read_published(spark, tmp_path, "folded_titles")
    assert_same_rows(merged_titles_df, collect_tuples(duplicates_df.drop("group_size")))
