"""Tests for strict release validation, publishing and ranking. All input lines are synthetic."""

from collections import Counter

import pytest

from reelbook import Release
from reelbook.rankings.strict import validate_and_publish_releases, rank_published
from reelbook.releases.jobs import strict_release_check
from reelbook.sources.layouts import CREW, LAYOUTS, PEOPLE, RATINGS, TITLES
from reelbook.storage.snapshots import read_published
from tests.support import assert_same_rows, write_tables

VALID_LINES = {
    TITLES: "t1|movie|One|\\N|0|1995|||War,,War",
    RATINGS: "t1|9.0|10000",
    CREW: "t1|a,,a|\\N",
    PEOPLE: "a|\\N||||",
}


def write_release(release_dir, invalid_layouts=()):
    """Write release files that each contain a header and two copies of a valid line.

    Files for ``invalid_layouts`` also get an empty line and a line with a missing ID.
    """
    release_dir.mkdir()
    for layout, line in VALID_LINES.items():
        invalid_lines = (
            ["", line[line.index("|") :]] if layout in invalid_layouts else []
        )
        text = "\n".join([layout.header, line, line, *invalid_lines])
        (release_dir / layout.file).write_text(text.replace("|", "\t"))
    return str(release_dir)


@pytest.mark.parametrize("damaged", [[], [RATINGS], [TITLES], [CREW, PEOPLE]])
def test_validation_parses_each_file_once_and_reports_all_files(
    spark, tmp_path, monkeypatch, damaged
):
    parse_counts = Counter()
    original_parsed = Release.parsed

    def spy_parsed(release, layout):
        parse_counts[layout] += 1
        return original_parsed(release, layout)

    monkeypatch.setattr(Release, "parsed", spy_parsed)
    report_df = strict_release_check(
        spark, write_release(tmp_path / "in", damaged), tmp_path / "out"
    )
    failed = (4, 2, 4, False)
    passed = (2, 0, None, True)
    assert_same_rows(
        report_df,
        [
            (layout.table, *(failed if layout in damaged else passed))
            for layout in LAYOUTS
        ],
    )
    assert parse_counts == Counter(LAYOUTS)


@pytest.mark.parametrize("damaged", [RATINGS, TITLES])
def test_single_invalid_file_leaves_output_unchanged(spark, tmp_path, damaged):
    output_dir = tmp_path / "out"
    strict_release_check(spark, write_release(tmp_path / "good"), output_dir)
    paths_before = set(output_dir.rglob("*"))
    strict_release_check(spark, write_release(tmp_path / "bad", [damaged]), output_dir)
    assert set(output_dir.rglob("*")) == paths_before
    assert_same_rows(
        read_published(spark, output_dir, CREW.table), [("t1", ["a", "a"], None)] * 2
    )


def test_empty_files_pass_validation(spark, tmp_path):
    for layout in LAYOUTS:
        (tmp_path / layout.file).touch()
    report_df = strict_release_check(spark, tmp_path, tmp_path / "out")
    assert_same_rows(
        report_df, [(layout.table, 0, 0, None, True) for layout in LAYOUTS]
    )
    assert read_published(spark, tmp_path / "out", TITLES.table).isEmpty()


def publish_credits(spark, base_dir, people_lines, more_crew=()):
    """Validate and publish a release in which a, b, c and d each directed ten titles in 1995."""
    director_credits = [
        (f"{nconst}{index}", nconst) for nconst in "abcd" for index in range(10)
    ]
    lines = {
        TITLES: [f"{tconst}||||0|1995|||" for tconst, _ in director_credits],
        RATINGS: [],
        CREW: [
            *(f"{tconst}|{nconst},,|" for tconst, nconst in director_credits),
            *more_crew,
        ],
        PEOPLE: people_lines,
    }
    tables = {
        f"{layout.table}_lines": enumerate(
            line.replace("|", "\t") for line in lines[layout]
        )
        for layout in LAYOUTS
    }
    validate_and_publish_releases(
        {"only": Release(spark, write_tables(base_dir / "in", **tables))},
        base_dir / "out",
    )
    return str(base_dir / "out")


def test_tables_with_unique_ids_are_ranked_without_copying(spark, tmp_path, written):
    published_dir = publish_credits(spark, tmp_path, ["a|Al||||", "b|\\N||||"])
    written.clear()
    ranking_df = rank_published(spark, published_dir, tmp_path / "rankings")
    assert_same_rows(ranking_df, [("only", "prolific_crew", None, 1, "a", "Al", 10.0)])
    assert max(table.num_rows for table in written) == 1


def test_ranking_deduplicates_identical_rows_and_drops_conflicting_ids(
    spark, as_if_large, tmp_path
):
    equivalent_lines = ["a|Al|1950|||t1,t2", "a|Al|+1950|\\N||t1,,t2"]
    null_vs_value = ["b|Bo||||", "b|Bo||||", "b|Bo||2001||"]
    null_vs_empty_array = ["c|Cy||||", "c|Cy||||,"]
    people_lines = [*equivalent_lines, *null_vs_value, *null_vs_empty_array, "d|Di||||"]
    published_dir = publish_credits(
        spark, tmp_path, people_lines, more_crew=["a0|a|", "d0|d|d"]
    )
    ranking_df = rank_published(spark, published_dir, tmp_path / "rankings")
    assert_same_rows(
        ranking_df.select("place", "item", "score"), [(1, "a", 10.0), (2, "d", 9.0)]
    )
