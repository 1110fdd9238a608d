"""Tests for release file parsing and merge job output. Malformed lines are synthetic."""

import gzip
from collections import defaultdict
from decimal import Decimal

import pytest

from reelbook import Catalogue, Release
from reelbook.definitions import load_sql_definition
from reelbook.rankings.genres import genre_growth
from reelbook.rankings.jobs import catalogue_report
from reelbook.releases import jobs
from reelbook.sources.layouts import LAYOUTS, RATINGS, TITLES
from reelbook.sources.parsing import parse_lines
from reelbook.storage.snapshots import Snapshot, read_published
from reelbook.storage.versions import resolve_current_dir
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    frame,
    run_sql,
    settings,
    collect_tuples,
    write_tables,
)

RATING_PARSE_CASES = {
    "tt1\t7\t+012": (Decimal("7.0"), 12, None),
    "tt1\t99.9\t-2147483648": (Decimal("99.9"), -(2**31), None),
    "tt1\t7.0\t2147483648": (Decimal("7.0"), None, "bad_number"),
    "tt1\t7.25\t1": (None, 1, "bad_number"),
    "tt1\t 7.0\t1\n": (None, None, "bad_number"),
    "tt1\t\\N\txx": (None, None, "missing_value"),
    "\t7.0\t1": (Decimal("7.0"), 1, "missing_value"),
    "tt1\t7.0": (Decimal("7.0"), None, "field_count"),
    "tt1\t7.0\t1\t": (Decimal("7.0"), 1, "field_count"),
    "": (None, None, "field_count"),
}


def get_expected_quarantine_rows(data_dir, *tables):
    lines = run_sql(data_dir, load_sql_definition("checked_lines")).to_pylist()
    distinct_lines_by_key = defaultdict(set)
    for line in lines:
        if line["reason"] is None:
            distinct_lines_by_key[line["file_name"], line["f"][0]].add(line["raw_line"])
    return [
        (
            line["file_name"],
            line["line_no"],
            line["reason"] or "conflict",
            line["raw_line"],
        )
        for line in lines
        if line["file_name"] in tables
        and (
            line["reason"]
            or len(distinct_lines_by_key[line["file_name"], line["f"][0]]) > 1
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_lines_returns_values_and_first_rejection_reason(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        lines_df = frame(
            spark, "raw_line string", zip([RATINGS.header, *RATING_PARSE_CASES])
        )
        parsed_df = parse_lines(lines_df, RATINGS).drop("tconst")
        assert_same_rows(
            parsed_df, [(line, *values) for line, values in RATING_PARSE_CASES.items()]
        )


@pytest.mark.parametrize("compressed", [False, True])
def test_text_file_load_treats_quotes_as_literals(spark, tmp_path, compressed):
    lines = [
        TITLES.header,
        'tt1\tmovie\t"Open\t\t0\t1999\t\\N\t90\tWar,,War,',
        "cut\tshort",
    ]
    content = "\r\n".join(lines).encode()
    if compressed:
        (tmp_path / f"{TITLES.file}.gz").write_bytes(gzip.compress(content))
    else:
        (tmp_path / TITLES.file).write_bytes(content)

    loaded_df = jobs.load_title_basics(spark, tmp_path, tmp_path / "out")
    assert collect_tuples(loaded_df) == [
        ("tt1", "movie", '"Open', None, 0, 1999, None, 90, ["War", "War"])
    ]
    quarantine_df = read_published(spark, tmp_path / "out", "quarantine")
    assert collect_tuples(quarantine_df) == [
        ("title_basics", 3, "field_count", "cut\tshort")
    ]


def test_line_numbers_are_consecutive_across_splits_and_part_files(spark, tmp_path):
    lines = [
        f"tt{number}\t5.0\t{number**2}" if number % 50 else "" for number in range(3000)
    ]
    (tmp_path / RATINGS.file).mkdir()
    for name, part_lines in (("part-0", lines[:100]), ("part-1", lines[100:])):
        (tmp_path / RATINGS.file / name).write_text("\n".join(part_lines) + "\n")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        assert_same_rows(
            Release(spark, tmp_path, [RATINGS]).lines(RATINGS), enumerate(lines, 1)
        )


def test_lenient_load_registers_views_backed_by_output_files(spark, odd_dir, tmp_path):
    jobs.load_catalogue_lenient(spark, odd_dir, tmp_path)
    views = {layout: spark.table(f"loaded_{layout.table}") for layout in LAYOUTS}
    assert all(
        str(tmp_path) in path for view in views.values() for path in view.inputFiles()
    )
    assert genre_growth(Catalogue.of(views)).count() == 5


def test_rejected_release_is_reported_and_not_published(
    spark, odd_dir, tmp_path, caplog
):
    assert jobs.strict_release_check(spark, odd_dir, tmp_path).count() == 4
    assert all(layout.table in caplog.text for layout in LAYOUTS)
    assert not list(tmp_path.iterdir())


def test_quarantine_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        jobs.quarantine_bad_lines(spark, odd_dir, tmp_path)
    quarantine_df = read_published(spark, tmp_path, "quarantine")
    assert_matches_definition(quarantine_df, "quarantine_bad_lines", odd_dir)


@pytest.mark.parametrize(
    ("job", "layouts"),
    [
        (catalogue_report, LAYOUTS),
        (jobs.refresh_catalogue, LAYOUTS),
        (jobs.upsert_title_ratings, [RATINGS]),
    ],
)
def test_malformed_and_conflicting_lines_are_quarantined(
    spark, as_if_large, odd_dir, tmp_path, job, layouts
):
    job(spark, odd_dir, tmp_path)
    expected = get_expected_quarantine_rows(
        odd_dir, *(layout.table for layout in layouts)
    )
    assert_same_rows(read_published(spark, tmp_path, "quarantine"), expected)


def test_refresh_inserts_updates_retains_and_deletes_rows(spark, tmp_path):
    old_rating = Decimal("5.0")
    new_rating = Decimal("6.0")
    lines = [
        "same\t5\t1",
        "edited\t6.0\t1",
        "new\t6.0\t2",
        "new\t6.0\t2",
        "damaged\t6.0",
    ]
    lines += ["disputed\t6.0\t1", "disputed\t7.0\t1"]
    tables = {
        name: []
        for layout in LAYOUTS
        for name in (layout.table, f"{layout.table}_lines")
    }
    retained_rows = [(key, old_rating, 1) for key in ("same", "damaged", "disputed")]
    tables["title_ratings"] = [
        *retained_rows,
        ("edited", old_rating, 1),
        ("gone", old_rating, 1),
    ]
    tables["title_ratings_lines"] = list(enumerate(lines))
    jobs.refresh_catalogue(
        spark, write_tables(tmp_path / "in", **tables), tmp_path / "out"
    )
    assert_same_rows(
        Catalogue.read(spark, tmp_path / "out").ratings,
        [*retained_rows, ("edited", new_rating, 1), ("new", new_rating, 2)],
    )


def test_refresh_is_atomic_and_can_be_retried_after_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    initial_summary = collect_tuples(jobs.refresh_catalogue(spark, odd_dir, tmp_path))
    published_dir = resolve_current_dir(spark, tmp_path)
    original_write = Snapshot.write

    def fail_on_crew(snapshot, name, rows):
        if name == "title_crew":
            raise OSError("made-up outage")
        return original_write(snapshot, name, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Snapshot, "write", fail_on_crew)
        jobs.refresh_catalogue(spark, tmp_path, tmp_path, release_dir=odd_dir)
    assert resolve_current_dir(spark, tmp_path) == published_dir

    retry_summary_df = jobs.refresh_catalogue(
        spark, tmp_path, tmp_path, release_dir=odd_dir
    )
    expected = [
        (name, 0, 0, total - held, held, 0, total)
        for name, *_, held, _, total in initial_summary
    ]
    assert_same_rows(retry_summary_df, expected)
    for layout in LAYOUTS:
        original_df = read_published(spark, published_dir, layout.table)
        assert_same_rows(
            read_published(spark, tmp_path, layout.table), collect_tuples(original_df)
        )


def test_ratings_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_df = jobs.upsert_title_ratings(spark, odd_dir, tmp_path)
    second_df = jobs.upsert_title_ratings(
        spark, tmp_path, tmp_path, release_dir=odd_dir
    )
    assert_same_rows(
        second_df.drop("outcome"), collect_tuples(first_df.drop("outcome"))
    )
    assert {row[3] for row in collect_tuples(second_df)} == {"unchanged", "kept"}


def test_totals_refresh_is_idempotent_and_applies_new_releases(
    spark, odd_dir, tmp_path
):
    totals_dir = tmp_path / "totals"
    for _ in range(2):
        totals = jobs.refresh_genre_decade_totals(spark, odd_dir, totals_dir)
        assert_matches_definition(totals, "refresh_genre_decade_totals", odd_dir)

    lines = [(number, f"tt{number}\t4.5\t10") for number in range(1, 701)]
    next_release_dir = write_tables(tmp_path / "next", title_ratings_lines=lines)
    totals = collect_tuples(
        jobs.refresh_genre_decade_totals(spark, odd_dir, totals_dir, next_release_dir)
    )
    assert all(
        (votes, average) == (10 * titles, 4.5)
        for _, _, titles, votes, average, _ in totals
    )
