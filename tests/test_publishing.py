"""Tests for the files and tables written by the publishing jobs."""

import math
from collections import Counter
from pathlib import Path

from reelbook import Catalogue, Release
from reelbook.publishing import buckets, jobs, profiles
from reelbook.releases.loading import validate_files
from reelbook.sources.layouts import CREW, LAYOUTS, RATINGS, TITLES
from reelbook.storage.versions import resolve_current_dir
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    items,
    physical_plan,
    read_rows,
    settings,
    collect_tuples,
    write_tables,
)


def read_stored_tables(data_dir):
    return {layout.table: read_rows(data_dir, layout.table) for layout in LAYOUTS}


def test_exported_part_files_have_headers_and_pass_validation(
    spark, data_dir, tmp_path
):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        jobs.export_catalogue_files(spark, data_dir, tmp_path)
    for layout in LAYOUTS:
        parts = list(
            Path(resolve_current_dir(spark, tmp_path), layout.file).glob("part-*")
        )
        assert {part.read_text("utf-8").split("\n")[0] for part in parts} == {
            layout.header
        }
    assert_same_rows(
        validate_files(Release(spark, tmp_path)),
        [
            (name, len(rows), 0, None, True)
            for name, rows in read_stored_tables(data_dir).items()
        ],
    )


def test_export_replaces_previous_export(spark, odd_dir, empty_dir, tmp_path):
    for data_dir in (odd_dir, empty_dir):
        jobs.export_catalogue_files(spark, data_dir, tmp_path)
    assert Release(spark, tmp_path).parsed(TITLES).isEmpty()


def test_bucketed_tables_preserve_rows_and_join_without_shuffle(
    spark, data_dir, tmp_path
):
    locations = collect_tuples(jobs.store_by_title_key(spark, data_dir, tmp_path))
    source = read_stored_tables(data_dir)
    id_sets = [
        {row["tconst"] for row in source[layout.table]}
        for layout in (TITLES, RATINGS, CREW)
    ]
    expected = [
        (tconst, *(tconst in ids for ids in id_sets))
        for tconst in set().union(*id_sets)
    ]
    assert sorted((row[0], *row[2:]) for row in locations) == sorted(expected)
    assert all(0 <= row[1] < 100 for row in locations)

    # Drop the external tables from the Spark catalog to simulate a new session.
    for table in spark.catalog.listTables():
        if table.tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {table.name}")
    tables = buckets.read_bucketed(spark, tmp_path)
    for layout, table in tables.items():
        assert_same_rows(table, [tuple(row.values()) for row in source[layout.table]])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = (
            tables[TITLES].join(tables[RATINGS], "tconst").join(tables[CREW], "tconst")
        )
        assert "Exchange" not in physical_plan(joined_df)
        assert joined_df.count() == len(set.intersection(*id_sets))


def test_buckets_are_written_by_multiple_tasks_and_rerun_adds_no_tables(
    spark, as_if_large, odd_dir, tmp_path
):
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        buckets.write_bucketed(
            spark, Catalogue.read(spark, odd_dir), tmp_path / "store", buckets=4
        )
    assert len(list(tmp_path.glob("store/*/title_basics.parquet/*.parquet"))) == 12
    locations_df = buckets.locate_titles(
        buckets.read_bucketed(spark, tmp_path / "store")
    )
    assert "Exchange" not in physical_plan(locations_df)

    table_names = {table.name for table in spark.catalog.listTables()}
    single_title_tables = dict.fromkeys(
        ["title_basics", "title_ratings", "title_crew"], [("tt1",)]
    )
    rerun_df = jobs.store_by_title_key(
        spark, write_tables(tmp_path, **single_title_tables), tmp_path / "store"
    )
    assert [row[0] for row in collect_tuples(rerun_df)] == ["tt1"]
    assert {table.name for table in spark.catalog.listTables()} == table_names


def test_bucket_sizes_are_not_skewed(spark, large_dir):
    sizes = Counter(
        row[1] for row in collect_tuples(jobs.store_by_title_key(spark, large_dir))
    )
    assert len(sizes) == 100
    assert max(sizes.values()) < 1.25 * sizes.total() / 100


def test_partition_overwrite_only_affects_selected_decades(spark, odd_dir, tmp_path):
    profiles_dir = tmp_path / "profiles"
    original_rows = collect_tuples(
        jobs.publish_title_profiles(spark, odd_dir, profiles_dir)
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in profiles_dir.rglob("*.parquet")
    }

    tables = read_stored_tables(odd_dir)
    tables["title_basics"] = [
        {**row, "primary_title": "Renamed"}
        for row in tables["title_basics"]
        if row["start_year"] not in range(2000, 2010)
    ]
    edited_dir = write_tables(tmp_path / "edited", **tables)
    updated_df = jobs.publish_title_profiles(
        spark, edited_dir, profiles_dir, decades=[1990, 2000, None]
    )
    assert_same_rows(
        updated_df,
        [
            (*row[:2], "Renamed", *row[3:]) if row[4] in (1990, None) else row
            for row in original_rows
            if row[4] != 2000
        ],
    )
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }

    jobs.publish_title_profiles(spark, edited_dir, profiles_dir)
    overwritten_df = profiles.read_profiles(spark, profiles_dir)
    assert_matches_definition(overwritten_df, "publish_title_profiles", edited_dir)


def test_sample_has_ten_percent_of_titles_and_exactly_their_related_rows(
    spark, data_dir, tmp_path
):
    manifest_df = jobs.catalogue_sample(spark, data_dir, tmp_path)
    sampled_ids = {
        row_id
        for table, row_id in collect_tuples(manifest_df)
        if table == "title_basics"
    }
    source = read_stored_tables(data_dir)
    type_by_id = {row["tconst"]: row["title_type"] for row in source["title_basics"]}
    sample_counts = Counter(type_by_id[tconst] for tconst in sampled_ids)
    for title_type, title_count in Counter(type_by_id.values()).items():
        assert abs(sample_counts[title_type] - title_count / 10) <= 2 + 1.5 * math.sqrt(
            title_count
        )

    crew_rows = [row for row in source["title_crew"] if row["tconst"] in sampled_ids]
    included_keys = sampled_ids | {
        nconst
        for row in crew_rows
        for nconst in items(row["directors"], row["writers"])
    }
    sample = Catalogue.read(spark, tmp_path)
    expected_ids = []
    for layout in LAYOUTS:
        rows = source[layout.table]
        expected = [
            tuple(row.values()) for row in rows if row[layout.key] in included_keys
        ]
        assert_same_rows(sample.table(layout), expected)
        expected_ids += [(layout.table, row[0]) for row in expected]
    assert_same_rows(manifest_df, expected_ids)
    assert_same_rows(jobs.catalogue_sample(spark, tmp_path), expected_ids)
