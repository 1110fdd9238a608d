"""Tests for the CLI, using a release exported from the smallest catalogue."""

import pytest

from reelbook.cli import main
from reelbook.publishing.jobs import export_catalogue_files
from reelbook.registry import all_jobs
from reelbook.storage.snapshots import read_published
from reelbook.timings.jobs import trial_statistics, variant_runtime_comparison
from tests.support import assert_matches_definition, read_rows, collect_tuples


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def release_dir(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("release"))
    export_catalogue_files(spark, small_dir, output_dir)
    return output_dir


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [entry[0] for entry in entries if len(entry) == 2] == list(all_jobs())


def test_readme_lists_every_job(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"| `{name}` |" not in readme] == []


def test_run_prints_and_publishes_result(spark, small_dir, tmp_path, capsys):
    assert main(["run", "genre_growth", small_dir, "--output", str(tmp_path)]) == 0
    assert "growth" in capsys.readouterr().out
    published_df = read_published(spark, tmp_path, "genre_growth")
    assert_matches_definition(published_df, "genre_growth", small_dir)


def test_report_on_exported_files_matches_source_table_rankings(
    spark, small_dir, release_dir, tmp_path
):
    assert (
        main(["run", "catalogue_report", release_dir, "--output", str(tmp_path)]) == 0
    )
    for name in (
        "genre_growth",
        "top_genres_by_decade",
        "top_directors",
        "prolific_crew",
    ):
        ranking_df = read_published(spark, tmp_path, name)
        assert_matches_definition(ranking_df, name, small_dir)
        assert collect_tuples(ranking_df) == sorted(collect_tuples(ranking_df))


def test_run_reports_missing_files(spark, tmp_path, capsys):
    (tmp_path / "title.basics.tsv").touch()
    assert main(["run", "catalogue_report", str(tmp_path)]) == 1
    assert (
        "lacks title.ratings.tsv, title.crew.tsv, name.basics.tsv"
        in capsys.readouterr().err
    )


def test_run_reports_missing_table(spark, tmp_path, capsys):
    assert main(["run", "genre_growth", str(tmp_path)]) == 1
    assert "title_basics.parquet" in capsys.readouterr().err


def test_run_rejects_release_option_when_unsupported(small_dir):
    with pytest.raises(SystemExit):
        main(["run", "genre_growth", small_dir, "--release", small_dir])


def test_gate_accepts_valid_release(spark, small_dir, release_dir, tmp_path):
    assert main(["gate", release_dir, str(tmp_path)]) == 0
    published_df = read_published(spark, tmp_path, "name_basics")
    assert published_df.count() == len(read_rows(small_dir, "name_basics"))


def test_gate_rejects_malformed_release(spark, odd_dir, tmp_path, capsys):
    assert main(["gate", odd_dir, str(tmp_path)]) == 1
    assert "title_crew has" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_benchmark_variants_can_be_compared_from_timing_log(
    spark, release_dir, tmp_path, capsys
):
    command = [
        "time",
        release_dir,
        "--trials",
        "2",
        "--run-id",
        "5",
        "--log-dir",
        str(tmp_path),
    ]
    assert main([*command, "--verbose"]) == 0
    assert "contributions" in capsys.readouterr().out
    assert main([*command, "--variant", "rewrite", "--partitions", "2"]) == 0
    assert [row[3] for row in collect_tuples(trial_statistics(spark, tmp_path))] == [
        2
    ] * 8
    assert [
        row[:2] for row in collect_tuples(variant_runtime_comparison(spark, tmp_path))
    ] == [(5, 4)]
