"""Tests for intermediate tables, versioning and incremental tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelbook.concurrency import map_concurrently
from reelbook.registry import all_jobs
from reelbook.storage import steps
from reelbook.storage.scratch import save, scratch_scope, get_checkpoint_dir
from reelbook.storage.snapshots import publish, read_published
from reelbook.storage.versions import VersionStore
from tests.support import assert_same_rows, frame


def make_stub_session_without_checkpoints(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_save_writes_to_checkpoint_dir_and_collects_metrics(spark):
    saved = save(spark.range(5), total=F.sum("id"))
    assert saved.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert (saved.count, saved.measures) == (5, {"total": 10})


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session_without_checkpoints("yarn"))


def test_local_session_reuses_temporary_checkpoint_dir():
    session = make_stub_session_without_checkpoints("local[2]")
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_table = save(spark.range(1))
    with scratch_scope(spark):
        scoped_tables = map_concurrently(
            spark, lambda size: save(spark.range(size)), [1, 2]
        )
        published_df = publish("kept", scoped_tables[2].rows, output_dir=None)
    assert not any(Path(saved.path).exists() for saved in scoped_tables.values())
    assert (unscoped_table.rows.count(), published_df.count()) == (1, 2)


def test_republishing_does_not_affect_existing_readers_or_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    first_df = publish("numbers", spark.range(1), tmp_path)
    publish("numbers", spark.range(2), tmp_path)
    assert (first_df.count(), read_published(spark, tmp_path, "numbers").count()) == (
        1,
        2,
    )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_live_versions_cover_each_committed_step_once(spark, tmp_path):
    versions = VersionStore(spark, tmp_path)
    for first, last in [(0, 0), (1, 1), (0, 1), (2, 2), (2, 2), (4, 4)]:
        with versions.writing(first, last):
            pass
    with pytest.raises(OSError, match="outage"), versions.writing(5, 5):
        raise OSError("made-up outage")
    assert [(v.first, v.last) for v in versions.live()] == [(0, 1), (2, 2), (4, 4)]
    assert [(v.first, v.last) for v in versions.live(before=1)] == [(0, 0)]
    assert versions.next_step() == 5


def test_compaction_merges_versions_and_preserves_previous_run_dirs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(steps, "MERGED_STEPS", 3)
    schema = "key int, amount bigint"
    steps.SumTable(spark, tmp_path, schema, ["key"]).apply(
        0, frame(spark, schema, [(0, 0)])
    )
    previous_run_paths = set(tmp_path.iterdir())

    table = steps.SumTable(spark, tmp_path, schema, ["key"])
    for step in range(1, 18):
        table.apply(step, frame(spark, schema, [(step % 2, step)]))
    assert_same_rows(table.read(), [(0, 72), (1, 81)])
    assert_same_rows(table.read(before=17), [(0, 72), (1, 64)])
    assert len(VersionStore(spark, tmp_path).live()) == 2
    assert previous_run_paths < set(tmp_path.iterdir())
    assert len(list(tmp_path.iterdir())) < 12


def test_retained_table_exists_until_outer_scope_exits(spark):
    with scratch_scope(spark):
        with scratch_scope(spark) as retain:
            retained = retain(save(spark.range(1)))
            discarded = save(spark.range(1))
        assert Path(retained.path).exists() and not Path(discarded.path).exists()
    assert not Path(retained.path).exists()


@pytest.mark.parametrize("name", ["resolve_duplicate_people"])
def test_multi_step_jobs_clean_up_intermediate_tables(spark, odd_dir, name):
    def list_scratch_dirs():
        return set(Path(get_checkpoint_dir(spark)).glob("reelbook-scratch-*"))

    dirs_before = list_scratch_dirs()
    result_df = all_jobs()[name](spark, odd_dir)
    assert len(list_scratch_dirs() - dirs_before) == 1
    assert result_df.collect()
