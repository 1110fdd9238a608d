"""Tests that streaming jobs give the same results regardless of batching and survive restarts."""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelbook import Catalogue
from reelbook.history.spells import RatingHistory
from reelbook.registry import all_jobs
from reelbook.sources.layouts import UPDATES_SCHEMA
from reelbook.sources.tables import FILES_PER_BATCH_SETTING, stream_updates
from reelbook.storage import steps
from reelbook.streaming.ratings import BUCKET_ROWS_SETTING, LatestRatings
from tests.support import (
    SCHEMAS,
    to_arrow_table,
    assert_matches_definition,
    frame,
    read_rows,
    settings,
    write_tables,
)

JOBS = all_jobs()
STREAMED_TABLES = {
    **{name: ["rating_updates"] for name in JOBS if name.startswith("stream_")},
    "stream_title_ingest": ["title_basics_lines"],
    "stream_genre_growth": ["title_basics"],
    "stream_crew_contributions": ["title_basics", "title_crew"],
}


class LandingZone:
    """A copy of a data directory where each streamed table is randomly split into five files."""

    def __init__(self, source_dir, target_dir, streamed_tables):
        static_tables = {
            name: read_rows(source_dir, name)
            for name in SCHEMAS
            if name not in streamed_tables
        }
        self.data_dir = write_tables(target_dir, **static_tables)
        self._rows = {}
        for seed, name in enumerate(streamed_tables):
            rows = read_rows(source_dir, name)
            self._rows[target_dir / f"{name}.parquet"] = random.Random(seed).sample(
                rows, len(rows)
            )
            (target_dir / f"{name}.parquet").mkdir()

    def deliver(self, *parts):
        for table_dir, rows in self._rows.items():
            for part in parts:
                table = to_arrow_table(SCHEMAS[table_dir.stem], rows[part::5])
                # Spark skips hidden files, so a running stream never reads a partial write.
                pq.write_table(table, table_dir / ".landing")
                (table_dir / ".landing").rename(table_dir / f"part-{part}.parquet")


@pytest.fixture(autouse=True)
def small_batches(spark, monkeypatch):
    """Configure one file per micro-batch, small buckets and compaction every two steps."""
    monkeypatch.setattr(steps, "MERGED_STEPS", 2)
    with settings(spark, {FILES_PER_BATCH_SETTING: "1", BUCKET_ROWS_SETTING: "100"}):
        yield


def inject_failure_after(patch, target, method_name):
    """Patch a method to raise OSError after it completes, simulating a crash at that point."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args):
        original_method(*args)
        raise OSError("made-up outage")

    patch.setattr(target, method_name, call_then_fail)


def test_ranking_uses_stored_ratings_before_first_update(spark, odd_dir, tmp_path):
    landing_zone = LandingZone(odd_dir, tmp_path, ["rating_updates"])
    ranking_df = JOBS["stream_top_directors"](spark, landing_zone.data_dir)
    assert_matches_definition(ranking_df, "top_directors", odd_dir)


@pytest.mark.parametrize(
    "name", ["stream_top_genres_by_decade", "stream_top_directors"]
)
def test_single_update_reads_only_affected_buckets(spark, tmp_path, monkeypatch, name):
    common_fields = {
        "start_year": 2000,
        "genres": "War",
        "average_rating": Decimal(9),
        "num_votes": 10_000,
    }
    titles = [
        {"tconst": f"tt{n}", "directors": f"nm{n // 3}", **common_fields}
        for n in range(900)
    ]
    tables = dict.fromkeys(["title_basics", "title_ratings", "title_crew"], titles)
    data_dir = write_tables(
        tmp_path, **tables, name_basics=[(f"nm{n}", "Al") for n in range(300)]
    )
    (tmp_path / "rating_updates.parquet").mkdir()
    monkeypatch.setattr(steps, "MERGED_STEPS", 16)
    JOBS[name](spark, data_dir, str(tmp_path / "output"))

    opened_files = set()
    original_open = steps.AppendTable._open

    def spy_open(table, folders):
        opened_files.update(
            file for folder in folders for file in Path(folder).rglob("*.parquet")
        )
        return original_open(table, folders)

    monkeypatch.setattr(steps.AppendTable, "_open", spy_open)
    update = (1, "tt7", Decimal(10), 20_000, datetime(2025, 1, 1), datetime(2025, 1, 1))
    write_tables(tmp_path / "rating_updates.parquet", rating_updates=[update])
    assert_matches_definition(
        JOBS[name](spark, data_dir, str(tmp_path / "output")), name, data_dir
    )
    bucketed_dirs = {
        bucket.parent for bucket in tmp_path.glob("output/*/v000000*/bucket=*")
    }
    assert len(bucketed_dirs) >= 2
    for bucketed_dir in bucketed_dirs:
        assert len(list(bucketed_dir.glob("bucket=*"))) == 9
        assert (
            len({file.parent for file in opened_files if bucketed_dir in file.parents})
            == 1
        )


def test_stream_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, odd_dir, tmp_path
):
    conf_before = spark.conf.getAll
    JOBS["stream_genre_growth"](spark, odd_dir, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert spark.conf.getAll == conf_before


def test_running_stream_processes_new_files(spark, odd_dir, tmp_path):
    landing_zone = LandingZone(odd_dir, tmp_path / "data", ["rating_updates"])
    job = LatestRatings(spark, str(tmp_path / "output"), Catalogue.read(spark, odd_dir))
    query = job.start(
        stream_updates(spark, landing_zone.data_dir), interval="100 milliseconds"
    )
    try:
        for part in (0, 1):
            landing_zone.deliver(part)
            query.processAllAvailable()
            assert_matches_definition(
                job.result(), "stream_latest_ratings", landing_zone.data_dir
            )
    finally:
        query.stop()


@pytest.mark.parametrize("order", ["received_at", "update_id"])
def test_late_arriving_updates_correct_rating_history(
    spark, as_if_large, odd_dir, tmp_path, monkeypatch, order
):
    updates = sorted(
        read_rows(odd_dir, "rating_updates"), key=lambda update: update[order]
    )
    history = RatingHistory(spark, str(tmp_path))
    history.add(frame(spark, UPDATES_SCHEMA, updates[:500]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        inject_failure_after(patch, steps.AppendTable, "_write")
        history.add(frame(spark, UPDATES_SCHEMA, updates[400:900]))
    for batch in (updates[900:1200], [], updates[1100:]):
        history.add(frame(spark, UPDATES_SCHEMA, batch))
    assert_matches_definition(history.read(), "rating_history", odd_dir)
