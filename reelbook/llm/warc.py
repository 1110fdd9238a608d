"""Web archives stored as seekable Zstandard bundles, with random access to individual records.

Records are grouped into independent frames, and each bundle ends in a seek table. A Parquet index
alongside the bundles maps every record id to its bundle, its frame and its offset in that frame.
Bundles and index are published together as one snapshot.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelbook.llm import task_files
from reelbook.llm.arrays import lengths_to_offsets
from reelbook.llm.seekable import SeekableReader, SeekableWriter
from reelbook.llm.warc_records import Capture, format_record, parse_record
from reelbook.llm.workers import Batches, map_batches, slice_batches
from reelbook.operators.skew import HotKeys, get_shuffle_partitions
from reelbook.storage import files
from reelbook.storage.scratch import save
from reelbook.storage.snapshots import publishing, table_path
from reelbook.storage.versions import resolve_current_dir

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

# Reads are partitioned into runs of this many consecutive frames, so many tasks can read a bundle.
_FRAMES_PER_RUN = 16

_Record = tuple[str, int | None, bytes]


class Archive:
    """The bundles and index of a snapshot, by default the latest in ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.folder = files.qualify_path(spark, resolve_current_dir(spark, output_dir))
        reader = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
        self.index = reader.parquet(table_path(self.folder, "index"))

    def records(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Read all records, or only those whose ``record_id`` is in ``record_ids``.

        Only frames that contain a requested record are read. ``payload_bytes`` and
        ``payload_digest`` describe the full payload. A revisit has a null ``payload`` and
        references its response by page id (``refers_to``) and record id (``refers_to_record``).
        Unknown ids are ignored. A corrupt frame fails the job with an error naming the bundle.
        """
        entries = self.index
        if record_ids is not None:
            entries = entries.join(
                record_ids.select("record_id"), "record_id", "left_semi"
            )
        frame_run = floor(col("frame") / _FRAMES_PER_RUN)
        sorted_entries = (
            entries.select("bundle", "frame", "offset", "length")
            .repartition(
                get_shuffle_partitions(entries.sparkSession), "bundle", frame_run
            )
            .sortWithinPartitions("bundle", "frame", "offset")
        )
        read_partition = partial(_read_records, self.folder)
        return map_batches(
            sorted_entries, read_partition, from_arrow_schema(_RECORD_SCHEMA)
        )


def write_archive(
    pages: DataFrame,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 1 << 19,
    bundle_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> Archive:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id``
    becomes the response and the others become revisits. Rows tied on that id, including duplicate
    rows, are all responses. Null ids sort last. Null html becomes an empty payload, a null or empty
    URL becomes ``about:blank``, and spaces and control characters in a URL are percent-encoded.
    Records are never split: a frame is closed once it reaches ``frame_bytes``, and a bundle at
    ``bundle_bytes``. Empty input produces an empty archive. Other columns are ignored.

    Payloads are shuffled only if the table of duplicate hashes is too large to broadcast.
    """
    spark = pages.sparkSession
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    with publishing(spark, output_dir) as snapshot:
        folder = files.qualify_path(spark, snapshot.folder)

        def write_bundles(batches: Batches) -> Batches:
            frames = _group_into_frames(_format_records(batches, date), frame_bytes)
            for bundle_index, first_frame in enumerate(frames):
                name = task_files.part_file_name(bundle_index, ".warc.zst")
                yield from _write_bundle(
                    folder,
                    name,
                    chain([first_frame], frames),
                    bundle_bytes,
                    compression_level,
                )

        marked_pages = _mark_revisits(pages, min_revisit_bytes)
        snapshot.write(
            "index",
            map_batches(marked_pages, write_bundles, from_arrow_schema(_INDEX_SCHEMA)),
        )
    return Archive(spark, snapshot.folder)


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload and, for duplicates, the original page in ``revisits``."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicates = save(
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            count("*").alias("copies"),
            F.min(when(col("page_id").isNotNull(), struct("page_id", "url"))).alias(
                "first"
            ),
        )
        .where("copies > 1"),
        largest=F.max("copies"),
    )
    hot_keys = HotKeys(
        duplicates.rows, ["content"], "copies", duplicates.measures["largest"] or 0
    )
    is_not_first = ~col("page_id").eqNullSafe(col("first.page_id"))
    return hot_keys.join(hashed_pages, duplicates.rows.drop("copies"), "left").select(
        "page_id", "url", "payload", when(is_not_first, col("first")).alias("revisits")
    )


def _format_records(batches: Batches, date: str) -> Iterator[_Record]:
    for batch in slice_batches(batches, "payload"):
        for row in batch.to_pylist():
            page = Capture(row["page_id"], row["url"])
            refers_to = row["revisits"] and Capture(**row["revisits"])
            record_id, record = format_record(page, row["payload"], date, refers_to)
            yield record_id, page.page_id, record


def _group_into_frames(
    records: Iterable[_Record], frame_bytes: int
) -> Iterator[list[_Record]]:
    frame, size = [], 0
    for record in records:
        frame.append(record)
        size += len(record[-1])
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundle(
    folder: str,
    name: str,
    frames: Iterator[list[_Record]],
    bundle_bytes: int,
    compression_level: int,
) -> Batches:
    """Write frames until the bundle reaches ``bundle_bytes``, yielding each frame's index rows."""
    with task_files.creating(files.child(folder, "bundles", name)) as stream:
        writer = SeekableWriter(stream, compression_level)
        for frame in frames:
            record_ids, page_ids, records = zip(*frame)
            frame_index = writer.add_frame(b"".join(records))
            lengths = [len(record) for record in records]
            location_columns = [
                [name] * len(frame),
                [frame_index] * len(frame),
                lengths_to_offsets(lengths)[:-1],
                lengths,
            ]
            yield pa.record_batch(
                [record_ids, page_ids, *location_columns], schema=_INDEX_SCHEMA
            )
            if writer.size >= bundle_bytes:
                break
        writer.finish()


def _read_records(folder: str, batches: Batches) -> Batches:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with task_files.reading(files.child(folder, "bundles", bundle)) as file:
            reader = SeekableReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                records = [
                    frame[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in frame_entries
                ]
                yield pa.RecordBatch.from_pylist(
                    list(map(parse_record, records)), _RECORD_SCHEMA
                )
