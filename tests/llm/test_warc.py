"""Tests for WARC archive completeness, format compliance and random access to records."""

import base64
import hashlib
import io
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from reelbook.llm import queries, task_files
from reelbook.llm.seekable import SeekableReader, SeekableWriter
from reelbook.llm.warc import Archive, write_archive
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, read_rows, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]

# Synthetic pages, including a URL and a payload that imitate WARC headers.
EDGE_CASE_PAGES = [
    *(
        (n, f"https://example.org/{n}", f"<p>{generate_text(n, 80)}</p>")
        for n in range(100, 160)
    ),
    *(
        (n, f"https://example.org/copy/{n}", "<p>the same é</p>")
        for n in range(50, 10, -1)
    ),
    (None, "https://example.org/no-id", "<p>the same é</p>"),
    (None, None, "<p>only without id</p>"),
    (1, None, None),
    (2, "", ""),
    (3, "https://example.org/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (4, "https://example.org/long", generate_text(4, 100_000)),
    (5, "https://example.org/twice", "twice"),
    (5, "https://example.org/twice", "twice"),
]


def expected_summary(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        same_payload_ids = [
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        ]
        canonical_id = min(
            (other_id for other_id in same_payload_ids if other_id is not None),
            default=None,
        )
        type_and_reference = ("response", None)
        if page_id != canonical_id and len(payload) >= min_revisit_bytes:
            type_and_reference = ("revisit", canonical_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_reference


@pytest.fixture(scope="module")
def output_dir(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("web archive"))
    write_archive(
        documents(spark, EDGE_CASE_PAGES, PAGES_SCHEMA),
        archive_dir,
        frame_bytes=3000,
        bundle_bytes=4000,
    )
    return archive_dir


def test_all_pages_round_trip(spark, output_dir):
    records_df = Archive(spark, output_dir).records()
    assert_same_rows(
        records_df.select(SUMMARY_COLUMNS), expected_summary(EDGE_CASE_PAGES)
    )
    rows = records_df.collect()
    payloads = {row.record_id: row.payload for row in rows}
    restored_pages = [
        (row.page_id, payloads[row.refers_to_record or row.record_id]) for row in rows
    ]
    assert set(restored_pages) == {
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    }
    urls = {row.page_id: row.url for row in rows}
    assert urls[1] == urls[2] == "about:blank"
    assert urls[3] == "https://example.org/a%20b%0D%0AWARC-Type:%20revisit"


def test_bundles_are_valid_zstandard_with_seek_table(spark, output_dir):
    bundles = sorted(Path(output_dir).rglob("*.warc.zst"))
    assert len(bundles) > 3
    index_rows = Archive(spark, output_dir).index.collect()
    for bundle in bundles:
        content = bundle.read_bytes()
        n_frames, flags, magic = struct.unpack("<IBI", content[-9:])
        assert (flags, magic) == (0x80, 0x8F92EAB1)
        seek_entries = struct.iter_unpack("<III", content[-9 - 12 * n_frames : -9])
        frame_sizes = [size for _, size, _ in seek_entries]
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .read()
        )
        bundle_rows = [row for row in index_rows if row.bundle == bundle.name]
        assert (
            len(decompressed)
            == sum(frame_sizes)
            == sum(row.length for row in bundle_rows)
        )
        for row in bundle_rows:
            record = decompressed[sum(frame_sizes[: row.frame]) + row.offset :][
                : row.length
            ]
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert f"WARC-Record-ID: <{row.record_id}>".encode() in record


def test_record_lookup_reads_only_the_containing_frame(spark, tmp_path):
    pages_df = documents(spark, EDGE_CASE_PAGES[:60], PAGES_SCHEMA).coalesce(1)
    archive = write_archive(pages_df, str(tmp_path), frame_bytes=3000)
    [bundle] = tmp_path.rglob("*.warc.zst")
    # Deliberately corrupt the first frame.
    content = bytearray(bundle.read_bytes())
    content[100] ^= 0xFF
    bundle.write_bytes(content)
    lookup_df = archive.index.filter("frame = 3 AND offset > 0")
    assert_same_rows(
        archive.records(lookup_df).select("page_id"),
        collect_tuples(lookup_df.select("page_id")),
    )
    with pytest.raises(Exception, match=f"{bundle.name}: frame 0 is damaged"):
        archive.records().collect()


def test_small_payloads_are_never_revisits(spark, as_if_large):
    archive = write_archive(
        documents(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), min_revisit_bytes=6
    )
    assert_same_rows(
        archive.records().select(SUMMARY_COLUMNS), expected_summary(EDGE_CASE_PAGES, 6)
    )


def test_no_pages(spark):
    assert write_archive(documents(spark, [], PAGES_SCHEMA)).records().collect() == []


def test_rejects_file_without_seek_table():
    stream = io.BytesIO()
    SeekableWriter(stream, level=1).add_frame(b"content")
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(stream.getvalue()))


def test_failed_task_attempt_leaves_no_visible_file(tmp_path):
    uri = f"file:{tmp_path}/part"
    with pytest.raises(TimeoutError), task_files.creating(uri) as stream:
        stream.write(b"half")
        raise TimeoutError
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with task_files.creating(uri) as stream:
            stream.write(b"whole")
    assert (tmp_path / "part").read_bytes() == b"whole"


def test_query_lists_every_page(spark, typical_dir):
    pages = [tuple(row.values()) for row in read_rows(typical_dir, "pages")]
    assert_same_rows(queries.warc_bundles(spark, typical_dir), expected_summary(pages))
