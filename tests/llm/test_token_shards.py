"""Tests that token IDs round-trip losslessly through the rANS coder and token shards."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelbook.llm import queries, rans
from reelbook.llm.shard_format import ShardReader
from reelbook.llm.token_shards import TokenShards, write_token_shards
from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_documents,
    pack_token_ids,
    generate_text,
    tokenizer_file,
)
from tests.support import assert_same_rows, read_rows, collect_tuples


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 70_000) | st.just(7), max_size=60), max_size=8))
def test_arbitrary_blocks_round_trip(blocks):
    symbols = np.array(sum(blocks, []), np.uint32)
    table = rans.FrequencyTable.from_counts(np.bincount(np.append(symbols, 7)))
    checkpoints, words = rans.encode(
        table, symbols, np.array(list(map(len, blocks)), np.int64)
    )
    assert rans.decode(table, checkpoints, words).tolist() == symbols.tolist()


def test_blocks_decode_independently_and_compress_near_entropy():
    symbols = (np.random.default_rng(0).zipf(1.3, 200_000) % 5000).astype(np.uint32)
    counts = np.bincount(symbols)
    table = rans.FrequencyTable.from_counts(counts)
    checkpoints, words = rans.encode(table, symbols, np.full(100, 2000))
    entropy_bits = -np.log2(counts[symbols] / len(symbols)).sum()
    assert 8 * (words.nbytes + checkpoints.nbytes) < 1.04 * entropy_bits
    start = checkpoints["n_words"][:40].sum()
    block_words = words[start : start + checkpoints["n_words"][40]]
    assert (
        rans.decode(table, checkpoints[40:41], block_words) == symbols[80_000:82_000]
    ).all()


def test_rejects_symbol_missing_from_frequency_table():
    table = rans.FrequencyTable.from_counts(np.array([5, 0, 5]))
    with pytest.raises(ValueError, match="missing"):
        rans.encode(table, np.array([0, 1], np.uint32), np.array([2]))


def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, as_if_large, tmp_path
):
    rows = make_edge_case_documents() + [
        (n, generate_text(n, 200)) for n in range(90, 0, -1)
    ]
    write_token_shards(
        documents(spark, rows), 2, str(tmp_path), block_tokens=64, shard_tokens=2000
    )
    shards = TokenShards(spark, str(tmp_path))
    assert shards.manifest.count() > 8
    stored_rows = collect_tuples(shards.documents(section_tokens=700).orderBy("start"))
    doc_ids, starts, lengths, packed_ids = map(list, zip(*stored_rows))
    assert doc_ids == [None, None, *sorted(n for n, _ in rows if n is not None)]
    assert starts == [0, *accumulate(lengths[:-1])]
    assert lengths == [len(packed) // 4 for packed in packed_ids]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = [
        (doc_id, pack_token_ids([*reference_token_ids(tokenizer, text), 2]))
        for doc_id, text in rows
    ]
    assert sorted(zip(doc_ids, packed_ids), key=repr) == sorted(expected, key=repr)


def test_corruption_is_detected_and_does_not_affect_other_documents(spark, tmp_path):
    write_token_shards(
        documents(spark, [(n, generate_text(n, 200)) for n in range(3)]),
        2,
        str(tmp_path),
    )
    [content] = [shard.read_bytes() for shard in tmp_path.rglob("*.rans")]

    def open_corrupted_shard(offset):
        # Deliberately corrupt one byte.
        corrupted = bytearray(content)
        corrupted[offset] ^= 0x10
        return ShardReader(pa.BufferReader(bytes(corrupted)))

    assert open_corrupted_shard(9).packed_ids(1, 3) == ShardReader(
        pa.BufferReader(content)
    ).packed_ids(1, 3)
    with pytest.raises(ValueError, match="block of tokens"):
        open_corrupted_shard(9).packed_ids(0, 1)
    with pytest.raises(ValueError, match="footer"):
        open_corrupted_shard(-60)
    with pytest.raises(ValueError, match="not a whole"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_no_documents(spark):
    assert write_token_shards(documents(spark, []), 2).documents().collect() == []


def test_query_matches_reference_tokenizer(spark, typical_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    start = 0
    for row in sorted(
        read_rows(typical_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = [*reference_token_ids(tokenizer, row["text"]), 2]
        expected.append(
            (
                row["doc_id"],
                start,
                len(token_ids),
                zlib.crc32(pack_token_ids(token_ids)),
            )
        )
        start += len(token_ids)
    assert_same_rows(queries.token_shards(spark, typical_dir), expected)
