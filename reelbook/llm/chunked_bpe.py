"""BPE encoding with chunk-level deduplication, so shared passages are encoded only once.

Texts are split into content-defined chunks. Each chunk that occurs more than once in the corpus is
encoded from one owner document, and its token ids are joined to every document that contains it.
Each document then encodes only its remaining chunks and repairs the chunk boundaries. The texts are
shuffled once, in compressed form.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    struct,
    xxhash64,
)

from reelbook.llm.chunking import Chunker, merge_chunk_encodings
from reelbook.llm.rows import select_id_and_text
from reelbook.llm.tokenizer import ColumnTokenizer
from reelbook.llm.workers import Batches, map_batches, slice_batches, spans_by_size
from reelbook.operators.skew import HotKeys, get_shuffle_partitions
from reelbook.storage.scratch import materialize, save

_COMPRESSED_SLICE_BYTES = 1 << 20
_TEXT_SLICE_BYTES = 2 << 20


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunker: Chunker = Chunker(),
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each row of ``docs`` (``doc_id``, ``text``), matching the tokenizer library's output.

    The result has ``doc_id``, ``token_ids`` (little-endian unsigned 32-bit integers), ``n_tokens``,
    ``n_chunks`` and ``n_reused`` (the number of chunks that reused a shared encoding).
    ``with_decoded`` adds the ``decoded`` column of ``decode_documents`` without a second pass.

    Null and empty texts produce no tokens, and long texts are never truncated. Rows with a null or
    duplicate ``doc_id`` are encoded normally, each from its own text. Empty input produces empty
    output. Other columns are ignored. The tokenizer's added tokens must not contain whitespace.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(ColumnTokenizer(tokenizer_path))
    # The 64-bit `document` and `chunk` hashes only route rows. Ids are looked up by 128-bit digest.
    doc_key = xxhash64("doc_id", "text").alias("document")
    texts = select_id_and_text(docs).select(
        doc_key, "doc_id", col("text").cast("binary")
    )

    list_chunks = partial(_list_chunks, chunker)
    chunk_refs = materialize(
        map_batches(texts, list_chunks, "document long, chunk long")
    )
    shared = save(
        chunk_refs.groupBy("chunk")
        .agg(count("*").alias("uses"), F.min("document").alias("document"))
        .filter("uses > 1"),
        largest=F.max("uses"),
    )

    # Both joins with `compressed` reuse the same shuffle, as long as they stay in one query plan.
    compressed = map_batches(
        texts, _compress, "document long not null, doc_id long, text binary"
    )
    compressed = compressed.repartition(get_shuffle_partitions(spark), "document")
    owned_chunks = shared.rows.groupBy("document").agg(
        collect_list("chunk").alias("owned")
    )
    encoded = map_batches(
        compressed.join(owned_chunks.hint("shuffle_hash"), "document"),
        partial(_encode_owned_chunks, tokenizer, chunker),
        "chunk long, digest binary, ids binary",
    )
    hot_keys = HotKeys(shared.rows, ["chunk"], "uses", shared.measures["largest"] or 0)
    salted_refs, replicated, join_keys = hot_keys.split(
        chunk_refs, encoded.distinct(), ["chunk"]
    )
    shared_encodings = (
        salted_refs.join(replicated.hint("merge"), join_keys)
        .groupBy("document")
        .agg(collect_set(struct("digest", "ids")).alias("borrowed"))
    )
    return map_batches(
        compressed.join(shared_encodings.hint("merge"), "document", "left"),
        partial(_assemble_documents, tokenizer, chunker, with_decoded),
        "doc_id long, token_ids binary, n_tokens long, n_chunks long, n_reused long"
        + (", decoded string" if with_decoded else ""),
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``decoded``.

    Special tokens are preserved. Null or empty ``token_ids`` decode to an empty string, and
    out-of-vocabulary ids are skipped.
    """
    tokenizer = encoded.sparkSession.sparkContext.broadcast(
        ColumnTokenizer(tokenizer_path)
    )

    def decode(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "token_ids"):
            texts = tokenizer.value.decode(batch["token_ids"].fill_null(b""))
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": texts})

    df = encoded.select(col("doc_id").cast("long"), "token_ids")
    return map_batches(df, decode, "doc_id long, decoded string")


def _routing_key(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little", signed=True)


def _list_chunks(chunker: Chunker, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _TEXT_SLICE_BYTES):
        doc_keys, chunk_keys = [], []
        for doc_key, text in zip(
            batch["document"].to_pylist(), batch["text"].to_pylist()
        ):
            keys = {
                _routing_key(xxhash.xxh3_128_digest(chunk))
                for chunk in chunker.split(text)
            }
            doc_keys += [doc_key] * len(keys)
            chunk_keys += keys
        yield pa.record_batch({"document": doc_keys, "chunk": chunk_keys})


def _compress(batches: Batches) -> Batches:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in slice_batches(batches, "text", _TEXT_SLICE_BYTES):
        compressed = [compressor.compress(text) for text in batch["text"].to_pylist()]
        yield pa.record_batch(
            [batch["document"], batch["doc_id"], compressed], batch.schema.names
        )


def _decompress(batches: Batches) -> Batches:
    """Decompress ``text`` in batches of bounded size, regardless of the compression ratio."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in slice_batches(batches, "text", _COMPRESSED_SLICE_BYTES):
        frames = batch["text"].to_pylist()
        sizes = np.array([zstandard.frame_content_size(frame) for frame in frames])
        for start, stop in spans_by_size(sizes, 2 * _TEXT_SLICE_BYTES):
            texts = pa.array(
                map(decompressor.decompress, frames[start:stop]), pa.binary()
            )
            yield batch.slice(start, stop - start).drop_columns("text").append_column(
                "text", texts
            )


def _encode(tokenizer: ColumnTokenizer, texts: list[bytes]) -> list[bytes]:
    return (
        tokenizer.encode(pa.array(texts, pa.string()))
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _encode_owned_chunks(
    tokenizer: Broadcast, chunker: Chunker, batches: Batches
) -> Batches:
    for batch in _decompress(batches):
        owned_keys = set(batch["owned"].flatten().to_pylist())
        chunks_by_digest = {
            digest: chunk
            for text in batch["text"].to_pylist()
            for chunk in chunker.split(text)
            if _routing_key(digest := xxhash.xxh3_128_digest(chunk)) in owned_keys
        }
        yield pa.record_batch(
            {
                "chunk": pa.array(map(_routing_key, chunks_by_digest), pa.int64()),
                "digest": pa.array(chunks_by_digest.keys(), pa.binary()),
                "ids": tokenizer.value.encode(
                    pa.array(chunks_by_digest.values(), pa.string())
                ),
            }
        )


def _assemble_documents(
    tokenizer: Broadcast, chunker: Chunker, with_decoded: bool, batches: Batches
) -> Batches:
    for batch in _decompress(batches):
        encode = partial(_encode, tokenizer.value)
        shared = batch["borrowed"].flatten()
        shared_ids = dict(
            zip(shared.field("digest").to_pylist(), shared.field("ids").to_pylist())
        )
        chunks = [chunker.split(text) for text in batch["text"].to_pylist()]
        ids = {
            chunk: shared_ids.get(xxhash.xxh3_128_digest(chunk))
            for doc in chunks
            for chunk in doc
        }
        n_reused = [sum(ids[chunk] is not None for chunk in doc) for doc in chunks]
        unencoded_chunks = [
            chunk for chunk, chunk_ids in ids.items() if chunk_ids is None
        ]
        ids.update(zip(unencoded_chunks, encode(unencoded_chunks)))
        merged = merge_chunk_encodings(
            chunks, [[ids[chunk] for chunk in doc] for doc in chunks], encode
        )
        columns = {
            "doc_id": batch["doc_id"],
            "token_ids": pa.array(merged, pa.binary()),
            "n_tokens": [len(packed) // 4 for packed in merged],
            "n_chunks": [len(doc) for doc in chunks],
            "n_reused": n_reused,
        }
        if with_decoded:
            columns["decoded"] = tokenizer.value.decode(columns["token_ids"])
        yield pa.record_batch(columns)
