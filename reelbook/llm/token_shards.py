"""Store a tokenized corpus as binary shards, entropy-coded with one shared rANS table.

Texts are tokenized once, and the frequency table is built over the whole corpus. Documents are
compressed before sorting, so the only large shuffle moves about a byte per token. ``shard_format``
describes the files; a Parquet manifest alongside them records each shard's offset in the corpus.
"""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelbook.llm import rans, task_files
from reelbook.llm.arrays import lengths_to_offsets, pack, concat_ranges, unpack
from reelbook.llm.rows import select_id_and_text
from reelbook.llm.shard_format import ShardReader, ShardWriter
from reelbook.llm.tokenizer import ColumnTokenizer
from reelbook.llm.workers import Batches, map_batches, slice_batches, spans_by_size
from reelbook.operators.skew import get_shuffle_partitions
from reelbook.storage import files
from reelbook.storage.scratch import save
from reelbook.storage.snapshots import publishing, table_path
from reelbook.storage.versions import resolve_current_dir

# Each row holds either one document, as 16-bit or 32-bit ids, or one task's counts per token id.
_TOKENIZED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "ids": pa.binary(),
        "id_bytes": pa.int8(),
        "counts": pa.list_(pa.int64()),
    }
)
_ENCODED_SCHEMA = "doc_id long, checkpoints binary, words binary"
_MANIFEST_SCHEMA = "shard string, n_documents long, n_tokens long"

_TEXT_SLICE_BYTES = 8 << 20
_TOKENS_PER_BATCH = 2 << 20


class TokenShards:
    """The shards and manifest of a snapshot, by default the latest one in ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.folder = files.qualify_path(spark, resolve_current_dir(spark, output_dir))
        reader = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long")
        self.manifest = reader.parquet(table_path(self.folder, "manifest"))

    def documents(self, section_tokens: int = 8 << 20) -> DataFrame:
        """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``token_ids``.

        Shards are decoded in parallel, in sections of about ``section_tokens``. A corrupt block
        fails the job with an error that names the shard.
        """
        offsets = sequence(lit(0), col("n_tokens") - 1, lit(section_tokens))
        sections = self.manifest.select(
            "shard", "start", explode(offsets).alias("begin")
        )
        return map_batches(
            sections.repartition(get_shuffle_partitions(sections.sparkSession)),
            partial(_read_sections, self.folder, section_tokens),
            "doc_id long, start long, n_tokens long, token_ids binary",
        )


def write_token_shards(
    docs: DataFrame,
    end_id: int,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
    block_tokens: int = 2048,
    shard_tokens: int = 256 << 20,
) -> TokenShards:
    """Tokenize ``docs`` (``doc_id``, ``text``), write shards sorted by id, and return a reader.

    Each document is terminated by ``end_id``; a null or empty text yields only that token. A long
    text spans multiple blocks of ``block_tokens`` within one shard, and a shard is closed soon
    after reaching ``shard_tokens``. Null ids sort first. Rows with duplicate ids are all written,
    ordered deterministically by content. Empty input produces no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(ColumnTokenizer(tokenizer_path))
    tokenize = partial(_tokenize, tokenizer, end_id)
    tokenized = save(
        map_batches(
            select_id_and_text(docs), tokenize, from_arrow_schema(_TOKENIZED_SCHEMA)
        )
    )
    table = spark.sparkContext.broadcast(_build_frequency_table(tokenized.rows, end_id))
    compress = partial(_compress, table, block_tokens)
    # Materialized because the sort reads its input twice, first to sample range partition bounds.
    documents = tokenized.rows.where(isnull("counts")).drop("counts")
    encoded = save(map_batches(documents, compress, _ENCODED_SCHEMA))
    tokenized.discard()

    sorted_docs = encoded.rows.orderBy("doc_id", xxhash64("checkpoints"))
    with publishing(spark, output_dir) as snapshot:
        write = partial(
            _write_shards,
            files.qualify_path(spark, snapshot.folder),
            table,
            shard_tokens,
        )
        shards = map_batches(sorted_docs, write, _MANIFEST_SCHEMA)
        # Shard names sort in corpus order, and this global window sees only one small row per file.
        running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
        snapshot.write(
            "manifest", shards.withColumn("start", running_total - col("n_tokens"))
        )
    encoded.discard()
    return TokenShards(spark, snapshot.folder)


def _tokenize(tokenizer: Broadcast, end_id: int, batches: Batches) -> Batches:
    end_token = end_id.to_bytes(4, "little")
    counts = np.zeros(0, np.int64)
    for batch in slice_batches(batches, "text", _TEXT_SLICE_BYTES):
        packed = pc.binary_join_element_wise(
            tokenizer.value.encode(batch["text"]), end_token, b""
        )
        ids, offsets = unpack(packed)
        previous_counts = counts
        counts = np.bincount(ids, minlength=len(counts))
        counts[: len(previous_counts)] += previous_counts
        id_bytes = 2 if len(counts) <= 1 << 16 else 4
        downcast_ids = pack(ids, offsets, np.dtype(f"<u{id_bytes}"))
        columns = [
            batch["doc_id"],
            downcast_ids,
            [id_bytes] * len(batch),
            [None] * len(batch),
        ]
        yield pa.record_batch(columns, schema=_TOKENIZED_SCHEMA)
    yield pa.record_batch([[None], [None], [None], [counts]], schema=_TOKENIZED_SCHEMA)


def _build_frequency_table(tokenized: DataFrame, end_id: int) -> rans.FrequencyTable:
    """Build the corpus frequency table, collecting only one count per token id to the driver."""
    task_counts = tokenized.select(posexplode("counts").alias("token", "n")).where(
        "n > 0"
    )
    totals = task_counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(totals["token"].to_numpy(), totals["n"].to_numpy(), end_id + 1)
    counts[end_id] = max(counts[end_id], 1)
    return rans.FrequencyTable.from_counts(counts)


def _compress(table: Broadcast, block_tokens: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "ids", 2 * _TOKENS_PER_BATCH):
        for id_bytes in batch["id_bytes"].unique():
            sub_batch = batch.filter(pc.equal(batch["id_bytes"], id_bytes))
            ids, offsets = unpack(sub_batch["ids"], np.dtype(f"<u{id_bytes}"))
            checkpoints, words = _encode_blocks(
                table.value, ids, np.diff(offsets), block_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"],
                    "checkpoints": checkpoints,
                    "words": words,
                }
            )


def _encode_blocks(
    table: rans.FrequencyTable, ids: np.ndarray, n_tokens: np.ndarray, block_tokens: int
) -> tuple[pa.Array, pa.Array]:
    """Encode each document in blocks and return its packed checkpoints and rANS words."""
    n_blocks = -(-n_tokens // block_tokens)
    remaining_tokens = np.repeat(n_tokens, n_blocks) - block_tokens * concat_ranges(
        0, n_blocks
    )
    checkpoints, words = rans.encode(
        table, ids, np.minimum(remaining_tokens, block_tokens)
    )
    block_offsets = lengths_to_offsets(n_blocks)
    word_offsets = lengths_to_offsets(checkpoints["n_words"])[block_offsets]
    return pack(checkpoints, block_offsets, rans.CHECKPOINT_DTYPE), pack(
        words, word_offsets
    )


def _write_shards(
    folder: str, table: Broadcast, shard_tokens: int, batches: Batches
) -> Batches:
    batch_iter = slice_batches(batches, "words", min(shard_tokens, _TOKENS_PER_BATCH))
    for shard_index, first_batch in enumerate(batch_iter):
        name = task_files.part_file_name(shard_index, ".rans")
        with task_files.creating(files.child(folder, "shards", name)) as stream:
            shard = ShardWriter(stream, table.value)
            for batch in chain([first_batch], batch_iter):
                checkpoints, offsets = unpack(
                    batch["checkpoints"], rans.CHECKPOINT_DTYPE
                )
                shard.add(
                    batch["doc_id"],
                    np.diff(offsets),
                    checkpoints,
                    unpack(batch["words"])[0],
                )
                if shard.n_tokens >= shard_tokens:
                    break
            shard.finish()
        yield pa.record_batch(
            {
                "shard": [name],
                "n_documents": [shard.n_documents],
                "n_tokens": [shard.n_tokens],
            }
        )


def _read_sections(folder: str, section_tokens: int, batches: Batches) -> Batches:
    """Decode the documents that start within each shard section's token range."""
    for section in chain.from_iterable(batch.to_pylist() for batch in batches):
        with task_files.reading(
            files.child(folder, "shards", section["shard"])
        ) as file:
            shard = ShardReader(file)
            starts, n_tokens = shard.token_offsets[:-1], np.diff(shard.token_offsets)
            first, last = starts.searchsorted(
                [section["begin"], section["begin"] + section_tokens]
            )
            for span in spans_by_size(n_tokens[first:last], _TOKENS_PER_BATCH):
                start, stop = first + span[0], first + span[1]
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[start:stop],
                        "start": section["start"] + starts[start:stop],
                        "n_tokens": n_tokens[start:stop],
                        "token_ids": shard.packed_ids(start, stop),
                    }
                )
