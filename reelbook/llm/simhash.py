"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index.

Distinct fingerprints are sorted by Gray rank and split into segments, the top-level nodes of the
index. Each segment is summarized by the bits its fingerprints share. A fingerprint probes another
segment only if that bit pattern is within the Hamming distance threshold, and ``gray_index``
continues the search from there.

A single ordering would separate two fingerprints that differ in a leading bit. The bits are
therefore split into blocks, with one ordering per combination of prefix blocks. There are enough
blocks that any near-duplicate pair shares its prefix in at least one ordering, so each ordering can
prune at the first prefix mismatch without missing an edge.
"""

from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
)

from reelbook.llm.gray_index import GrayIndex
from reelbook.llm.rows import KEY_TYPE, document_key
from reelbook.llm.workers import Batches, map_batches, map_groups, slice_batches
from reelbook.operators.components import connected_components
from reelbook.operators.skew import HotKeys, join_group_aggregates, salted_join
from reelbook.storage.scratch import materialize, save

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15

# The prefix is lengthened until about this many fingerprints share each prefix value.
_FINGERPRINTS_PER_PREFIX = 4096


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its word shingles."""
    words = text.lower().split()
    ngrams = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, ngrams), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        hash_bytes = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segment_rows: int = 1 << 15,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate group.

    The result has ``doc_id``, ``fingerprint`` (64 bits as a signed long), ``component_id`` and
    ``key``, the ``document_key``. Fingerprints within Hamming distance ``max_distance`` are linked,
    and ``component_id`` is the smallest ``doc_id`` in the connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle; null and empty texts have fingerprint 0 and are linked like any other. Long
    texts are not truncated. A bit set in exactly half the shingles is 0. Duplicate rows are all
    returned, and a shared id does not link rows. A component with only null ids has a null
    ``component_id``. Empty input returns no rows. Other columns are ignored.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, max_distance, segment_rows
    ).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segment_rows: int = 1 << 15,
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the smallest id and all columns."""
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, segment_rows)
    min_id_rows = grouped.filter(col("doc_id").eqNullSafe(col("component_id")))
    min_keys = materialize(
        min_id_rows.groupBy("root").agg(F.min("key").alias("key")).select("key")
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    # Rows are deduplicated both before and after the shuffle, so the join has no hot keys.
    return keyed_docs.dropDuplicates(["key"]).join(min_keys, "key").select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int, segment_rows: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between near-duplicates among distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    A task holds at most two segments of ``segment_rows`` and returns their spanning forest.
    """
    masks = prefix_masks(n_fingerprints, max_distance)
    entries = materialize(_assign_segments(fingerprints, masks, segment_rows))
    same_segment = entries.withColumn("other", col("segment"))
    tiles = same_segment.unionByName(
        _with_candidate_segments(entries, max_distance)
    ).withColumns(
        {"segment": least("segment", "other"), "other": greatest("segment", "other")}
    )
    find_edges = partial(_link_tile, masks, max_distance)
    return map_groups(
        tiles, ["ordering", "segment", "other"], find_edges, "a long, b long"
    )


def prefix_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return the prefix bitmask of each ordering.

    Any set of ``max_distance`` bits is disjoint from at least one mask.
    """
    if not 0 <= max_distance < _BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {_BITS // 4 - 1}")
    for n_prefix_blocks in count(1):
        n_blocks = max_distance + n_prefix_blocks
        if (
            n_fingerprints >> (_BITS * n_prefix_blocks // n_blocks)
            <= _FINGERPRINTS_PER_PREFIX
        ):
            bounds = [_BITS * block // n_blocks for block in range(n_blocks + 1)]
            block_masks = [
                (1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])
            ]
            return [
                sum(subset) for subset in combinations(block_masks, n_prefix_blocks)
            ]


def gray_rank(code: Column) -> Column:
    """Return a 64-bit code's rank in reflected Gray order, offset to sort as a signed long."""
    rank = code
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(shiftrightunsigned(rank, shift))
    return rank.bitwiseXOR(-(1 << 63))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, segment_rows: int
) -> DataFrame:
    texts = docs.select(document_key().alias("key"), col("text").cast("binary"))
    schema = f"key {KEY_TYPE}, fingerprint long"
    hashed = materialize(
        map_batches(texts, partial(_fingerprints, shingle_words), schema)
    )
    distinct = save(
        hashed.groupBy("fingerprint").agg(
            F.min("key.doc_id").alias("first_id"), F.count("*").alias("copies")
        ),
        largest=F.max("copies"),
    )
    edges = link_fingerprints(distinct.rows, distinct.count, max_distance, segment_rows)
    roots = connected_components(edges).select(
        col("node").alias("fingerprint"), "component"
    )
    # Only fingerprints that occur in several documents or have an edge need to be joined back.
    duplicates = (
        distinct.rows.join(roots, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first_id",
            coalesce("component", "fingerprint").alias("root"),
        )
    )
    ids = join_group_aggregates(
        materialize(duplicates), ["root"], F.min("first_id").alias("name")
    )
    hot_keys = HotKeys(
        distinct.rows, ["fingerprint"], "copies", distinct.measures["largest"] or 0
    )
    return hot_keys.join(hashed, ids, "left").select(
        "key.doc_id",
        "fingerprint",
        coalesce("name", "key.doc_id").alias("component_id"),
        "key",
        coalesce("root", "fingerprint").alias("root"),
    )


def _fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        hashes = [
            simhash(text or b"", shingle_words) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(hashes, pa.int64())}
        )


def _assign_segments(
    fingerprints: DataFrame, masks: list[int], segment_rows: int
) -> DataFrame:
    """Replicate each fingerprint once per ordering and assign its ``segment`` by Gray rank."""
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    orderings = posexplode(array(*(lit(mask).cast("long") for mask in signed_masks)))
    fingerprint = col("fingerprint")
    return (
        fingerprints.select("fingerprint", orderings.alias("ordering", "mask"))
        .select(
            "ordering",
            gray_rank(fingerprint.bitwiseAND(col("mask"))).alias("prefix"),
            gray_rank(fingerprint).alias("rank"),
            "fingerprint",
        )
        .orderBy("ordering", "prefix", "rank")
        .withColumn(
            "segment", expr(f"monotonically_increasing_id() DIV {segment_rows}")
        )
    )


def _with_candidate_segments(entries: DataFrame, max_distance: int) -> DataFrame:
    """Pair each entry with every ``other`` segment that may contain a near-duplicate.

    A segment is a candidate if its bit pattern for the entry's prefix is within ``max_distance``.
    """
    join_keys = ["ordering", "prefix"]
    patterns = entries.groupBy(*join_keys, col("segment").alias("other")).agg(
        bit_and("fingerprint").alias("all_set"), bit_or("fingerprint").alias("any_set")
    )
    # The window sees one row per segment of a prefix; at most two rows per segment pass the filter.
    n_segments = F.count("*").over(Window.partitionBy(*join_keys))
    split_prefixes = materialize(
        patterns.withColumn("segments", n_segments).filter("segments > 1")
    )
    min_distance = expr("bit_count((fingerprint ^ all_set) & ~(all_set ^ any_set))")
    return (
        salted_join(entries, split_prefixes, join_keys)
        .filter((col("other") != col("segment")) & (min_distance <= max_distance))
        .select(*entries.columns, "other")
    )


def _link_tile(masks: list[int], max_distance: int, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("prefix", "ascending"), ("rank", "ascending")])
    fingerprints = tile["fingerprint"].to_numpy()
    index = GrayIndex(fingerprints.view(np.uint64))
    roots = index.groups(max_distance, masks[tile["ordering"][0].as_py()])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]})
