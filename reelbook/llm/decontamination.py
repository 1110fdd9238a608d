"""Benchmark decontamination of training documents using winnowing fingerprints.

Winnowing selects the minimum of every ``run`` consecutive k-gram hashes. Two texts that share
``run + k - 1`` words select the same k-gram there, so joining their fingerprints finds every shared
span of that length using under a third of the k-grams. Each match is then extended word by word in
both directions, which also rules out hash collisions.

This module uses only built-in Spark functions. If the benchmark can be broadcast, the corpus is
read once and only one small row per document and match is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    octet_length,
    reverse,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelbook.llm.rows import ascii_lower, document_key, repeat_rows
from reelbook.operators.sizing import can_broadcast
from reelbook.operators.skew import salted_join
from reelbook.storage.scratch import materialize, save

# All ASCII characters except digits and lowercase letters.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_POSITION_BITS = 32
_BYTES_PER_LIST_ENTRY = 24
_PICKS_AT_ONCE = 8192
_STRETCH_WORDS = 256


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinting scheme that finds every shared span of ``run + gram - 1`` or more words."""

    gram: int
    run: int

    def picks(self, words: Column) -> Column:
        """Return the positions of the minimum k-gram hash in each run; ties go to the leftmost."""
        n_grams = size(words) - (self.gram - 1)

        def hash_with_position(position: Column) -> Column:
            hashed = F.hash(*(get(words, position + step) for step in range(self.gram)))
            return shiftleft(hashed.cast("long"), _POSITION_BITS) + position

        def select_positions(hashes: Column) -> Column:
            def argmin(start: Column) -> Column:
                run_hashes = [get(hashes, start + step) for step in range(self.run)]
                min_hash = least(*run_hashes) if self.run > 1 else run_hashes[0]
                return min_hash.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")

            return array_distinct(
                transform(sequence(lit(0), n_grams - self.run), argmin)
            )

        # Wrap the hashes in a single-element array so they are computed once, not once per run.
        hashes = array(transform(sequence(lit(0), n_grams - 1), hash_with_position))
        return when(n_grams >= self.run, transform(hashes, select_positions)[0])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Report the overlap with ``benchmark`` for each row of ``docs`` (``doc_id``, ``text``).

    A window is ``window`` consecutive words of a benchmark item (``item_id``, ``text``), or the
    entire item if it is shorter. Words are compared after ASCII lowercasing. The result has
    ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by matching windows), ``spans``
    (their ``start`` and exclusive ``end`` positions), ``item_ids`` (sorted strings) and ``key``
    (the ``document_key``).

    Null and empty texts have no words, and so no matches or windows. Texts are never truncated.
    Duplicate documents each get a row, and duplicate item ids are listed once. An item with a null
    id produces matches but isn't listed. An empty benchmark matches nothing. Other columns are
    ignored. The benchmark index is broadcast only if it fits within ``max_broadcast_bytes``.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    items = materialize(_prepare_benchmark_items(benchmark, window, gram))
    schemes = _build_winnowing_schemes(items) or [Winnowing(gram, window - gram + 1)]
    index = save(
        _build_fingerprint_index(items, schemes, window, gram),
        size=F.sum(_estimate_row_bytes()),
    )

    texts = docs.select(
        document_key().alias("key"), _split_words("text").alias("words")
    )
    winnowed = _with_selected_positions(texts, schemes)
    if (index.measures["size"] or 0) <= max_broadcast_bytes:
        probes = _build_probes(winnowed, window, gram)
        joined = probes.join(broadcast(index.rows), "fingerprint", "left")
    else:
        probes = materialize(
            _build_probes(_filter_indexed_positions(winnowed, index.rows), window, gram)
        )
        joined = salted_join(probes, index.rows, ["fingerprint"], "left")
    return _summarize_matches(_extend_matches(joined), schemes)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, **options).filter("n_hit > 0")
    contaminated_keys = materialize(contaminated.select("key"))
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def _split_words(text: str) -> Column:
    # On long texts, splitting is ten times as fast as `regexp_extract_all`.
    return array_remove(
        split(ascii_lower(coalesce(text, lit(""))), _WORD_SEPARATOR_PATTERN), ""
    )


def _prepare_benchmark_items(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), _split_words("text").alias("words")
    )
    n_words = size("words")
    return items.filter(n_words > 0).withColumns(
        {"needed": least(n_words, lit(window)), "own_gram": least(n_words, lit(gram))}
    )


def _build_winnowing_schemes(items: DataFrame) -> list[Winnowing]:
    """Build one scheme per k-gram length in use, with runs short enough for its shortest window."""
    min_windows = items.groupBy("own_gram").agg(F.min("needed")).collect()
    return [
        Winnowing(gram, min_window - gram + 1)
        for gram, min_window in sorted(min_windows)
    ]


def _with_selected_positions(texts: DataFrame, schemes: list[Winnowing]) -> DataFrame:
    """Return one row per text and scheme, with ``gram`` and the selected positions in ``picks``."""
    selections = [
        struct(
            lit(scheme.gram).alias("gram"), scheme.picks(col("words")).alias("picks")
        )
        for scheme in schemes
    ]
    return texts.select("*", inline_outer(array(*selections)))


def _fingerprint() -> Column:
    position = col("position")
    return when(
        position.isNotNull(), xxhash64(F.slice("words", position + 1, col("gram")))
    )


def _context_words(window: int, gram: int) -> tuple[Column, Column]:
    """Return the words before ``position`` (nearest first) and from it onward, within a window."""
    position = col("position")
    n_before = least(position, lit(window - gram))
    before = reverse(F.slice("words", position - n_before + 1, n_before))
    return before, F.slice("words", position + 1, window)


def _build_fingerprint_index(
    items: DataFrame, schemes: list[Winnowing], window: int, gram: int
) -> DataFrame:
    """Index the benchmark by fingerprint, deduplicating passages shared between items."""
    before, after = _context_words(window, gram)
    return (
        _with_selected_positions(items, schemes)
        .filter("gram = own_gram")
        .withColumn("position", explode("picks"))
        .groupBy(
            _fingerprint().alias("fingerprint"),
            before.alias("item_before"),
            after.alias("item_after"),
            "needed",
        )
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _estimate_row_bytes() -> Column:
    entries = concat("item_before", "item_after", "item_ids")
    return octet_length(array_join(entries, "")) + _BYTES_PER_LIST_ENTRY * size(entries)


def _build_probes(winnowed: DataFrame, window: int, gram: int) -> DataFrame:
    """Build one probe row per selected position, plus a null-position sentinel for the document."""
    before, after = _context_words(window, gram)
    positions = _chunk_positions(winnowed, window).withColumn("pick", explode("picks"))
    return positions.withColumn("position", col("pick") - col("offset")).select(
        "key",
        "gram",
        "n_words",
        _fingerprint().alias("fingerprint"),
        before.alias("before"),
        after.alias("after"),
        col("pick").alias("position"),
    )


def _chunk_positions(winnowed: DataFrame, window: int) -> DataFrame:
    """Split sorted ``picks`` into bounded chunks, each with its context ``words`` from ``offset``.

    Spark's generated code buffers all output for an input row, so a long text must be split across
    rows. The first chunk starts with a null sentinel position.
    """
    picks = coalesce("picks", array().cast("array<int>"))

    def build_chunk(start: Column) -> Column:
        chunk = F.slice(picks, start + 1, _PICKS_AT_ONCE)
        offset = greatest(get(picks, start) - window, lit(0))
        last_position = get(picks, least(start + _PICKS_AT_ONCE, size(picks)) - 1)
        return struct(
            offset.alias("offset"),
            F.slice("words", offset + 1, last_position + window - offset).alias(
                "words"
            ),
            when(start == 0, array_prepend(chunk, None))
            .otherwise(chunk)
            .alias("picks"),
        )

    starts = sequence(lit(0), greatest(size(picks) - 1, lit(0)), lit(_PICKS_AT_ONCE))
    chunks = inline_outer(transform(starts, build_chunk))
    return winnowed.withColumn("n_words", size("words")).select(
        "key", "gram", "n_words", chunks
    )


def _filter_indexed_positions(winnowed: DataFrame, index: DataFrame) -> DataFrame:
    """Drop positions with no index match, using a semi-join that shuffles hashes but no words."""
    hashes = winnowed.withColumn("position", explode_outer("picks")).select(
        "key", "gram", "position", _fingerprint().alias("fingerprint")
    )
    index_fingerprints = materialize(index.select("fingerprint").distinct())
    if not can_broadcast(index_fingerprints):
        hashes = materialize(hashes)
    matched = (
        salted_join(hashes, index_fingerprints, ["fingerprint"], "left_semi")
        .groupBy("key", "gram")
        .agg(sort_array(collect_set("position")).alias("picks"))
    )
    return winnowed.drop("picks").join(materialize(matched), ["key", "gram"], "left")


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left_col, right_col, lambda a, b: a.eqNullSafe(b))
    return array_position(array_append(is_equal, False), False).cast("int") - 1


def _extend_matches(joined: DataFrame) -> DataFrame:
    """Keep sentinel rows and matches, setting ``span`` where a match extends to a full window."""
    position = col("position")
    start = position - _common_prefix_length("before", "item_before")
    end = position + _common_prefix_length("after", "item_after")
    is_full_window = col("span.end") - col("span.start") >= col("needed")
    # Keeping the comparison out of the filter lets Spark skip the contexts of unmatched probes.
    return (
        joined.filter(position.isNull() | col("needed").isNotNull())
        .withColumn("span", struct(start.alias("start"), end.alias("end")))
        .withColumns(
            {name: when(is_full_window, col(name)) for name in ("span", "item_ids")}
        )
    )


def _summarize_matches(matches: DataFrame, schemes: list[Winnowing]) -> DataFrame:
    """Aggregate matches per document.

    Matches are pre-aggregated per segment of words, as repetitive text has several for each word.
    """
    is_sentinel = col("position").isNull() & (col("gram") == schemes[0].gram)
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
    segments = matches.groupBy(
        "key", "n_words", floor(col("position") / _STRETCH_WORDS)
    ).agg(
        count_if(is_sentinel).alias("copies"),
        _merge_spans(collect_set("span")).alias("spans"),
        item_ids.alias("item_ids"),
    )
    documents = segments.groupBy("key", "n_words").agg(
        F.sum("copies").alias("copies"),
        _merge_spans(flatten(collect_list("spans"))).alias("spans"),
        item_ids.alias("item_ids"),
    )
    n_hit = aggregate(
        "spans", lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return repeat_rows(documents, "copies").select(
        "key.doc_id",
        col("n_words").cast("long"),
        n_hit.cast("long").alias("n_hit"),
        "spans",
        "item_ids",
        "key",
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in order.

    With starts and ends sorted independently, there is a gap wherever the next start is past an end.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        lower = F.filter(starts, lambda x, i: (i == 0) | (get(ends, i - 1) < x))
        upper = F.filter(
            ends, lambda x, i: (i == size(ends) - 1) | (x < get(starts, i + 1))
        )
        return zip_with(
            lower, upper, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )

    # Wrap the bounds in a single-element array so they are sorted once, not once per span.
    bounds = struct(
        *(sort_array(spans[field]).alias(field) for field in ("start", "end"))
    )
    return transform(array(bounds), merge_sorted)[0]
