"""Language identification using rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three characters by descending frequency, with
ties broken alphabetically. A document is assigned the language with the smallest out-of-place
distance: the sum, over the document's n-grams, of their rank difference between the two profiles.
An n-gram missing from the language profile incurs the maximum penalty.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod

from reelbook.llm.arrays import CharacterLookupTable, lengths_to_offsets, run_starts
from reelbook.llm.rows import sanitize_text
from reelbook.llm.workers import Batches, map_batches, slice_batches, make_text_udf
from reelbook.operators.ranking import top_k_per_group

UNDETERMINED = "und"

# An n-gram is packed as three 16-bit characters, zero-padded. A slice has fewer than 2**16
# texts, so the remaining high bits can hold the text index.
_CHARACTER_BITS = 16
_NGRAM_BITS = 3 * _CHARACTER_BITS
_NGRAM_MASK = (1 << _NGRAM_BITS) - 1
_SPACE = ord(" ")
_MAX_PENDING_NGRAMS = 500_000
_RANKING_BUCKETS = 256
_CHARACTERS_AT_ONCE = 2 << 20

# Distinct n-grams in ascending order, and their counts.
_NgramCounts = tuple[np.ndarray, np.ndarray]


def _character_code(character: str) -> int:
    if not character.isalpha():
        return _SPACE
    code_point = ord(character.lower()[0])
    # Hash code points above 16 bits into the surrogate range, which never occurs in valid text.
    return code_point if code_point <= 0xFFFF else 0xD800 + code_point % 0x800


_CHARACTER_CODE_LOOKUP = CharacterLookupTable(_character_code)


class LanguageProfiles:
    """Ranked n-gram profiles per language, used to identify the language of a text."""

    def __init__(
        self,
        ngrams: Mapping[str, Sequence[int]],
        language_size: int,
        document_size: int,
    ) -> None:
        self.languages = sorted(ngrams)
        self._penalty = max(language_size, document_size)
        self._document_size = document_size
        # The last entry is a sentinel for out-of-vocabulary n-grams.
        self._grams = np.unique(
            [_NGRAM_MASK + 1, *(g for ranked in ngrams.values() for g in ranked)]
        )
        self._ranks = np.full((len(ngrams), len(self._grams)), -1, np.int32)
        for ranks, language in zip(self._ranks, self.languages):
            ranks[self._grams.searchsorted(ngrams[language])] = range(
                len(ngrams[language])
            )

    @classmethod
    def learn(
        cls, docs: DataFrame, language_size: int = 2000, document_size: int = 300
    ) -> "LanguageProfiles":
        """Train profiles on the full text of every row in ``docs`` (``lang``, ``text``).

        Rows with a null ``lang`` or no letters are skipped, duplicate rows count each time, and
        other columns are ignored. The driver collects only ``language_size`` n-grams per language.
        """
        labelled = docs.select("lang", sanitize_text("text").alias("text"))
        labelled = labelled.filter(col("lang") != UNDETERMINED)
        partial_counts = map_batches(
            labelled, _count_ngram_batches, "lang string, gram long, n long"
        )
        counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        # A language may have too many n-grams for one task, so rank within hash buckets first.
        top_ngrams = counts.withColumn(
            "share", pmod(F.hash("gram"), lit(_RANKING_BUCKETS))
        )
        for group_keys in (["lang", "share"], ["lang"]):
            top_ngrams = top_k_per_group(
                top_ngrams, group_keys, [desc("n"), "gram"], language_size
            )
        ngrams = defaultdict(list)
        for language, _, ngram in sorted(
            top_ngrams.select("lang", "place", "gram").collect()
        ):
            ngrams[language].append(ngram)
        return cls(ngrams, language_size, document_size)

    def identify(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column with the predicted ``lang`` and a ``score`` from 0 to 1.

        The score is 1 for identical profiles and 0 for profiles with no n-gram in common. The
        result is ``und`` with score 0 if the text is null or has no letters, or if no language was
        learned. Texts are never truncated. Ties go to the alphabetically first language.
        """
        broadcast = spark.sparkContext.broadcast(self)
        return_type = "struct<lang: string, score: double>"
        return make_text_udf(
            spark, lambda texts: broadcast.value.nearest(texts), return_type
        )(text)

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language and score for one slice of texts. See ``identify``."""
        text_indices, ngrams, ranks = _document_profiles(texts, self._document_size)
        vocab_indices = self._grams.searchsorted(ngrams)
        vocab_indices[self._grams[vocab_indices] != ngrams] = -1
        max_distances = np.bincount(text_indices, minlength=len(texts)) * self._penalty
        distances = np.empty((len(self.languages) + 1, len(texts)))
        for row, language_ranks in enumerate(self._ranks):
            profile_ranks = language_ranks[vocab_indices]
            out_of_place = np.where(
                profile_ranks < 0, self._penalty, np.abs(profile_ranks - ranks)
            )
            distances[row] = np.bincount(text_indices, out_of_place, len(texts))
        distances[-1] = np.where(max_distances > 0, max_distances, -1)
        scores = np.where(
            max_distances > 0,
            1 - distances.min(axis=0) / np.maximum(max_distances, 1),
            0,
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(
            distances.argmin(axis=0)
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang", "score"]
        )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """Filter ``docs`` to rows whose ``text`` is in one of ``languages``, keeping all columns.

    Defaults to all learned languages. Drops texts with no letters and texts that score below
    ``min_score``, such as those in an unknown script. If no language was learned, texts cannot be
    classified, so every text containing a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = profiles.identify(docs.sparkSession, "text")
    allowed_langs = list(profiles.languages if languages is None else languages)
    return docs.filter(
        prediction["lang"].isin(allowed_langs) & (prediction["score"] >= min_score)
    )


def _grams(texts: pa.Array, tags: np.ndarray) -> _NgramCounts:
    """Count the n-grams of the space-padded words, combining each n-gram with its text's tag.

    Counting uses about 80 bytes per character, so very long texts are processed in chunks.
    """
    joined = " ".join(["", *texts.to_pylist(), " "])
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)

    def count_chunk(start: int) -> _NgramCounts:
        stop = start + _CHARACTERS_AT_ONCE
        chunk_tags = tags.repeat(np.diff(offsets.clip(start, stop)))
        return _count_chunk_ngrams(
            _CHARACTER_CODE_LOOKUP(joined[start : stop + 2]), chunk_tags
        )

    return reduce(
        _merge_counts, map(count_chunk, range(0, offsets[-1], _CHARACTERS_AT_ONCE))
    )


def _count_chunk_ngrams(char_codes: np.ndarray, tags: np.ndarray) -> _NgramCounts:
    """Count the n-grams that start at the tagged characters, which are all but the last two."""
    char_codes = char_codes.astype(np.int64)
    first_is_letter = char_codes[:-2] != _SPACE
    second_is_letter = char_codes[1:-1] != _SPACE
    unigrams = tags | char_codes[:-2] << 2 * _CHARACTER_BITS
    bigrams = unigrams | char_codes[1:-1] << _CHARACTER_BITS
    trigrams = bigrams | char_codes[2:]
    ngrams = np.concatenate(
        [
            unigrams[first_is_letter],
            bigrams[first_is_letter | second_is_letter],
            trigrams[second_is_letter],
        ]
    )
    ngrams.sort()
    starts = run_starts(ngrams)
    return ngrams[starts], np.diff(starts, append=len(ngrams))


def _merge_counts(first: _NgramCounts, second: _NgramCounts) -> _NgramCounts:
    ngrams, counts = map(np.concatenate, zip(first, second))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _document_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the profiles of all texts as parallel arrays of text index, n-gram and rank."""
    tagged_ngrams, counts = _grams(texts, np.arange(len(texts)) << _NGRAM_BITS)
    text_indices = tagged_ngrams >> _NGRAM_BITS
    order = np.argsort((text_indices << _NGRAM_BITS) - counts, kind="stable")
    ranks = (
        np.arange(len(text_indices))
        - text_indices.searchsorted(np.arange(len(texts)))[text_indices]
    )
    is_top_k = ranks < size
    return (
        text_indices[is_top_k],
        tagged_ngrams[order[is_top_k]] & _NGRAM_MASK,
        ranks[is_top_k],
    )


def _count_ngram_batches(batches: Batches) -> Batches:
    counters: dict[str, Counter] = defaultdict(Counter)

    def flush() -> Batches:
        while counters:
            language, counter = counters.popitem()
            columns = [[language] * len(counter), list(counter), list(counter.values())]
            if counter:
                yield pa.record_batch(columns, ["lang", "gram", "n"])

    for batch in slice_batches(batches, "text"):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = _grams(texts, np.zeros(len(texts), np.int64))
            counters[language.as_py()].update(
                dict(zip(ngrams.tolist(), counts.tolist()))
            )
        if sum(map(len, counters.values())) > _MAX_PENDING_NGRAMS:
            yield from flush()
    yield from flush()
