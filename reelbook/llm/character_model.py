"""A character 4-gram language model of words, trained on a whole corpus."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.arrays import CharacterLookupTable
from reelbook.llm.rows import sanitize_text
from reelbook.llm.workers import Batches, map_batches, slice_batches

# The model has 32 symbols: the word boundary, a-z without accents, and five for all other letters.
BOUNDARY = 0
SYMBOL_BITS = 5
_SYMBOLS = 1 << SYMBOL_BITS
_NGRAM_ORDER = 4
CONTEXT_MASK = _SYMBOLS ** (_NGRAM_ORDER - 1) - 1


@cache
def symbol_of(character: str) -> int:
    """Map a character to its symbol in the model's alphabet."""
    if not character.isalpha():
        return BOUNDARY
    base = unicodedata.normalize("NFKD", character).lower()[0]
    return ord(base) - ord("a") + 1 if "a" <= base <= "z" else 27 + ord(base) % 5


_SYMBOL_LOOKUP = CharacterLookupTable(symbol_of)


def fit_character_costs(docs: DataFrame) -> np.ndarray:
    """Estimate the negative log probability of each symbol given each context.

    Every ``text`` is read in full. The table is indexed by ``context << SYMBOL_BITS | symbol``,
    where the context is the previous three symbols of the word, or 0 at the start of a word. The
    table size is independent of the corpus size.
    """
    texts = docs.select(sanitize_text("text").alias("text"))
    partial_counts = map_batches(texts, _count_ngram_batches, "gram long, n long")
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        totals["gram"].to_numpy(), totals["n"].to_numpy(), _SYMBOLS**_NGRAM_ORDER
    )
    return smoothed_costs(counts)


def count_ngrams(text: str) -> np.ndarray:
    """Count the occurrences of each symbol 4-gram in a text."""
    symbols = _SYMBOL_LOOKUP(f"{' ' * (_NGRAM_ORDER - 1)}{text} ")
    ngrams = symbols[_NGRAM_ORDER - 1 :].copy()
    for lag in range(1, _NGRAM_ORDER):
        ngrams |= symbols[_NGRAM_ORDER - 1 - lag : -lag] << lag * SYMBOL_BITS
    return np.bincount(ngrams, minlength=_SYMBOLS**_NGRAM_ORDER)


def truncate_contexts_to_words(counts: np.ndarray) -> np.ndarray:
    """Return the counts with contexts truncated at the word start and empty words removed."""
    counts = counts.reshape((_SYMBOLS,) * _NGRAM_ORDER).copy()
    for prefix_length in range(1, _NGRAM_ORDER - 1):
        after_boundary = counts[(slice(None),) * prefix_length + (BOUNDARY,)]
        merged = after_boundary.sum(axis=tuple(range(prefix_length)))
        after_boundary[:] = 0
        after_boundary[(BOUNDARY,) * prefix_length] = merged
    counts[(BOUNDARY,) * _NGRAM_ORDER] = 0
    return counts.ravel()


def smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Convert counts to negative log probabilities with interpolated Witten-Bell smoothing."""
    counts = counts.reshape((_SYMBOLS,) * _NGRAM_ORDER)
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, _NGRAM_ORDER + 1):
        freqs = counts.sum(axis=tuple(range(_NGRAM_ORDER - order)))
        n_distinct = np.maximum((freqs > 0).sum(axis=-1, keepdims=True), 1)
        probs = (freqs + n_distinct * probs) / (
            freqs.sum(axis=-1, keepdims=True) + n_distinct
        )
    return -np.log(probs).astype(np.float32).ravel()


def _count_ngram_batches(batches: Batches) -> Batches:
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
    for batch in slice_batches(batches, "text", 4 << 20):
        counts += count_ngrams(" ".join(batch["text"].to_pylist()))
    counts = truncate_contexts_to_words(counts)
    yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})
