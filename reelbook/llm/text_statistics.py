"""Language-agnostic document statistics that distinguish prose from low-quality text."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard

from reelbook.llm.arrays import CharacterLookupTable

_LOWER, _UPPER, _DIGIT, _SPACE, _NEWLINE, _PUNCTUATION, _SYMBOL = _KINDS = range(7)

STATISTICS = (
    "log_words",
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "space_share",
    "newline_share",
    "punctuation_share",
    "symbol_share",
    "log_word_length",
    "plain_word_share",
    "vocabulary_exponent",
    "top_word_share",
    "repeated_line_share",
    "ended_line_share",
    "compression_ratio",
)


def _character_class(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    if character.isspace():
        return _NEWLINE if character == "\n" else _SPACE
    return _PUNCTUATION if character in ".,;:'\"()-" else _SYMBOL


_CHARACTER_CLASS_LOOKUP = CharacterLookupTable(_character_class)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text; an empty text yields all zeros."""
    compressor = zstandard.ZstdCompressor(level=1)
    rows = [_compute_statistics(text, compressor) for text in texts.to_pylist()]
    return np.array(rows, np.float32).reshape(-1, len(STATISTICS))


def _compute_statistics(text: str, compressor: zstandard.ZstdCompressor) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    word_counts = Counter(words)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    encoded = text.encode()
    return [
        math.log1p(len(words)),
        # The square root spreads out small proportions, where most of the variation lies.
        *np.sqrt(
            np.bincount(_CHARACTER_CLASS_LOOKUP(text), minlength=len(_KINDS))
            / len(text)
        ).tolist(),
        math.log(len(text) / len(words)),
        sum(map(str.isalpha, words)) / len(words),
        math.log1p(len(word_counts)) / math.log1p(len(words)),
        (max(word_counts.values()) - 1) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in '.!?"' for line in lines) / len(lines),
        min(len(compressor.compress(encoded)) / len(encoded), 1),
    ]
