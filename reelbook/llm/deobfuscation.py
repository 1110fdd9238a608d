"""Deobfuscation of words that use leetspeak, inserted spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each observed character, or run of one character, maps
to a few candidate originals at a known cost, forming a lattice. Viterbi decoding finds the path
that minimizes the sum of the channel cost and the character language model cost.
"""

import re
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa

from reelbook.llm.character_model import BOUNDARY, CONTEXT_MASK, SYMBOL_BITS, symbol_of
from reelbook.llm.word_memo import WordCache

# Maps each leetspeak symbol to the letters it can replace. An asterisk masks any vowel.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
    "*": "aeiou",
}

# Channel costs, as negative natural logarithms of approximate odds.
_LEET_COST = 2.5
_SYMBOL_INSIDE_WORD_COST = 9.0
_SYMBOL_BESIDE_WORD_COST = 8.0
_TRAILING_PUNCTUATION_COST = 1.0
_SPACING_COST = 0.2
_SPACED_WORD_BREAK_COST = 4.0
_INSERTED_MARK_COST = 3.0
_DOUBLED_LETTER_COST = 4.0
_ELONGATION_COST = 1.0
_LITERAL_TRIPLE_COST = 4.0

# Joins spaced-out characters so that the decoder receives them as one word.
_GAP_MARKER = "\x00"
_LEET_SYMBOLS = re.escape("".join(LEET_SUBSTITUTIONS))
_LETTER = r"[^\W\d_]"
_SPACED_OUT_PATTERN = re.compile(
    rf"\s\W?(?:[\w{_LEET_SYMBOLS}] ){{2,}}[\w{_LEET_SYMBOLS}](?!\w)"
)
_OBFUSCATION_HINT_PATTERN = re.compile(
    rf"[{_LEET_SYMBOLS}]|[\W_]{_LETTER}|({_LETTER})\1\1"
)
_WORD = re.compile(f"{_LETTER}+")

Arc = tuple[str, float]


class Deobfuscator:
    """Decodes texts into their most likely original words, lowercased and space-delimited."""

    def __init__(self, character_costs: np.ndarray) -> None:
        self.character_costs = character_costs

    def __getstate__(self) -> dict:
        return {"character_costs": self.character_costs}

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate each text. ``texts`` must not contain nulls."""
        marked_texts = [
            _SPACED_OUT_PATTERN.sub(_mark_gaps, f" {text.lower()}")
            for text in texts.to_pylist()
        ]
        return self._wordwise(
            pa.array(marked_texts, pa.string()), partial(map, self._restore_word)
        )

    def decode(self, lattice: list[list[Arc]]) -> str:
        """Return the lowest-cost decoding of a lattice, given as candidate arcs per position."""
        costs = memoryview(self.character_costs)
        # Maps each language model context to its lowest cost and best path, as nested pairs.
        paths: dict[int, tuple[float, tuple | None]] = {BOUNDARY: (0.0, None)}
        for arcs in [*lattice, [(" ", 0.0)]]:
            next_paths: dict[int, tuple[float, tuple]] = {}
            for candidate, channel_cost in arcs:
                symbols = [symbol_of(character) for character in candidate]
                for context, (cost, path) in paths.items():
                    cost += channel_cost
                    for symbol in symbols:
                        if ngram := context << SYMBOL_BITS | symbol:
                            cost += costs[ngram]
                        context = ngram & CONTEXT_MASK if symbol else BOUNDARY
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, (path, candidate)
            paths = next_paths
        segments, path = [], paths[BOUNDARY][1]
        while path:
            path, candidate = path
            segments.append(candidate)
        return " ".join("".join(reversed(segments)).split())

    @cached_property
    def _wordwise(self) -> WordCache:
        return WordCache(" ")

    def _restore_word(self, word: str) -> str:
        # Skip decoding for plain words, and for numbers and symbols not attached to a letter.
        # The regexes treat numerals such as U+00BD and U+00B2 as letters, but the lattice doesn't.
        if _OBFUSCATION_HINT_PATTERN.search(word) and any(map(str.isalpha, word)):
            return self.decode(build_lattice(word))
        return " ".join(_WORD.findall(word))


def build_lattice(word: str) -> list[list[Arc]]:
    """Build (candidate, cost) arcs for each character or run. ``word`` must contain a letter."""
    letter_positions = [
        position for position, character in enumerate(word) if character.isalpha()
    ]
    lattice, position = [], 0
    for character, run in groupby(word):
        run_length = len(list(run))
        if character.isalpha():
            lattice.append(_letter_arcs(character, run_length))
        elif character in LEET_SUBSTITUTIONS:
            arcs = _leet_arcs(character, run_length)
            if letter_positions[0] < position < letter_positions[-1]:
                is_spacing = (
                    _is_spacing(word, position, run_length) and not character.isdigit()
                )
                arcs += [
                    (" ", _SYMBOL_INSIDE_WORD_COST),
                    ("", _SPACING_COST if is_spacing else _DOUBLED_LETTER_COST),
                ]
            elif position < letter_positions[0] or character.isdigit():
                arcs.append((" ", _SYMBOL_BESIDE_WORD_COST))
            else:
                arcs.append((" ", _TRAILING_PUNCTUATION_COST))
            lattice += [arcs] * (2 if run_length == 2 else 1)
        elif _is_spacing(word, position, run_length):
            lattice.append([("", _SPACING_COST), (" ", _SPACED_WORD_BREAK_COST)])
        else:
            lattice.append([(" ", 0.0), ("", _INSERTED_MARK_COST)])
        position += run_length
    return lattice


def _letter_arcs(letter: str, run_length: int) -> list[Arc]:
    if run_length == 1:
        return [(letter, 0.0)]
    if run_length == 2:
        return [(2 * letter, 0.0), (letter, _DOUBLED_LETTER_COST)]
    return [
        (letter, _ELONGATION_COST),
        (2 * letter, _ELONGATION_COST),
        (3 * letter, _LITERAL_TRIPLE_COST),
    ]


def _leet_arcs(symbol: str, run_length: int) -> list[Arc]:
    arcs = []
    for letter in LEET_SUBSTITUTIONS[symbol]:
        base_arcs = (
            _letter_arcs(letter, run_length)[:2] if run_length > 2 else [(letter, 0.0)]
        )
        arcs += [(candidate, cost + _LEET_COST) for candidate, cost in base_arcs]
    return arcs


def _is_spacing(word: str, position: int, run_length: int) -> bool:
    """Return whether the run's symbol recurs before or after it with one character in between."""
    nearby_indices = (position - 2, position + run_length + 1)
    return any(
        word[index] == word[position]
        for index in nearby_indices
        if 0 <= index < len(word)
    )


def _mark_gaps(found: re.Match) -> str:
    return " " + found[0].lstrip().replace(" ", _GAP_MARKER)
