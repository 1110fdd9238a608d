"""A static range asymmetric numeral system (rANS) codec, vectorized across blocks.

Within a block, symbol ``i`` belongs to lane ``i % LANES``. Each lane has a 64-bit state, and the
lanes share one interleaved stream of 32-bit words. Blocks share only the frequency table, so NumPy
advances all lanes of all blocks by one symbol per step.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from reelbook.llm.arrays import lengths_to_offsets

LANES = 4

# Metadata needed to decode and verify a block, given the frequency table and the block's words.
CHECKPOINT_DTYPE = np.dtype(
    [
        ("n_symbols", "<u4"),
        ("n_words", "<u4"),
        ("crc32", "<u4"),
        ("states", "<u8", LANES),
    ]
)

_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_MIN_PRECISION = 12


@dataclass(frozen=True, eq=False)
class FrequencyTable:
    """Symbol frequencies, normalized to a total of ``2 ** precision`` slots."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize counts to sum to a power of two, with at least one slot per observed symbol."""
        is_observed = counts > 0
        n_observed = int(is_observed.sum())
        n_slots = 1 << max(_MIN_PRECISION, (16 * n_observed).bit_length())
        frequencies = is_observed + (
            counts / counts.sum() * (n_slots - n_observed)
        ).astype(np.int64)
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @cached_property
    def precision(self) -> np.uint64:
        """The number of bits in a slot index."""
        return np.uint64(int(self.frequencies.sum()).bit_length() - 1)

    @cached_property
    def first_slots(self) -> np.ndarray:
        """The first slot of each symbol (its exclusive cumulative frequency)."""
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def slot_symbols(self) -> np.ndarray:
        """The slot-to-symbol lookup table."""
        symbols = np.arange(len(self.frequencies), dtype=np.uint32)
        return np.repeat(symbols, self.frequencies.astype(np.int64))


def encode(
    table: FrequencyTable, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode consecutive blocks of the given ``lengths`` and return their checkpoints and words."""
    lanes = _Lanes(lengths)
    states = np.full(len(lanes.first_symbol), _STATE_LOWER_BOUND)
    # Index each word by the symbol after which the decoder reads it, which gives stream order.
    words = np.empty(len(symbols), np.uint32)
    has_word = np.zeros(len(symbols), bool)
    for step in reversed(range(len(lanes.active))):
        positions = lanes.places(step)
        state = states[: len(positions)]
        symbol = symbols.take(positions)
        frequency = table.frequencies.take(symbol)
        if not frequency.all():
            raise ValueError("a symbol is missing from the frequency table")
        renorm_indices = np.flatnonzero(
            state >> (np.uint64(63) - table.precision) >= frequency
        )
        words[positions[renorm_indices]] = state[renorm_indices]
        has_word[positions[renorm_indices]] = True
        state[renorm_indices] >>= _WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (
            (quotient << table.precision) + remainder + table.first_slots.take(symbol)
        )

    word_positions = np.flatnonzero(has_word)
    checkpoints = np.zeros(len(lengths), CHECKPOINT_DTYPE)
    checkpoints["n_symbols"] = lengths
    checkpoints["n_words"] = np.diff(np.searchsorted(word_positions, lanes.offsets))
    checkpoints["crc32"] = _checksums(symbols, lanes.offsets)
    checkpoints["states"][lanes.block, lanes.lane] = states
    return checkpoints, words[word_positions]


def decode(
    table: FrequencyTable, checkpoints: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Decode consecutive blocks into symbols. Raises ``ValueError`` on a checksum mismatch."""
    lanes = _Lanes(checkpoints["n_symbols"].astype(np.int64))
    states = checkpoints["states"][lanes.block, lanes.lane]
    cursors = lengths_to_offsets(checkpoints["n_words"])[:-1]
    # Corrupt input may cause reads past the end of the stream; the checksum below catches that.
    words = np.append(words, np.uint32(0))
    symbols = np.empty(lanes.offsets[-1], np.uint32)
    slot_mask = (np.uint64(1) << table.precision) - np.uint64(1)
    for step in range(len(lanes.active)):
        positions = lanes.places(step)
        state = states[: len(positions)]
        slot = state & slot_mask
        symbols[positions] = symbol = table.slot_symbols.take(slot.view(np.int64))
        state >>= table.precision
        state *= table.frequencies.take(symbol)
        state += slot - table.first_slots.take(symbol)
        renorm_indices = np.flatnonzero(state < _STATE_LOWER_BOUND)
        renorm_lanes = lanes.lane[renorm_indices]
        for lane in range(LANES):
            refill_indices = renorm_indices[renorm_lanes == lane]
            block = lanes.block[refill_indices]
            word = words.take(cursors[block], mode="clip")
            state[refill_indices] = state[refill_indices] << _WORD_BITS | word
            cursors[block] += 1
    if _checksums(symbols, lanes.offsets) != checkpoints["crc32"].tolist():
        raise ValueError("a block of tokens doesn't match its checksum")
    return symbols


class _Lanes:
    """The lanes of all blocks, sorted longest first so that active lanes always form a prefix."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.offsets = lengths_to_offsets(lengths)
        lane_lengths = (
            (lengths[:, None] - np.arange(LANES) + LANES - 1) // LANES
        ).ravel()
        order = np.argsort(-lane_lengths, kind="stable")
        self.block, self.lane = np.divmod(order, LANES)
        self.first_symbol = self.offsets[self.block] + self.lane
        self.active = np.searchsorted(
            -lane_lengths[order], -np.arange(lane_lengths.max(initial=0))
        )

    def places(self, step: int) -> np.ndarray:
        return self.first_symbol[: self.active[step]] + step * LANES


def _checksums(symbols: np.ndarray, offsets: np.ndarray) -> list[int]:
    symbols, bounds = np.ascontiguousarray(symbols, "<u4"), offsets.tolist()
    return [zlib.crc32(symbols[start:stop]) for start, stop in zip(bounds, bounds[1:])]
