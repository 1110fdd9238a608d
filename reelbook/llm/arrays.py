"""NumPy helpers for variable-length sequences stored as a flat array plus offsets."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa

TOKEN_ID_DTYPE = np.dtype("<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def unpack(
    packed: pa.Array, dtype: np.dtype = TOKEN_ID_DTYPE
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of values and the row offsets."""
    packed = packed.cast(pa.large_binary())
    _, offsets_buffer, data = packed.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(packed) + 1, 8 * packed.offset
    )
    offsets = (byte_offsets - byte_offsets[0]) // dtype.itemsize
    return np.frombuffer(data or b"", dtype, offsets[-1], byte_offsets[0]), offsets


def pack(
    values: np.ndarray, offsets: np.ndarray, dtype: np.dtype = TOKEN_ID_DTYPE
) -> pa.Array:
    """Pack flat values and row offsets into a binary column; the inverse of ``unpack``."""
    byte_offsets = dtype.itemsize * offsets.astype(np.int64)
    data = np.ascontiguousarray(values, dtype).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class CharacterLookupTable:
    """Maps each character of a text to an integer, caching ``rule`` results by code point."""

    def __init__(self, rule: Callable[[str], int]) -> None:
        self._rule = rule
        self._numbers: np.ndarray | None = None

    def __call__(self, text: str) -> np.ndarray:
        if self._numbers is None:
            self._numbers = np.full(sys.maxunicode + 1, -1, np.int32)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        values = self._numbers.take(code_points)
        if values.min(initial=0) < 0:
            for code_point in np.unique(code_points[values < 0]).tolist():
                self._numbers[code_point] = self._rule(chr(code_point))
            values = self._numbers.take(code_points)
        return values
