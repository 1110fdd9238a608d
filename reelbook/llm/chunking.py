"""Content-defined chunking, and merging of per-chunk encodings across chunk boundaries."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# The rolling hash at a position is a multiplicative hash of the eight bytes before it.
_WINDOW_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ID_BYTES = 4
_WORD_END = re.compile(rb"\S(?=\s)")

Encoder = Callable[[list[bytes]], list[bytes]]


@dataclass(frozen=True)
class Chunker:
    """Splits text where the rolling hash is low, so a passage gets the same chunks at any offset.

    Chunks average about ``mean_bytes``, and all but a text's last have at least ``min_bytes``.
    Boundaries never split a character, but may split a word.
    """

    min_bytes: int = 128
    mean_bytes: int = 640

    def __post_init__(self) -> None:
        if not 0 < self.min_bytes < self.mean_bytes:
            raise ValueError("min_bytes must be positive and below mean_bytes")

    def split(self, text: bytes) -> list[bytes]:
        """Split UTF-8 text into chunks; an empty text yields one empty chunk."""
        if len(text) <= max(self.min_bytes, _WINDOW_BYTES):
            return [text]
        windows = np.ndarray(len(text) - _WINDOW_BYTES, "<u8", text, strides=1)
        is_low = windows * _HASH_MULTIPLIER <= (2**64 - 1) // (
            self.mean_bytes - self.min_bytes
        )
        chunks, start = [], 0
        for boundary in (is_low.nonzero()[0] + _WINDOW_BYTES).tolist():
            if boundary - start >= self.min_bytes and text[boundary] & 0xC0 != 0x80:
                chunks.append(text[start:boundary])
                start = boundary
        return [*chunks, text[start:]]


def merge_chunk_encodings(
    chunks: Sequence[list[bytes]], encodings: Sequence[list[bytes]], encode: Encoder
) -> list[bytes]:
    """Merge the ``encodings`` of each text's ``chunks`` into packed token ids for the full text.

    A chunk's ids may be wrong near its ends, so a window of whole words around each boundary is
    re-encoded. If a window and a chunk disagree on their overlapping tokens, the text is retried
    with double the margin, until a single window covers the entire text if necessary.
    """
    merged: list[bytes | None] = [
        ids[0] if len(ids) == 1 else None for ids in encodings
    ]
    margin = 1
    while pending := [index for index, ids in enumerate(merged) if ids is None]:
        repairs = [_BoundaryRepair(chunks[index], margin) for index in pending]
        pieces = [piece for repair in repairs for piece in repair.pieces()]
        ids_by_piece = dict(zip(pieces, encode(pieces)))
        for index, repair in zip(pending, repairs):
            merged[index] = repair.splice(encodings[index], ids_by_piece)
        margin *= 2
    return merged


class _BoundaryRepair:
    """Splits a text into chunk cores, whose ids are reused, and boundary windows to re-encode.

    A core is a chunk minus the split word and ``margin`` more words at each internal boundary. A
    chunk with too few words has no core and falls entirely within a window.
    """

    def __init__(self, chunks: list[bytes], margin: int) -> None:
        self._cores: list[tuple[int, bytes, bytes]] = []
        self._windows: list[bytes] = []
        text = b"".join(chunks)
        last = len(chunks) - 1
        window_start = 0
        for index, offset in enumerate(accumulate(map(len, chunks[:-1]), initial=0)):
            chunk = chunks[index]
            start = _offset_after_first_words(chunk, margin + 1) if index else 0
            stop = (
                _offset_before_last_words(chunk, margin + 1)
                if index < last
                else len(chunk)
            )
            if start < stop:
                self._windows.append(text[window_start : offset + start])
                self._cores.append((index, chunk[:start], chunk[stop:]))
                window_start = offset + stop
        self._windows.append(text[window_start:])

    def pieces(self) -> list[bytes]:
        """Return the text fragments that must be encoded before calling ``splice``."""
        return [*self._windows, *(end for _, *ends in self._cores for end in ends)]

    def splice(
        self, encodings: list[bytes], ids_by_piece: dict[bytes, bytes]
    ) -> bytes | None:
        """Return the token ids of the full text, or None if any window disagrees with its chunks.

        They agree if the chunk has a token boundary at the window's edge and both have the same
        token next to that edge. Every pair of adjacent tokens then occurs together in some
        encoding, and in BPE only the encoding of the full text has that property.
        """
        window_ids = [ids_by_piece[window] for window in self._windows]
        parts = [window_ids[0]]
        for (index, head, tail), before, after in zip(
            self._cores, window_ids, window_ids[1:]
        ):
            ids = encodings[index]
            head_ids = ids_by_piece[head]
            tail_ids = ids_by_piece[tail]
            if not (
                len(head_ids) + len(tail_ids) <= len(ids)
                and ids.startswith(head_ids)
                and ids.endswith(tail_ids)
                and before.endswith(head_ids[-_ID_BYTES:])
                and after.startswith(tail_ids[:_ID_BYTES])
            ):
                return None
            parts += [ids[len(head_ids) : len(ids) - len(tail_ids)], after]
        return b"".join(parts)


def _offset_after_first_words(chunk: bytes, count: int) -> int:
    """Return the end offset of the first ``count`` words, or the chunk length if none follow."""
    position = 0
    for _ in range(count):
        if not (word_end := _WORD_END.search(chunk, position)):
            return len(chunk)
        position = word_end.end()
    return position


def _offset_before_last_words(chunk: bytes, count: int) -> int:
    """Return the end offset of the word before the last ``count`` words, or 0 if there is none."""
    parts = chunk.rsplit(None, count)
    return len(parts[0]) if len(parts) > count else 0
