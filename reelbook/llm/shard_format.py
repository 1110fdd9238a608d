"""The file format of a token shard. All numbers are little-endian.

    words        the 32-bit rANS words of every block, in order
    frequencies  32 bits per token id: the frequency table shared by all shards of a corpus
    documents    per document: its id, a validity flag for the id, and its block count
    checkpoints  per block: its token count, word count, CRC-32 and rANS lane states
    trailer      the lengths of the four parts, the CRC-32 of the last three, and a magic number

Blocks never span documents, so any contiguous range of documents can be decoded independently.
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from reelbook.llm import rans
from reelbook.llm.arrays import lengths_to_offsets, pack

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_blocks", "<u4")])

_WORD_DTYPE = np.dtype("<u4")
_FOOTER_DTYPES = (_WORD_DTYPE, DOCUMENT_DTYPE, rans.CHECKPOINT_DTYPE)
_TRAILER = struct.Struct("<QQQQI8s")
_MAGIC = b"RANSTOK1"


class ShardWriter:
    """Appends encoded documents to a stream; ``finish`` writes the footer."""

    def __init__(self, stream: BinaryIO, table: rans.FrequencyTable) -> None:
        self._stream = stream
        self._table = table
        self._documents = [np.empty(0, DOCUMENT_DTYPE)]
        self._checkpoints = [np.empty(0, rans.CHECKPOINT_DTYPE)]
        self.n_documents = 0
        self.n_tokens = 0

    def add(
        self,
        doc_ids: pa.Array,
        n_blocks: np.ndarray,
        checkpoints: np.ndarray,
        words: np.ndarray,
    ) -> None:
        """Append documents, given the checkpoints and rANS words of all their blocks."""
        documents = np.empty(len(doc_ids), DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
        documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents["n_blocks"] = n_blocks
        self._stream.write(words.astype(_WORD_DTYPE).tobytes())
        self._documents.append(documents)
        self._checkpoints.append(checkpoints.copy())
        self.n_documents += len(documents)
        self.n_tokens += int(checkpoints["n_symbols"].sum())

    def finish(self) -> None:
        """Write the footer. No documents may be added afterwards."""
        checkpoints = np.concatenate(self._checkpoints)
        frequencies = self._table.frequencies.astype(_WORD_DTYPE)
        parts = [frequencies, np.concatenate(self._documents), checkpoints]
        footer = b"".join(part.tobytes() for part in parts)
        lengths = [int(checkpoints["n_words"].sum()), *map(len, parts)]
        self._stream.write(footer + _TRAILER.pack(*lengths, zlib.crc32(footer), _MAGIC))


class ShardReader:
    """Decodes any contiguous range of documents from a shard."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        frequencies, documents, self._checkpoints = _read_footer(file)
        self._table = rans.FrequencyTable(frequencies.astype(np.uint64))
        self._first_block = lengths_to_offsets(documents["n_blocks"])
        self._first_word = lengths_to_offsets(self._checkpoints["n_words"])[
            self._first_block
        ]
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.token_offsets = lengths_to_offsets(self._checkpoints["n_symbols"])[
            self._first_block
        ]

    def packed_ids(self, start: int, stop: int) -> pa.Array:
        """Return the packed token ids of the documents in the index range ``[start, stop)``."""
        begin, end = (
            int(self._first_word[i]) * _WORD_DTYPE.itemsize for i in (start, stop)
        )
        words = np.frombuffer(self._file.read_at(end - begin, begin), _WORD_DTYPE)
        checkpoints = self._checkpoints[
            self._first_block[start] : self._first_block[stop]
        ]
        offsets = self.token_offsets[start : stop + 1] - self.token_offsets[start]
        return pack(rans.decode(self._table, checkpoints, words), offsets)


def _read_footer(file: pa.NativeFile) -> list[np.ndarray]:
    trailer_offset = max(file.size() - _TRAILER.size, 0)
    trailer = file.read_at(_TRAILER.size, trailer_offset).ljust(_TRAILER.size, b"\0")
    n_words, *lengths, checksum, magic = _TRAILER.unpack(trailer)
    footer_offset = n_words * _WORD_DTYPE.itemsize
    if magic != _MAGIC or footer_offset > trailer_offset:
        raise ValueError("not a whole token shard")
    footer = file.read_at(trailer_offset - footer_offset, footer_offset)
    if zlib.crc32(footer) != checksum:
        raise ValueError("the footer doesn't match its checksum")
    offsets = lengths_to_offsets(
        [n * dtype.itemsize for n, dtype in zip(lengths, _FOOTER_DTYPES)]
    )
    return [
        np.frombuffer(footer, *layout)
        for layout in zip(_FOOTER_DTYPES, lengths, offsets)
    ]
