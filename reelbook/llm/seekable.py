"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can read the file as a single stream.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers, flag and layouts defined by the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_FRAME_HEADER = struct.Struct("<II")  # magic, payload size
_ENTRY = struct.Struct("<III")  # compressed size, decompressed size, checksum
_FOOTER = struct.Struct("<IBI")  # number of frames, flags, magic


class SeekableWriter:
    """Writes frames to a stream; ``finish`` appends the seek table."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []
        self.size = 0

    def add_frame(self, content: bytes) -> int:
        """Write ``content`` as an independently compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self.size += len(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content), _checksum(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table. No frames may be added afterwards."""
        footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        table = b"".join([*self._entries, footer])
        self._stream.write(_FRAME_HEADER.pack(_SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = max(file.size() - _FOOTER.size, 0)
        footer = file.read_at(_FOOTER.size, footer_offset).ljust(_FOOTER.size, b"\0")
        n_frames, flags, magic = _FOOTER.unpack(footer)
        table_size = n_frames * _ENTRY.size
        if (
            magic != _SEEKABLE_MAGIC
            or flags != _CHECKSUM_FLAG
            or table_size > footer_offset
        ):
            raise ValueError("the file doesn't end in a seek table with checksums")
        self._entries = list(
            _ENTRY.iter_unpack(file.read_at(table_size, footer_offset - table_size))
        )
        self._offsets = [0, *accumulate(entry[0] for entry in self._entries)]
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Decompress, verify and return one frame without reading any others."""
        compressed_size, decompressed_size, checksum = self._entries[index]
        compressed = self._file.read_at(compressed_size, self._offsets[index])
        try:
            content = self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if len(content) != decompressed_size or _checksum(content) != checksum:
            raise ValueError(f"frame {index} is damaged")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
