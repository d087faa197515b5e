"""Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can decompress the whole file. The seek table lists the frame sizes, which allows
random access to individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and seek table layout (header, entry, footer) from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. A record never spans frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int, level: int = 3):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the decompressed frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._frame:
            self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join([*self._entries, footer])
        self._stream.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._stream.write(compressed)
        self._entries.append(struct.pack(_ENTRY, len(compressed), len(self._frame)))
        self._frame = bytearray()


class SeekableReader:
    """Reads individual frames from a file using its seek table."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        end = file.size() - struct.calcsize(_FOOTER)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(file.size() - end, end)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a seek table.")
        stride = struct.calcsize(_ENTRY) + (4 if flags & _CHECKSUM_FLAG else 0)
        table = file.read_at(num_frames * stride, end - num_frames * stride)
        self._sizes = [
            struct.unpack_from(_ENTRY, table, offset)
            for offset in range(0, len(table), stride)
        ]
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in self._sizes),
        ]

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size = self._sizes[index]
        data = self._file.read_at(compressed_size, self._starts[index])
        return zstandard.ZstdDecompressor().decompress(
            data, max_output_size=decompressed_size
        )
