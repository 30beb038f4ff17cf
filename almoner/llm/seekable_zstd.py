"""Read and write the seekable Zstandard format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can read these files sequentially. The seek table stores each frame's size to allow random access.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# The magic numbers and record layouts of the format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
SKIPPABLE_HEADER = struct.Struct("<II")
TABLE_ENTRY = struct.Struct("<II")
FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._entries: list[bytes] = []
        self._open_frame = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(
            SKIPPABLE_HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._open_frame:
            compressed = self._compressor.compress(self._open_frame)
            self._stream.write(compressed)
            self._entries.append(
                TABLE_ENTRY.pack(len(compressed), len(self._open_frame))
            )
            self._open_frame.clear()


class SeekableReader:
    """Reads individual frames from a file written by ``SeekableWriter``. Raises ``ValueError`` if it is truncated."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        size = stream.seek(0, 2)
        if size < SKIPPABLE_HEADER.size + FOOTER.size:
            raise ValueError("The file is too short to hold a seek table.")
        num_frames, descriptor, magic = FOOTER.unpack(
            self._read(size - FOOTER.size, size)
        )
        table_start = size - FOOTER.size - num_frames * TABLE_ENTRY.size
        if magic != SEEKABLE_MAGIC or descriptor or table_start < SKIPPABLE_HEADER.size:
            raise ValueError("The file does not end with a seek table.")
        entries = TABLE_ENTRY.iter_unpack(self._read(table_start, size - FOOTER.size))
        self._offsets = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        return zstandard.decompress(
            self._read(self._offsets[index], self._offsets[index + 1])
        )

    def _read(self, start: int, end: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(end - start)
