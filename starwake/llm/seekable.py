"""Read and write the Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard reader can decompress these files sequentially. The seek table lists frame sizes to allow random access.
"""

import posixpath
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate

import xxhash
import zstandard

from starwake.sources.transfer import resolve_filesystem

# Seek table: frame header, one entry per frame (compressed size, size, checksum), footer (frame count, flags, magic).
_TABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class BundleWriter:
    """Streams frames to a hidden temporary file in ``output_dir`` and renames it only once it is complete."""

    def __init__(self, output_dir: str, level: int):
        self._system, self._folder = resolve_filesystem(output_dir)
        self._system.create_dir(self._folder)
        self._draft = posixpath.join(self._folder, f".{uuid.uuid4().hex}.draft")
        self._stream = self._system.open_output_stream(self._draft, compression=None)
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._digest = xxhash.xxh3_128()
        self._entries: list[bytes] = []
        self.size = 0

    def add_frame(self, content: bytes) -> int:
        """Write ``content`` as an independently compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self.size += self._stream.write(frame)
        self._digest.update(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self, prefix: str, suffix: str) -> str:
        """Append the seek table and return the final file name. It uses a content hash, so retries are idempotent."""
        table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        with self._stream:
            self._stream.write(
                struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(table)) + table
            )
        name = f"{prefix}{self._digest.hexdigest()}{suffix}"
        self._system.move(self._draft, posixpath.join(self._folder, name))
        return name


def read_frames(uri: str, frame_indices: Iterable[int]) -> Iterator[bytes]:
    """Yield the requested frames decompressed, reading only them and the seek table. Corrupt data raises an error."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        table_end = file.size() - struct.calcsize(_FOOTER)
        frame_count, flags, magic = struct.unpack(
            _FOOTER, file.read_at(struct.calcsize(_FOOTER), table_end)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError(f"{uri} does not end in a seek table")
        table_size = frame_count * struct.calcsize(_ENTRY)
        entries = list(
            struct.iter_unpack(_ENTRY, file.read_at(table_size, table_end - table_size))
        )
        offsets = [0, *accumulate(entry[0] for entry in entries)]
        decompressor = zstandard.ZstdDecompressor()
        for frame_index in frame_indices:
            compressed_size, size, checksum = entries[frame_index]
            content = decompressor.decompress(
                file.read_at(compressed_size, offsets[frame_index])
            )
            if (len(content), _checksum(content)) != (size, checksum):
                raise ValueError(f"frame {frame_index} of {uri} is damaged")
            yield content
