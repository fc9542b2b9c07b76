"""Executor-side reader and writer for the seekable Zstandard format.

A bundle is a sequence of independent frames followed by a seek table, a skippable frame listing
their sizes. Any Zstandard reader can stream it; readers that support the seek table also get
random access to individual frames.
"""

import hashlib
import struct
import uuid
from itertools import accumulate

import zstandard
from pyarrow.fs import FileSystem

# Format magic numbers, and struct layouts for the seek table header, entries and footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class BundleWriter:
    """Writes a bundle via a hidden temporary file, so failed tasks never expose partial output."""

    def __init__(self, folder_uri: str, level: int):
        self._files, self._folder = FileSystem.from_uri(folder_uri)
        self._files.create_dir(self._folder)
        self._pending = f"{self._folder}/.pending-{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(self._pending, compression=None)
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._digest = hashlib.sha256()
        self._entries: list[bytes] = []

    @property
    def size(self) -> int:
        return self._stream.tell()

    def add_frame(self, content: bytes) -> int:
        """Append ``content`` as a compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._digest.update(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self, prefix: str, suffix: str) -> str:
        """Append the seek table, commit the file and return its name.

        The name is derived from a content hash, so task retries are idempotent.
        """
        footer = struct.pack(_FOOTER, len(self._entries), 0, SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        self._stream.close()
        filename = f"{prefix}-{self._digest.hexdigest()[:16]}{suffix}"
        self._files.move(self._pending, f"{self._folder}/{filename}")
        return filename


class BundleReader:
    """Reads frames from a bundle by index."""

    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        self._file = fs.open_input_file(path)
        footer_size = struct.calcsize(_FOOTER)
        footer_start = max(self._file.size() - footer_size, 0)
        footer = self._file.read_at(footer_size, footer_start)
        num_frames, flags, magic = struct.unpack(_FOOTER, footer.rjust(footer_size))
        if flags or magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} does not end in a plain seek table")
        table_size = num_frames * struct.calcsize(_ENTRY)
        seek_table = self._file.read_at(table_size, footer_start - table_size)
        self._starts = [
            0,
            *accumulate(size for size, _ in struct.iter_unpack(_ENTRY, seek_table)),
        ]
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))

    def close(self) -> None:
        self._file.close()
