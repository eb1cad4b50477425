"""Read and write token files in the Zstandard seekable format.

A file contains one independent frame per document, a skippable frame listing the document ids, and
the standard seek table with each frame's compressed size, uncompressed size and checksum. Any zstd
tool can decompress a whole file to raw token ids; `SeekableFile` decompresses individual frames.
"""

import struct
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and layouts of the seekable format. The directory frame is specific to this library.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_DIRECTORY_MAGIC = 0x184D2A50
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DIRECTORY_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


def write_seekable(
    file: BinaryIO,
    documents: Sequence[tuple[int | None, bytes]],
    id_bytes: int,
    level: int = 3,
) -> None:
    """Write `(doc_id, token_ids)` pairs to a seekable file, with `id_bytes` bytes per token id."""
    compressor = zstandard.ZstdCompressor(level)
    seek_entries = []
    for _, token_ids in documents:
        frame = compressor.compress(token_ids)
        file.write(frame)
        seek_entries.append((len(frame), len(token_ids), _checksum(token_ids)))
    directory_entries = np.array(
        [(doc_id or 0, doc_id is None) for doc_id, _ in documents], _DIRECTORY_ENTRY
    )
    directory = _pack_skippable_frame(
        _DIRECTORY_MAGIC, bytes([id_bytes]) + directory_entries.tobytes()
    )
    seek_entries.append((len(directory), 0, _checksum(b"")))
    footer = _FOOTER.pack(len(seek_entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
    file.write(directory)
    file.write(
        _pack_skippable_frame(
            _SEEK_TABLE_MAGIC, np.array(seek_entries, _SEEK_ENTRY).tobytes() + footer
        )
    )


class SeekableFile:
    """A random-access token file reader that exposes per-frame `doc_ids` and `n_tokens`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = max(0, file.size() - _FOOTER.size)
        footer = file.read_at(_FOOTER.size, table_end).ljust(_FOOTER.size)
        n_frames, flags, magic = _FOOTER.unpack(footer)
        table_start = table_end - n_frames * _SEEK_ENTRY.itemsize
        if (
            magic != _FOOTER_MAGIC
            or flags != _HAS_CHECKSUMS
            or not 0 < table_start < table_end
        ):
            raise ValueError("The token file does not end in a seek table")
        self._table = np.frombuffer(
            file.read_at(table_end - table_start, table_start), _SEEK_ENTRY
        )
        self._ends = np.cumsum(self._table["compressed"], dtype=np.int64)
        if self._ends[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise ValueError("The seek table does not match the size of the token file")
        directory = self._frame(n_frames - 1)[_SKIPPABLE_HEADER.size :]
        directory_entries = np.frombuffer(directory, _DIRECTORY_ENTRY, offset=1)
        self.id_bytes = directory[0]
        self.doc_ids = pa.array(
            directory_entries["doc_id"].copy(), mask=directory_entries["is_null"].copy()
        )
        self.n_tokens = self._table["plain"][:-1].astype(np.int64) // self.id_bytes

    def read(self, frame_index: int) -> np.ndarray:
        """Return a frame's token ids. Raise `ValueError` if decompression or the checksum fails."""
        try:
            token_ids = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise ValueError(
                f"Frame {frame_index} of the token file is damaged"
            ) from error
        if _checksum(token_ids) != self._table["checksum"][frame_index]:
            raise ValueError(f"Frame {frame_index} of the token file is damaged")
        return np.frombuffer(token_ids, f"<u{self.id_bytes}")

    def _frame(self, frame_index: int) -> bytes:
        size = int(self._table["compressed"][frame_index])
        return self._file.read_at(size, int(self._ends[frame_index]) - size)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content
