"""Read and write shards of token IDs in the Zstandard seekable format.

    frame of document 0 | frame of document 1 | ... | directory | seek table

Each document is an independent frame. The seek table lists each frame's compressed size,
decompressed size and checksum, so a reader decompresses only the documents it needs. The directory
stores the token ID width in bytes and the document IDs. The directory and seek table are skippable
frames, so plain `zstd -d` outputs only the token IDs. All numbers are little-endian.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and flags defined by the file format.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = "<II"
_DIRECTORY_HEADER = "<I"
_FOOTER = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DIRECTORY_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptShardError(ValueError):
    """Raised when a shard is truncated or fails checksum validation."""


def write_shard(
    file: BinaryIO, documents: Iterable[tuple[int | None, np.ndarray]], id_bytes: int
) -> list[tuple[int | None, int]]:
    """Write (`doc_id`, token IDs) pairs to a shard and return (`doc_id`, token count) pairs."""
    compressor = zstandard.ZstdCompressor()
    token_counts, entries = [], []
    for doc_id, token_ids in documents:
        payload = token_ids.astype(f"<u{id_bytes}").tobytes()
        entries.append(
            (file.write(compressor.compress(payload)), len(payload), _checksum(payload))
        )
        token_counts.append((doc_id, len(token_ids)))

    doc_ids = np.array(
        [(doc_id or 0, doc_id is None) for doc_id, _ in token_counts],
        _DIRECTORY_ENTRY_DTYPE,
    )
    directory = bytes([id_bytes]) + doc_ids.tobytes()
    directory = struct.pack(_DIRECTORY_HEADER, _checksum(directory)) + directory
    entries.append(
        (
            file.write(_pack_skippable_frame(_DIRECTORY_MAGIC, directory)),
            0,
            _checksum(b""),
        )
    )
    footer = struct.pack(_FOOTER, len(entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
    file.write(
        _pack_skippable_frame(
            _SEEK_TABLE_MAGIC, np.array(entries, _SEEK_ENTRY_DTYPE).tobytes() + footer
        )
    )
    return token_counts


class ShardReader:
    """Random-access shard reader. `doc_ids` and `starts` (token offsets) are indexed by frame."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._read_seek_table()
        self._offsets = _start_offsets(self._entries["stored"])

        directory = self._stored(len(self._entries) - 1)[
            struct.calcsize(_SKIPPABLE_HEADER) :
        ]
        (checksum,) = struct.unpack_from(_DIRECTORY_HEADER, directory)
        directory = directory[struct.calcsize(_DIRECTORY_HEADER) :]
        if checksum != _checksum(directory):
            raise CorruptShardError("The directory does not match its checksum.")
        self._id_bytes = directory[0]
        directory_entries = np.frombuffer(
            directory[1:], _DIRECTORY_ENTRY_DTYPE
        ).tolist()
        self.doc_ids = [
            None if is_null else doc_id for doc_id, is_null in directory_entries
        ]
        self.starts = _start_offsets(self._entries["plain"][:-1]) // self._id_bytes

    def token_ids(self, frame_index: int) -> np.ndarray:
        """Read, decompress and validate a single frame, and return its token IDs."""
        try:
            payload = self._decompressor.decompress(self._stored(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"Frame {frame_index} cannot be decompressed."
            ) from error
        entry = self._entries[frame_index]
        if (len(payload), _checksum(payload)) != (entry["plain"], entry["checksum"]):
            raise CorruptShardError(f"Frame {frame_index} does not match its checksum.")
        return np.frombuffer(payload, f"<u{self._id_bytes}")

    def _stored(self, frame_index: int) -> bytes:
        return self._read(
            int(self._offsets[frame_index]), int(self._entries[frame_index]["stored"])
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptShardError("The file is cut short.")
        self._file.seek(offset)
        return self._file.read(size)

    def _read_seek_table(self) -> np.ndarray:
        footer_size = struct.calcsize(_FOOTER)
        table_end = self._file.seek(0, 2) - footer_size
        n_frames, *signature = struct.unpack(
            _FOOTER, self._read(table_end, footer_size)
        )
        if signature != [_CHECKSUM_FLAG, _SEEKABLE_MAGIC]:
            raise CorruptShardError("The file does not end in a seek table.")
        size = n_frames * _SEEK_ENTRY_DTYPE.itemsize
        entries = np.frombuffer(self._read(table_end - size, size), _SEEK_ENTRY_DTYPE)
        if entries["stored"].sum() != table_end - size - struct.calcsize(
            _SKIPPABLE_HEADER
        ):
            raise CorruptShardError("The seek table does not match the file's size.")
        return entries


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes, dtype=np.int64) - sizes
