"""Read and write token shards in the Zstandard seekable format, with one frame per document.

File layout, in order (all values are little-endian):

1. an independent frame of token ids for each document;
2. a skippable frame with the number of bytes per token id and each document's id;
3. a skippable frame with the seek table: the sizes and checksum of each preceding frame, then a footer.

A reader locates the seek table from the end of the file, then reads only the frames it needs. Any
Zstandard tool can decompress the whole file to the raw stream of token ids.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers from the seekable format, plus an unused skippable-frame magic number for the document index.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
INDEX_MAGIC = 0x184D2A50
CHECKSUM_FLAG = 0x80

SKIPPABLE_HEADER_FORMAT = "<II"
FOOTER_FORMAT = "<IBI"
SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]
)
INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?")])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


class ShardWriter:
    """Streaming shard writer. Only the seek table and document index are held in memory."""

    def __init__(self, file: BinaryIO, id_bytes: int):
        self._file = file
        self._id_bytes = id_bytes
        self._compressor = zstandard.ZstdCompressor()
        self._table: list[tuple[int, int, int]] = []
        self._index: list[tuple[int, bool]] = []

    def add(self, doc_id: int | None, packed_ids: bytes) -> None:
        self._write_frame(self._compressor.compress(packed_ids), packed_ids)
        self._index.append((doc_id or 0, doc_id is not None))

    def finish(self) -> None:
        index_bytes = (
            bytes([self._id_bytes]) + np.array(self._index, INDEX_ENTRY_DTYPE).tobytes()
        )
        self._write_frame(
            _build_skippable_frame(
                INDEX_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(index_bytes),
            ),
            b"",
        )
        footer = struct.pack(
            FOOTER_FORMAT, len(self._table), CHECKSUM_FLAG, FOOTER_MAGIC
        )
        self._file.write(
            _build_skippable_frame(
                SEEK_TABLE_MAGIC,
                np.array(self._table, SEEK_ENTRY_DTYPE).tobytes() + footer,
            )
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._file.write(frame)
        self._table.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class ShardReader:
    """Random-access shard reader. ``doc_ids`` and ``starts`` hold each document's id and starting token offset."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_size = struct.calcsize(FOOTER_FORMAT)
        header_size = struct.calcsize(SKIPPABLE_HEADER_FORMAT)
        footer_offset = file.seek(0, 2) - footer_size
        n_frames, flags, magic = struct.unpack(
            FOOTER_FORMAT, self._read(footer_offset, footer_size)
        )
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC):
            raise ValueError("the shard does not end in a seek table")
        table_size = n_frames * SEEK_ENTRY_DTYPE.itemsize
        self._table = np.frombuffer(
            self._read(footer_offset - table_size, table_size), SEEK_ENTRY_DTYPE
        )
        self._offsets = np.append(0, self._table["compressed"].cumsum(dtype=np.int64))
        self._decompressor = zstandard.ZstdDecompressor()

        index_bytes = self._decompress(self._frame(n_frames - 1)[header_size:])
        self._id_type = np.dtype(f"<u{index_bytes[0]}")
        entries = np.frombuffer(index_bytes, INDEX_ENTRY_DTYPE, offset=1).tolist()
        self.doc_ids = [doc_id if has_id else None for doc_id, has_id in entries]
        self.starts = (
            np.append(0, self._table["plain"].cumsum(dtype=np.int64))
            // self._id_type.itemsize
        )

    def token_ids(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at ``doc_index``. Raise ValueError if its frame is corrupt."""
        uncompressed = self._decompress(self._frame(doc_index))
        if _checksum(uncompressed) != self._table["checksum"][doc_index]:
            raise ValueError(f"frame {doc_index} of the shard fails its checksum")
        return np.frombuffer(uncompressed, self._id_type)

    def _frame(self, frame_index: int) -> bytes:
        return self._read(
            int(self._offsets[frame_index]), int(self._table["compressed"][frame_index])
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise ValueError("the shard is cut short")
        self._file.seek(offset)
        return self._file.read(size)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise ValueError("a frame of the shard is damaged") from error
