"""A file format for token ids: fixed-size blocks transposed into compressed bit or byte planes.

Plane i of a block holds bit i, or byte i, of each id and is stored as one zstandard frame.
High-order planes have low entropy, so they compress far better separately. A file consists of

1. the chunks: each block's planes, least significant first; only the last block may be partial;
2. the chunk index: for each chunk, its offset (8 bytes), the CRC-32 of its ids as 32-bit integers
   (4 bytes) and the compressed size of each plane (4 bytes each);
3. the trailer: the number of ids (8 bytes), ids per block (4), bits per plane (2), planes (2) and
   the 8 bytes of ``MAGIC``.

All numbers are unsigned and little-endian. The format supports random access to any range of ids.
"""

import math
import struct
import zlib
from dataclasses import astuple, dataclass
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"IDPLANE1"

_TRAILER = struct.Struct("<QIHH8s")
_ID = np.dtype("<u4")


@dataclass(frozen=True)
class Layout:
    block_ids: int
    plane_bits: int
    planes: int

    @classmethod
    def for_ids_up_to(cls, max_id: int, block_ids: int, plane_bits: int) -> "Layout":
        if plane_bits not in (1, 8) or block_ids < 1:
            raise ValueError("planes hold 1 or 8 bits, and blocks at least one id")
        return cls(
            block_ids, plane_bits, max(1, math.ceil(max_id.bit_length() / plane_bits))
        )

    @property
    def index_entry(self) -> np.dtype:
        return np.dtype(
            [("offset", "<u8"), ("crc32", "<u4"), ("sizes", "<u4", (self.planes,))]
        )

    def plane(self, ids: np.ndarray, plane_index: int) -> bytes:
        low_bytes = (ids >> plane_index * self.plane_bits).astype(np.uint8)
        return (
            np.packbits(low_bytes & 1, bitorder="little")
            if self.plane_bits == 1
            else low_bytes
        ).tobytes()

    def ids(self, planes: list[bytes], count: int) -> np.ndarray:
        ids = np.zeros(count, _ID)
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=count, bitorder="little")
            ids |= values.astype(_ID) << plane_index * self.plane_bits
        return ids


class PlaneWriter:
    """Writes ids to an empty stream. The file is only readable after ``finish``."""

    def __init__(self, stream: BinaryIO, layout: Layout):
        self.count = 0
        self._stream = stream
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor()
        self._waiting = np.zeros(0, _ID)
        self._index: list[tuple] = []

    def append(self, ids: np.ndarray) -> None:
        ids = ids.astype(_ID)
        if int(ids.max(initial=0)) >> self._layout.planes * self._layout.plane_bits:
            raise ValueError("an id does not fit the planes of the file")
        self.count += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        self._stream.write(np.array(self._index, self._layout.index_entry).tobytes())
        self._stream.write(_TRAILER.pack(self.count, *astuple(self._layout), MAGIC))

    def _write_chunk(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        planes = (
            self._layout.plane(block, plane_index)
            for plane_index in range(self._layout.planes)
        )
        frames = list(map(self._compressor.compress, planes))
        self._index.append(
            (self._stream.tell(), zlib.crc32(block), list(map(len, frames)))
        )
        self._stream.write(b"".join(frames))


class PlaneReader:
    """Reads ranges of ids from a seekable stream, raising an error on corrupt chunks."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        stream.seek(-_TRAILER.size, 2)
        self.count, *layout_fields, magic = _TRAILER.unpack(stream.read(_TRAILER.size))
        if magic != MAGIC:
            raise ValueError("this is not a finished file of token ids")
        self.layout = Layout(*layout_fields)
        entry_dtype = self.layout.index_entry
        index_size = (
            math.ceil(self.count / self.layout.block_ids) * entry_dtype.itemsize
        )
        stream.seek(-_TRAILER.size - index_size, 2)
        self.index = np.frombuffer(stream.read(index_size), entry_dtype)

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the ids from position ``start`` (inclusive) to ``end`` (exclusive)."""
        if not 0 <= start <= end <= self.count:
            raise IndexError(
                f"ids {start} to {end} are not among the file's {self.count}"
            )
        first_block, offset = divmod(start, self.layout.block_ids)
        blocks = map(
            self._block, range(first_block, math.ceil(end / self.layout.block_ids))
        )
        return np.concatenate([np.zeros(0, _ID), *blocks])[
            offset : offset + end - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        offset, checksum, sizes = self.index[block_index]
        self._stream.seek(int(offset))
        compressed = np.frombuffer(self._stream.read(int(sizes.sum())), np.uint8)
        planes = list(
            map(
                zstandard.decompress,
                np.split(compressed, np.cumsum(sizes, dtype=int)[:-1]),
            )
        )
        count = min(
            self.layout.block_ids, self.count - block_index * self.layout.block_ids
        )
        ids = self.layout.ids(planes, count)
        if zlib.crc32(ids) != checksum:
            raise ValueError(f"chunk {block_index} is damaged")
        return ids
