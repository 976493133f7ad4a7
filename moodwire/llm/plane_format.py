"""Token file format: fixed-size blocks of ids, each stored as four zstd-compressed byte planes.

Plane k of a block holds byte k of every id. The high planes are nearly or entirely constant, so
32-bit ids take no more space than the vocabulary needs, and each plane has its own entropy tables.

    planes       block 0 plane 0, block 0 plane 1, ... as zstandard frames with checksums
    chunk index  the start offset of each plane and the end of the last, as little-endian uint64
    documents    an Arrow stream with each document's id and n_tokens, in storage order
    trailer      ids per block, the index offset, the documents offset and the magic bytes
"""

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from moodwire.llm.word_cache import TOKEN_ID_DTYPE

_MAGIC = b"MWPLANE1"
_TRAILER = "<QQQ8s"
_OFFSET = np.dtype("<u8")
_PLANES = TOKEN_ID_DTYPE.itemsize


class PlaneWriter:
    """Writer for a single token file. Buffers less than one block of ids between appends."""

    def __init__(self, stream: pa.NativeFile, block_ids: int, level: int) -> None:
        self._stream = stream
        self._block_ids = block_ids
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self._offsets = [0]

    def append(self, ids: np.ndarray) -> None:
        """Append token ids to the file."""
        ids = np.concatenate([self._waiting, ids], dtype=TOKEN_ID_DTYPE)
        aligned_length = len(ids) - len(ids) % self._block_ids
        for block in ids[:aligned_length].reshape(-1, self._block_ids):
            self._write_block(block)
        self._waiting = ids[aligned_length:]

    def finish(self, documents: pa.Table) -> None:
        """Flush any partial block, then write the chunk index, document table and trailer."""
        if len(self._waiting):
            self._write_block(self._waiting)
        index_offset = self._stream.tell()
        self._stream.write(np.array(self._offsets, _OFFSET).tobytes())
        docs_offset = self._stream.tell()
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), documents.schema
        ) as writer:
            writer.write_table(documents)
        self._stream.write(sink.getvalue())
        self._stream.write(
            struct.pack(_TRAILER, self._block_ids, index_offset, docs_offset, _MAGIC)
        )

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in ids.view(np.uint8).reshape(-1, _PLANES).T:
            self._stream.write(self._compressor.compress(plane.tobytes()))
            self._offsets.append(self._stream.tell())


class PlaneReader:
    """Random-access reader for a single token file. ``documents`` holds its document table."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_size = struct.calcsize(_TRAILER)
        trailer_offset = max(file.size() - trailer_size, 0)
        trailer = file.read_at(trailer_size, trailer_offset)
        if len(trailer) < trailer_size or not trailer.endswith(_MAGIC):
            raise ValueError("not a token file, or one that is cut off")
        self._block_ids, index_offset, docs_offset, _ = struct.unpack(_TRAILER, trailer)
        self._file = file
        self._offsets = np.frombuffer(
            file.read_at(docs_offset - index_offset, index_offset), _OFFSET
        )
        self._decompressor = zstandard.ZstdDecompressor()
        docs_bytes = file.read_at(trailer_offset - docs_offset, docs_offset)
        self.documents = pa.ipc.open_stream(docs_bytes).read_all()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, fetching only the blocks that contain them."""
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._read_block, range(first_block, -(-stop // self._block_ids)))
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *blocks])[
            offset : offset + stop - start
        ]

    def _read_block(self, block_index: int) -> np.ndarray:
        offsets = self._offsets[
            block_index * _PLANES : (block_index + 1) * _PLANES + 1
        ].tolist()
        compressed = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (
            compressed[a - offsets[0] : b - offsets[0]] for a, b in pairwise(offsets)
        )
        planes = [
            np.frombuffer(self._decompressor.decompress(f), np.uint8) for f in frames
        ]
        return np.stack(planes, axis=1).view(TOKEN_ID_DTYPE).ravel()
