"""Binary file format for a shard of token ids.

The token ids of a shard's documents are concatenated and split into fixed-size chunks. Each chunk
is transposed into byte or bit planes, and each plane is one zstandard frame with a checksum.
All-zero high-order planes are omitted, so 16-bit ids do not store a third or fourth byte.

    frames           the planes of every chunk, least significant first
    chunk index      for each chunk, the size of each plane's frame     uint32
    document index   for each document, its id and its token count      int64
    trailer          documents, chunks, ids per chunk, bits per plane   uint64, then MAGIC

All numbers are little-endian. The indexes allow random access to any range of token ids.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from changeflow.llm.arrays import sizes_to_bounds
from changeflow.llm.chunked import ID_TYPE
from changeflow.llm.planes import from_planes, to_planes

MAGIC = b"IDPLANE1"
_TRAILER = struct.Struct("<4Q8s")
_ID_BITS = 8 * ID_TYPE.itemsize


class ShardWriter:
    """Writes documents to a stream incrementally, buffering less than one chunk of token ids."""

    def __init__(self, sink: BinaryIO, chunk_ids: int, plane_bits: int):
        self._sink = sink
        self._chunk_ids = chunk_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, ID_TYPE)
        self._frame_sizes: list[list[int]] = []
        self._documents = [np.empty((0, 2), "<i8")]

    def append(
        self, doc_ids: np.ndarray, token_counts: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        self._documents.append(np.stack([doc_ids, token_counts], axis=1, dtype="<i8"))
        self._pending = np.concatenate([self._pending, token_ids], dtype=ID_TYPE)
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> np.ndarray:
        """Flush the last chunk, write the indexes and trailer, and return the document index."""
        if len(self._pending):
            self._write_chunk()
        doc_index = np.concatenate(self._documents)
        trailer_fields = (
            len(doc_index),
            len(self._frame_sizes),
            self._chunk_ids,
            self._plane_bits,
        )
        self._sink.write(np.array(self._frame_sizes, "<u4").tobytes())
        self._sink.write(doc_index.tobytes())
        self._sink.write(_TRAILER.pack(*trailer_fields, MAGIC))
        return doc_index

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._chunk_ids])
        n_used_planes = -(-int(chunk.max()).bit_length() // self._plane_bits)
        frame_sizes = [0] * (_ID_BITS // self._plane_bits)
        for plane_index, plane in enumerate(
            to_planes(chunk, self._plane_bits)[:n_used_planes]
        ):
            frame_sizes[plane_index] = self._sink.write(
                self._compressor.compress(plane)
            )
        self._frame_sizes.append(frame_sizes)


class ShardReader:
    """Reads ranges of token ids from an open shard.

    Attributes:
        doc_ids: The shard's document ids, in storage order.
        doc_bounds: Each document's starting token offset, followed by the total token count.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = max(file.size() - _TRAILER.size, 0)
        trailer = file.read_at(_TRAILER.size, trailer_offset)
        if not trailer.endswith(MAGIC):
            raise ValueError("this is no complete shard of token ids")
        n_docs, n_chunks, self._chunk_ids, self._plane_bits, _ = _TRAILER.unpack(
            trailer
        )
        n_planes = _ID_BITS // self._plane_bits
        index_size = 4 * n_chunks * n_planes + 16 * n_docs
        index_bytes = file.read_at(index_size, trailer_offset - index_size)
        self._frame_sizes = np.frombuffer(
            index_bytes, "<u4", n_chunks * n_planes
        ).reshape(n_chunks, n_planes)
        self._chunk_bounds = sizes_to_bounds(
            self._frame_sizes.sum(axis=1, dtype=np.int64)
        )
        doc_index = np.frombuffer(
            index_bytes[self._frame_sizes.nbytes :], "<i8"
        ).reshape(n_docs, 2)
        self.doc_ids = doc_index[:, 0]
        self.doc_bounds = sizes_to_bounds(doc_index[:, 1])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, fetching only the chunks that contain them."""
        start_chunk = start // self._chunk_ids
        end_chunk = -(-end // self._chunk_ids)
        chunks = [
            np.empty(0, ID_TYPE),
            *map(self._chunk, range(start_chunk, end_chunk)),
        ]
        return np.concatenate(chunks)[start - start_chunk * self._chunk_ids :][
            : end - start
        ]

    def _chunk(self, chunk_number: int) -> np.ndarray:
        start, end = self._chunk_bounds[chunk_number : chunk_number + 2]
        compressed = np.frombuffer(self._file.read_at(end - start, start), np.uint8)
        frames = np.split(compressed, sizes_to_bounds(self._frame_sizes[chunk_number]))
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
            if len(frame)
        ]
        n_tokens = min(
            self._chunk_ids, self.doc_bounds[-1] - chunk_number * self._chunk_ids
        )
        return from_planes(np.array(planes), n_tokens, ID_TYPE, self._plane_bits)
