"""Cached tokenization that avoids re-encoding repeated words within a task.

Most tokenizers never merge across the start of a whitespace run. Text can then be split at those
positions into chunks, each a word with its leading whitespace, and encoded by concatenating the
token IDs of its chunks.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from changeflow.llm.arrays import to_binary_array, flatten_bytes, to_list_array
from changeflow.llm.words import is_whitespace

ID_TYPE = np.dtype("<u4")
MAX_CACHED_CHUNKS = 400_000
MAX_CACHED_CHUNK_BYTES = 64

# Non-ASCII Unicode whitespace. ASCII whitespace that follows it belongs to the same run.
_MULTIBYTE_SPACES = [
    chr(code_point) for code_point in range(0x80, 0x3001) if chr(code_point).isspace()
]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _MULTIBYTE_SPACES
]
# Sample text covering the chunk boundaries where tokenizers are known to differ.
_PROBE_TEXT = "It's 12345.\n\nNew   York,\r\n\t'll \u00a0 é\n- \n "


def tokenizer_file(name: str) -> str:
    """Return the path of ``name`` under the directory in environment variable ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def find_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where ASCII whitespace starts a whitespace run, except offset 0."""
    starts = np.flatnonzero(is_whitespace(data[1:]) & (data[:-1] > 0x20)) + 1
    after_multibyte = np.flatnonzero(data[starts - 1] >= 0x80)
    suffixes = (
        256 * data[starts[after_multibyte] - 2].astype(np.int32)
        + data[starts[after_multibyte] - 1]
    )
    return np.delete(
        starts, after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]
    )


def supports_chunked_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether encoding chunk by chunk gives the same token IDs as encoding the full text."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.rstrip or token.content.split() != [token.content]
        for token in added_tokens
    ):
        return False
    data = np.frombuffer(_PROBE_TEXT.encode(), np.uint8)
    chunks = [
        chunk.tobytes().decode() for chunk in np.split(data, find_chunk_starts(data))
    ]
    expected, *encodings = [
        tokenizer.encode(text, add_special_tokens=False)
        for text in (_PROBE_TEXT, *chunks)
    ]
    return expected.ids == [
        token_id for encoding in encodings for token_id in encoding.ids
    ]


class ChunkedEncoder:
    """Encodes batches of texts, using a bounded chunk cache shared across batches.

    Args:
        encode_chunks: A function that returns each chunk's token IDs as ``ID_TYPE`` bytes.
        enable_chunking: Whether to split texts. If false, each text is a single chunk.
    """

    def __init__(
        self, encode_chunks: Callable[[list[bytes]], list[bytes]], enable_chunking: bool
    ):
        self._encode_chunks = encode_chunks
        self._by_chunk = enable_chunking
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. Null texts produce no tokens."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_chunk:
            is_boundary[find_chunk_starts(data)] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        encoded = pa.array(
            self._look_up(chunks.dictionary.to_pylist()), pa.large_binary()
        )
        ids, id_offsets = flatten_bytes(encoded.take(chunks.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, chunks))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        # Clear a full cache with a low hit rate: it came from other text, such as another language.
        if len(self._known) >= MAX_CACHED_CHUNKS and 3 * len(miss_indices) > 2 * len(
            chunks
        ):
            self._known.clear()
        uncached_chunks = [chunks[i] for i in miss_indices]
        for i, chunk, ids in zip(
            miss_indices, uncached_chunks, self._encode_chunks(uncached_chunks)
        ):
            encoded[i] = ids
            if (
                len(self._known) < MAX_CACHED_CHUNKS
                and len(chunk) <= MAX_CACHED_CHUNK_BYTES
            ):
                self._known[chunk] = ids
        return encoded


def id_type(packed: bool) -> pa.DataType:
    """Return the Arrow type for token IDs: ``ID_TYPE`` bytes if ``packed``, otherwise a list."""
    return pa.binary() if packed else pa.list_(pa.int32())


def id_array(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Convert flat token IDs to an Arrow array of ``id_type``, with one element per document."""
    if packed:
        return to_binary_array(ids, offsets).cast(pa.binary())
    return to_list_array(ids.view(np.int32), offsets)
