"""Byte-pair encoding and decoding of documents, with a vocabulary in the ``tokenizers`` format.

Each word is stored as a sequence of symbols, alongside the merge rank of each adjacent pair. Each
step scans for the lowest rank, merges that pair, and recomputes the two neighbouring ranks. For the
short words in real text, a linear scan is faster than more complex data structures, and NumPy
vectorizes it across thousands of words. The file's normalizer and pre-tokenizer determine how text
is split into words.

The vocabulary file must be readable at the same path on every executor.
"""

import heapq
import json
import re
import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from changeflow.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    to_list_array,
    concat_ranges,
)
from changeflow.llm.chunked import (
    ID_TYPE,
    ChunkedEncoder,
    supports_chunked_encoding,
    id_array,
    id_type,
    load_tokenizer,
)
from changeflow.llm.documents import column
from changeflow.llm.tasks import Columns, add_columns

# Scanning takes quadratic time, so longer words use a heap. Both produce the same token IDs.
SHORT_WORD_LENGTH = 200
_NO_MERGE = sys.maxsize


def encode_documents(
    docs: DataFrame, tokenizer_path: str, packed: bool = False
) -> DataFrame:
    """Tokenize each text, adding its token ``ids`` and their count ``n_tokens`` without a shuffle.

    No special tokens are added, but those that appear literally in the text map to their IDs. Rows
    are encoded independently, so duplicate rows and null document IDs need no special handling.
    Null and empty texts produce no tokens, and empty input gives an empty result. Texts and words
    are never truncated. Existing columns with the same names as the outputs are overwritten.

    Args:
        docs: The input documents.
        tokenizer_path: The path to the tokenizer's JSON file.
        packed: Whether ``ids`` holds little-endian 32-bit integers as bytes instead of a list.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = _load(tokenizer_path).encode(texts)
        return [np.diff(offsets), id_array(ids, offsets, packed)]

    return add_columns(docs, ["text"], encode_batch, _encoded_schema(packed))


def decode_documents(
    df: DataFrame, tokenizer_path: str, ids_col: str = "ids"
) -> DataFrame:
    """Decode the token IDs in ``ids_col`` into a ``decoded`` text column.

    Special tokens are included. Null lists are treated as empty; null or unknown IDs are skipped.
    """

    def decode_batch(id_lists: pa.Array) -> Columns:
        offsets = sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        return [
            _load(tokenizer_path).decode(
                id_lists.flatten().fill_null(-1).to_numpy(), offsets
            )
        ]

    return add_columns(
        df, [column(ids_col)], decode_batch, pa.schema([("decoded", pa.string())])
    )


def round_trip(docs: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents`` in one pass to inspect model input."""

    def round_trip_batch(texts: pa.Array) -> Columns:
        codec = _load(tokenizer_path)
        ids, offsets = codec.encode(texts)
        return [
            np.diff(offsets),
            id_array(ids, offsets, packed),
            codec.decode(ids, offsets),
        ]

    schema = _encoded_schema(packed).append(pa.field("decoded", pa.string()))
    return add_columns(docs, ["text"], round_trip_batch, schema)


def _encoded_schema(packed: bool) -> pa.Schema:
    return pa.schema([("n_tokens", pa.int64()), ("ids", id_type(packed))])


class MergeTable:
    """BPE merge rules. The lowest-ranked pair merges first, and ties go to the leftmost pair."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]]):
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        key_ranks = sorted(
            (left << 32 | right, rank) for (left, right), rank in self._ranks.items()
        )
        self._keys, self._key_ranks = np.array(
            [*key_ranks, (_NO_MERGE, _NO_MERGE)]
        ).T.copy()

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to a batch of words and return the new symbols and offsets."""
        symbols = symbols.copy()
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        for word_idx in np.flatnonzero(sizes > SHORT_WORD_LENGTH):
            ids = self.merge_by_heap(
                symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            symbols[starts[word_idx] :][: len(ids)], sizes[word_idx] = ids, len(ids)

        # Batch equal-length words as matrix rows. Each merge moves a word to the next smaller size.
        max_size = sizes[sizes <= SHORT_WORD_LENGTH].max(initial=1)
        word_indices = np.empty(0, np.int64)
        ranks = np.empty((0, max_size - 1), np.int64)
        initial_sizes = sizes.copy()
        for size in range(max_size, 1, -1):
            word_indices = np.concatenate(
                [word_indices, np.flatnonzero(initial_sizes == size)]
            )
            rows = symbols[starts[word_indices, None] + np.arange(size)]
            new_rows = rows[len(ranks) :]
            ranks = np.concatenate(
                [ranks, self._rank_of(new_rows[:, :-1], new_rows[:, 1:])]
            )
            can_merge = ranks.min(axis=1) != _NO_MERGE
            word_indices = word_indices[can_merge]
            rows, ranks = self._merge_once(rows[can_merge], ranks[can_merge])
            (
                symbols[starts[word_indices, None] + np.arange(size - 1)],
                sizes[word_indices],
            ) = (rows, size - 1)
        return symbols[concat_ranges(starts, sizes)], sizes_to_bounds(sizes)

    def _merge_once(
        self, rows: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row and recompute the two adjacent ranks."""
        num_rows, num_pairs = ranks.shape
        row_indices = np.arange(num_rows)
        positions = ranks.argmin(axis=1)
        rows[row_indices, positions + 1] = self._merged[ranks[row_indices, positions]]
        keep_mask = np.arange(num_pairs + 1) != positions[:, None]
        rows = rows[keep_mask].reshape(num_rows, num_pairs)
        ranks = ranks[keep_mask[:, :-1]].reshape(num_rows, num_pairs - 1)
        for adjacent in (positions - 1, positions):
            valid_rows = np.flatnonzero((adjacent >= 0) & (adjacent < num_pairs - 1))
            pos = adjacent[valid_rows]
            ranks[valid_rows, pos] = self._rank_of(
                rows[valid_rows, pos], rows[valid_rows, pos + 1]
            )
        return rows, ranks

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._key_ranks[indices], _NO_MERGE
        )

    def merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long word using a min-heap and a linked list ending in a ``None`` sentinel."""
        nodes: list[int | None] = [*symbols, None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 2))
        heap: list[tuple[int, int]] = []

        def get_pair_rank(pos: int) -> int | None:
            return self._ranks.get((nodes[pos], nodes[next_pos[pos]]))

        def push_pair(pos: int) -> None:
            if pos >= 0 and (rank := get_pair_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(len(symbols)):
            push_pair(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                right_pos = next_pos[pos]
                nodes[pos], nodes[right_pos] = int(self._merged[rank]), None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return [symbol for symbol in nodes if symbol is not None]


class _BpeCodec:
    """The encoder and decoder for one vocabulary, loaded in each Python worker."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        config = json.loads(tokenizer.to_str())
        _validate_tokenizer(config)
        model = config["model"]
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._inner_ids = _character_ids(model["vocab"], "")
        self._final_ids = _character_ids(
            model["vocab"], model["end_of_word_suffix"] or ""
        )
        self._merges = MergeTable(model["vocab"], model["merges"])
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = map(
            re.escape, sorted(self._special_ids, key=len, reverse=True)
        )
        self._around_specials = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self.encode = ChunkedEncoder(
            self._encode_chunks, supports_chunked_encoding(tokenizer)
        ).encode

        self._joins_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special_ids).items()
        }
        to_bytes = _token_bytes if self._joins_bytes else str.encode
        id_range = range(max(id_to_token) + 2)
        self._spellings = pa.array(
            [to_bytes(id_to_token[i]) if i in id_to_token else None for i in id_range]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token IDs to text. If the file has no decoder, join the raw tokens with spaces."""
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        if tokens.null_count:
            offsets = sizes_to_bounds(tokens.is_valid().to_numpy(zero_copy_only=False))[
                offsets
            ]
            tokens = tokens.drop_null()
        if not self._joins_bytes:
            return pc.binary_join(to_list_array(tokens, offsets), b" ").view(
                pa.string()
            )
        joined = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        words, special_ids, chunk_offsets = [], {}, [0]
        for chunk in chunks:
            segments = self._around_specials.split(chunk.decode(errors="replace"))
            for i, segment in enumerate(segments):
                if i % 2:
                    special_ids[len(words)] = self._special_ids[segment]
                    words.append(segment[0])
                else:
                    words += [word for word, _ in self._split(self._normalize(segment))]
            chunk_offsets.append(len(words))
        ids, offsets = self._merges.merge(*self._parts(words, special_ids))
        return to_binary_array(ids.astype(ID_TYPE), offsets[chunk_offsets]).to_pylist()

    def _parts(
        self, words: list[str], special_ids: dict[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one initial symbol per in-vocabulary character, along with the word offsets.

        ``special_ids`` maps the indices of single-character placeholder words to their token IDs.
        """
        offsets = sizes_to_bounds(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids.take(code_points, mode="clip")
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids.take(
            code_points[last_indices], mode="clip"
        )
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        return symbols[symbols >= 0], sizes_to_bounds(symbols >= 0)[offsets]


def _character_ids(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Build a lookup table from code point to the token ID of that character plus ``suffix``.

    Out-of-vocabulary characters map to -1, and the last entry is always -1.
    """
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocab.items()
        if token[1:] == suffix
    }
    return np.array(
        [char_ids.get(code_point, -1) for code_point in range(max(char_ids) + 2)]
    )


@lru_cache(maxsize=1)
def _load(path: str) -> _BpeCodec:
    return _BpeCodec(path)


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or config["pre_tokenizer"] is None
        or (decoder and decoder["type"] != "ByteLevel")
        or any(model[option] for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level and word-end BPE vocabularies are supported"
        )


def _byte_alphabet() -> dict[str, int]:
    """Build the character-to-byte mapping for byte-level BPE.

    Printable bytes keep their own code points; the rest are assigned code points starting at 256.
    """
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(unprintable)
    }


_CHAR_TO_BYTE = _byte_alphabet()


def _token_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
