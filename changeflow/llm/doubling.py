"""Find word windows shared across documents using prefix doubling.

A window can occur in two documents only if its halves do (Karp, Miller and Rosenberg, 1972), so
only the shortest windows are counted exhaustively. Each later level derives a window's hash from
its two halves and counts it only if all its sub-windows were shared. Text is not read again after
the first level.

A corpus has as many windows as words, too many to shuffle as rows. Instead, each block of a few
megabytes of text deduplicates its hashes, sends one compressed packet per hash bucket, and
receives the shared ones back. This avoids skew: a bucket sees each window at most once per block.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from changeflow.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    parent_indices,
    run_bounds,
    mix64,
)
from changeflow.llm.documents import DOCUMENT_KEY, document_key
from changeflow.llm.packets import (
    TABLES_FIELD,
    build_packets,
    query_buckets,
    unpack_replies,
    pack,
    table,
    unpack,
)
from changeflow.llm.tasks import Columns, iter_groups, map_groups
from changeflow.llm.words import Words
from changeflow.session import shuffle_partitions
from changeflow.sources.scratch import materialize, release

# A task holds one bucket in memory at a time and needs on the order of 100 bytes per hash.
WINDOWS_PER_BUCKET = 1_000_000
BUCKETS_PER_TASK = 4
_BYTES_PER_WORD = 5
# The first level accounts for nearly all the data, so its hashes are truncated from 64 to 48 bits.
_SEED_HASH_MASK = np.uint64(2**64 - 2**16)

_BLOCK_SCHEMA = pa.schema(
    [("block", pa.int64()), ("n_windows", pa.int64()), TABLES_FIELD]
)


@dataclass(frozen=True)
class Block:
    """A batch of documents sorted by ascending id, with their remaining candidate windows.

    Attributes:
        number: Unique block id.
        documents: Three rows holding each document's id, text hash and word count.
        positions: Word offset of each window within the block, in ascending order.
        names: Each window's hash or, after the last level, the minimum document id containing it.
    """

    number: int
    documents: np.ndarray
    positions: np.ndarray
    names: np.ndarray

    @property
    def word_bounds(self) -> np.ndarray:
        """The word offsets of the document boundaries within the block."""
        return sizes_to_bounds(self.documents[2])

    @property
    def holders(self) -> np.ndarray:
        """The index of each window's document within the block."""
        return parent_indices(np.searchsorted(self.positions, self.word_bounds))

    def extended(self, step: int) -> tuple["Block", np.ndarray]:
        """Return the candidates extended by ``step`` words and the hashes of their first halves."""
        doc_indices = self.holders
        is_contiguous = self.positions[step:] - self.positions[:-step] == step
        starts = np.flatnonzero(
            is_contiguous & (doc_indices[step:] == doc_indices[:-step])
        )
        hashes = mix64(
            self.names[starts] * GOLDEN_GAMMA + mix64(self.names[starts + step])
        )
        return (
            replace(self, positions=self.positions[starts], names=hashes),
            self.names[starts],
        )


def find_shared_windows(
    docs: DataFrame, seed_words: int, max_words: int | None = None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (window length, shared windows) per level until none remain or up to ``max_words``.

    A window is shared if it occurs under two distinct ids; rows with a null id are ignored. Halves
    may overlap, so the final step to ``max_words`` may be less than a doubling. That level compares
    the hashes of both halves (128 bits) and finds each window's minimum document id.

    Decode each DataFrame with ``read_blocks``. It is released once the next level is materialized.
    """
    texts = docs.select(*document_key(), "text").where(col("doc_id").isNotNull())
    n_windows = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    # Sort so that a retried task splits its partition into the same blocks.
    source = texts.sortWithinPartitions(*DOCUMENT_KEY)
    length = seed_words
    send = partial(_send_seeds, width=seed_words)
    while True:
        min_buckets = BUCKETS_PER_TASK * shuffle_partitions(docs.sparkSession)
        buckets = max(min_buckets, n_windows // WINDOWS_PER_BUCKET)
        replies = query_buckets(source, send, _resolve_shared_windows, buckets)
        shared_windows = materialize(
            map_groups(replies, "sender", _reassemble_blocks, _BLOCK_SCHEMA)
        )
        release(source)
        n_windows = shared_windows.agg(F.sum("n_windows")).first()[0]
        if not n_windows:
            return
        yield length, shared_windows
        if length == max_words:
            return
        step = min(length, max_words - length) if max_words else length
        source, length = shared_windows, length + step
        send = partial(_send_extensions, step=step, is_last=length == max_words)


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize blocks from the record batches of a level's shared windows."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        documents, (positions, hashes) = map(unpack, row["tables"])
        yield Block(
            row["block"], documents.view(np.int64), positions.view(np.int64), hashes
        )


def _send_seeds(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[Columns]:
    for block_id, batch in enumerate(
        batches, start=TaskContext.get().partitionId() << 32
    ):
        words = Words(batch["text"])
        documents = np.stack(
            [*(batch[key].to_numpy() for key in DOCUMENT_KEY), words.counts]
        )
        positions, hashes = words.windows(width)
        yield _build_block_packets(
            Block(block_id, documents, positions, hashes & _SEED_HASH_MASK), buckets
        )


def _send_extensions(
    batches: Iterator[pa.RecordBatch], step: int, is_last: bool, buckets: int
) -> Iterator[Columns]:
    for block in read_blocks(batches):
        candidates, prefix_hashes = block.extended(step)
        yield _build_block_packets(
            candidates, buckets, prefix_hashes if is_last else None
        )


def _build_block_packets(
    block: Block, buckets: int, prefix_hashes: np.ndarray | None = None
) -> Columns:
    """Build a block's bucket queries and the metadata packet needed to reassemble it.

    Each query holds a hash and its first position, with a flag in the lowest bit that is set if the
    hash occurs in multiple documents within the block. With ``prefix_hashes``, it also holds the
    prefix hash and the minimum document id. The metadata holds the documents and maps each
    duplicate occurrence of a hash to the position of the first.
    """
    keys = [block.names] if prefix_hashes is None else [block.names, prefix_hashes]
    order, bounds = _sort_and_group(keys)
    positions = block.positions[order]
    unique_indices = order[bounds[:-1]]
    first_pos = np.minimum.reduceat(positions, bounds[:-1])
    last_pos = np.maximum.reduceat(positions, bounds[:-1])
    doc_ids = np.repeat(block.documents[0], block.documents[2])
    rows = [
        block.names[unique_indices],
        2 * first_pos + (doc_ids[first_pos] != doc_ids[last_pos]),
    ]
    if prefix_hashes is not None:
        rows += [prefix_hashes[unique_indices], doc_ids[first_pos]]

    first_seen = np.empty_like(positions)
    first_seen[order] = np.repeat(first_pos, np.diff(bounds))
    is_duplicate = first_seen != block.positions
    metadata = [
        table(*block.documents),
        table(block.positions[is_duplicate], first_seen[is_duplicate]),
    ]
    return build_packets(block.number, table(*rows), metadata, buckets)


def _resolve_shared_windows(questions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared windows' indices and hashes (minimum document ids at the last level)."""
    hashes, packed_positions, *last_level_fields = questions
    order, bounds = _sort_and_group([hashes, *last_level_fields[:1]])
    group_sizes = np.diff(bounds)
    is_shared = (packed_positions & 1).astype(bool)
    is_shared[order[np.repeat(group_sizes > 1, group_sizes)]] = True
    if last_level_fields:
        min_doc_ids = np.minimum.reduceat(
            last_level_fields[1].view(np.int64)[order], bounds[:-1]
        )
        hashes[order] = np.repeat(min_doc_ids, group_sizes).view(np.uint64)
    return np.flatnonzero(is_shared), hashes[is_shared]


def _reassemble_blocks(groups: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
    """Rebuild each block from its metadata packet and bucket replies."""
    for replies in iter_groups(groups, bounds):
        (documents, (dup_pos, first_pos)), (hashes, packed_positions) = unpack_replies(
            replies
        )
        if not len(hashes):
            continue
        is_shared, hash_by_pos = (
            np.zeros(documents[2].sum(), dtype) for dtype in (bool, np.uint64)
        )
        is_shared[packed_positions >> 1], hash_by_pos[packed_positions >> 1] = (
            True,
            hashes,
        )
        is_shared[dup_pos], hash_by_pos[dup_pos] = (
            is_shared[first_pos],
            hash_by_pos[first_pos],
        )
        positions = np.flatnonzero(is_shared)
        tables = [pack(documents), pack(table(positions, hash_by_pos[positions]))]
        yield [replies["sender"][:1], [len(positions)], [tables]]


def _sort_and_group(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by ``keys`` and the bounds of each run of equal keys."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    return order, run_bounds(*[key[order] for key in keys])
