"""Deduplicate exact substrings across documents and measure the length of shared passages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_schema

from changeflow.functions.rows import empty_dataframe
from changeflow.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    to_list_array,
    parent_indices,
    run_bounds,
    segment_sums,
)
from changeflow.llm.documents import DOCUMENT_KEY, join_results
from changeflow.llm.doubling import read_blocks, find_shared_windows
from changeflow.llm.tasks import Columns, add_columns, map_batches
from changeflow.llm.words import Words
from changeflow.sources.scratch import materialize, release

_KEY_SCHEMA = pa.schema([(key, pa.int64()) for key in DOCUMENT_KEY])
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_SPANS_SCHEMA = _KEY_SCHEMA.append(pa.field("spans", pa.list_(_SPAN_TYPE)))
_REMOVAL_SCHEMA = pa.schema(
    [("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 4
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller id.

    Words are compared exactly, and windows are matched against the original input. The first
    document containing a passage therefore keeps it, and repeats within one document are kept.
    Whitespace following a removed word is also removed; all other text is unchanged.

    No rows are dropped. A null text stays null and has no words. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Empty
    input gives an empty result. Texts are never truncated, and existing columns with the same
    names as the output columns are replaced.

    Args:
        docs: The input documents.
        min_words: Minimum length of a repeated passage to remove; at least 2.
        seed_words: Initial window length for doubling. Affects performance but not the result.

    Returns:
        ``docs`` with the deduplicated ``text``, the original ``n_words``, ``n_removed``, and
        ``removed_spans`` as ``start`` and ``end`` word offsets.
    """
    if min_words < 2 or seed_words < 1:
        raise ValueError("a passage has at least two words, and a seed at least one")

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in read_blocks(batches):
            is_duplicate = (
                block.names.view(np.int64) < block.documents[0][block.holders]
            )
            doc_indices = block.holders[is_duplicate]
            starts = block.positions[is_duplicate] - block.word_bounds[doc_indices]
            cumulative_gaps = np.cumsum(np.diff(starts, prepend=0) > min_words)
            span_bounds = run_bounds(doc_indices, cumulative_gaps)
            ends = starts[span_bounds[1:] - 1] + min_words
            spans = pa.StructArray.from_arrays(
                [starts[span_bounds[:-1]], ends], fields=list(_SPAN_TYPE)
            )
            doc_bounds = run_bounds(doc_indices[span_bounds[:-1]])
            doc_keys = block.documents[:2, doc_indices[span_bounds[doc_bounds[:-1]]]]
            yield [*doc_keys, to_list_array(spans, doc_bounds)]

    removals = empty_dataframe(docs.sparkSession, from_arrow_schema(_SPANS_SCHEMA))
    for length, shared_windows in find_shared_windows(
        docs, min(seed_words, min_words - 1), min_words
    ):
        if length == min_words:
            removals = materialize(
                map_batches(shared_windows, find_spans, _SPANS_SCHEMA).distinct()
            )
            release(shared_windows)
    empty_spans = array().cast(removals.schema["spans"].dataType)
    docs_with_spans = join_results(
        docs,
        removals,
        lambda match: {"removed_spans": coalesce(match["spans"], empty_spans)},
    )
    return add_columns(
        docs_with_spans, ["text", "removed_spans"], _remove_spans, _REMOVAL_SCHEMA
    )


def longest_shared_passages(docs: DataFrame, seed_words: int = 8) -> DataFrame:
    """Add ``shared_words``, the length of the longest passage shared with another document.

    The window length doubles until no shared windows remain, so the result is ``seed_words`` times
    a power of two, and the true length is less than twice that. It is 0 for a document that shares
    no seed window or has no id or text. Rows with the same id count as one document.
    """

    def extract_document_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            block.documents[:2, np.unique(block.holders)]
            for block in read_blocks(batches)
        )

    shared_lengths = empty_dataframe(
        docs.sparkSession, from_arrow_schema(_KEY_SCHEMA).add("length", "long")
    )
    for length, shared_windows in find_shared_windows(docs, seed_words):
        doc_keys = materialize(
            map_batches(shared_windows, extract_document_keys, _KEY_SCHEMA)
        )
        shared_lengths = shared_lengths.unionByName(
            doc_keys.withColumn("length", lit(length))
        )
    max_lengths = shared_lengths.groupBy(*DOCUMENT_KEY).agg(
        F.max("length").alias("length")
    )
    return join_results(
        docs,
        max_lengths,
        lambda match: {"shared_words": coalesce(match["length"], lit(0))},
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    words = Words(texts)
    span_bounds = sizes_to_bounds(spans.value_lengths().to_numpy())
    doc_indices = parent_indices(span_bounds)
    start_words, end_words = (
        words.bounds[doc_indices] + offsets.to_numpy()
        for offsets in spans.flatten().flatten()
    )
    start_bytes = words.starts[start_words]
    next_word_starts = np.append(words.starts, len(words.data))[end_words]
    end_bytes = np.minimum(next_word_starts, words.text_bounds[doc_indices + 1])

    segment_bounds = np.concatenate(
        [[0], np.stack([start_bytes, end_bytes], axis=1).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
    )
    output_bounds = words.text_bounds - sizes_to_bounds(
        segment_sums(end_bytes - start_bytes, span_bounds)
    )
    output_texts = (
        to_binary_array(words.data[keep_mask], output_bounds)
        .cast(pa.binary())
        .view(pa.string())
    )
    output_with_nulls = pc.if_else(texts.is_valid(), output_texts, None)
    return [
        output_with_nulls,
        words.counts,
        segment_sums(end_words - start_words, span_bounds),
    ]
