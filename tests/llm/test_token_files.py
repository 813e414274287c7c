"""Tests for the token shard format and for reading and writing tokenized corpora."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow import session
from changeflow.llm import queries
from changeflow.llm.chunked import load_tokenizer, tokenizer_file
from changeflow.llm.shard_format import ShardReader, ShardWriter
from changeflow.llm.token_files import read_token_files, write_token_files
from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpus import documents, make_tokenizer_edge_cases, read_sample_rows


def serialize_shard(ids, chunk_size=64, plane_bits=8):
    sink = io.BytesIO()
    writer = ShardWriter(sink, chunk_size, plane_bits)
    for doc_id, doc_tokens in enumerate(np.array_split(np.array(ids, "<u4"), 3)):
        writer.append(np.array([doc_id]), np.array([len(doc_tokens)]), doc_tokens)
    writer.finish()
    return sink.getvalue()


def encode_texts(tokenizer_name, texts):
    tokenizer = load_tokenizer(tokenizer_file(tokenizer_name))
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    return list(
        zip(accumulate(map(len, sequences), initial=0), map(len, sequences), sequences)
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1)),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_any_token_range_round_trips(ids, chunk_size, plane_bits, data):
    reader = ShardReader(pa.BufferReader(serialize_shard(ids, chunk_size, plane_bits)))
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert reader.read(start, end).tolist() == ids[start:end]
    assert reader.doc_ids.tolist() == [0, 1, 2] and reader.doc_bounds[-1] == len(ids)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_high_bits_are_compressed_away(plane_bits):
    ids = np.random.default_rng(8).integers(0, 2**11, 100_000)
    assert len(serialize_shard(ids, 1 << 16, plane_bits)) < 1.02 * len(ids) * 11 / 8


def test_truncated_or_corrupt_shard_raises():
    shard_bytes = bytearray(serialize_shard(range(64)))
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(bytes(shard_bytes[:-1])))
    # Flip a bit to corrupt the first frame.
    shard_bytes[20] ^= 1
    with pytest.raises(zstandard.ZstdError):
        ShardReader(pa.BufferReader(bytes(shard_bytes))).read(0, 64)


@pytest.mark.parametrize(
    "name, plane_bits", [(queries.BYTE_VOCABULARY, 1), (queries.WORD_VOCABULARY, 8)]
)
def test_token_files_match_reference_tokenizer_in_order(
    spark, tmp_path, name, plane_bits
):
    texts = make_tokenizer_edge_cases()
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, texts),
        str(output_dir),
        tokenizer_file(name),
        2,
        99,
        plane_bits,
    )
    (output_dir / "shard-000000-of-a-lost-executor.ids").write_bytes(b"half a frame")
    expected = [(doc_id, *row) for doc_id, row in enumerate(encode_texts(name, texts))]
    assert sorted(collect_tuples(read_token_files(spark, str(output_dir)))) == expected


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        (
            [(7, "a"), (None, "b"), (7, "a"), (-1, None)],
            [(-1, 0, 1), (7, 1, 2), (7, 3, 2)],
        ),
    ],
)
def test_edge_case_inputs_have_deterministic_order(spark, tmp_path, rows, expected):
    docs_df = documents(spark, rows).selectExpr("*", "'x' AS start", "'x' AS shard")
    write_token_files(
        docs_df, str(tmp_path), tokenizer_file(queries.BYTE_VOCABULARY), 2
    )
    assert_rows(read_token_files(spark, str(tmp_path)).drop("ids"), expected)


def test_sample_corpus_offsets_are_contiguous_across_shards(spark, data_dir):
    rows = sorted(read_sample_rows(data_dir), key=lambda row: row["doc_id"])
    encoded = encode_texts(queries.BYTE_VOCABULARY, [row["text"] for row in rows])
    expected = [
        (row["doc_id"], start, size, zlib.crc32(np.array(ids, "<u4")))
        for row, (start, size, ids) in zip(rows, encoded)
    ]
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(queries.token_file_index(spark, data_dir), expected)
