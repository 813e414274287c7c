"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from changeflow.llm import bpe, queries
from changeflow.llm.chunked import (
    supports_chunked_encoding,
    load_tokenizer,
    tokenizer_file,
)
from tests.helpers import assert_rows, create_df, collect_tuples
from tests.llm.corpus import documents, make_tokenizer_edge_cases, read_sample_rows

VOCABULARIES = [queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    path = tokenizer_file(name)
    texts = make_tokenizer_edge_cases()
    tokenizer = load_tokenizer(path)
    assert supports_chunked_encoding(tokenizer)
    df = bpe.decode_documents(bpe.encode_documents(documents(spark, texts), path), path)
    for doc_id, n_tokens, ids, decoded in collect_tuples(
        df, "doc_id", "n_tokens", "ids", "decoded"
    ):
        assert (
            ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        )
        assert (n_tokens, decoded) == (
            len(ids),
            tokenizer.decode(ids, skip_special_tokens=False),
        )


def test_encodes_whole_text_when_chunking_is_unsupported(spark, tmp_path):
    tokenizer = load_tokenizer(tokenizer_file(queries.BYTE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "spaced.json"))
    assert not supports_chunked_encoding(tokenizer)
    encoded_df = bpe.encode_documents(documents(spark, ["one\ntwo"]), path)
    assert collect_tuples(encoded_df, "ids") == [(tokenizer.encode("one\ntwo").ids,)]


def test_decode_skips_invalid_token_ids(spark):
    df = create_df(
        spark, "ids array<long>", [([64, None, -3, 10**12, 65],), (None,), ([127],)]
    )
    decoded_df = bpe.decode_documents(df, tokenizer_file(queries.BYTE_VOCABULARY))
    assert_rows(decoded_df.select("decoded"), [("ab",), ("",), ("�",)])


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(
        load_tokenizer(tokenizer_file(queries.BYTE_VOCABULARY)).to_str()
    )
    config["model"]["dropout"] = 0.1
    (path := tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(Exception, match="only plain byte-level"):
        bpe.encode_documents(documents(spark, ["a"]), str(path)).collect()


@given(st.text("ab", max_size=30))
def test_scan_merge_matches_heap_merge(word):
    merges = [
        ["aa", "b"],
        ["a", "a"],
        ["b", "a"],
        ["aa", "aa"],
        ["a", "b"],
        ["ba", "b"],
    ]
    tokens = ["a", "b", *map("".join, merges)]
    table = bpe.MergeTable(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    char_ids = [tokens.index(letter) for letter in word]
    heap_ids = table.merge_by_heap(char_ids)
    scan_ids, _ = table.merge(
        np.array(char_ids * 2, np.int64), len(char_ids) * np.arange(3)
    )
    assert (
        scan_ids.tolist() == heap_ids * 2
        and "".join(tokens[n] for n in heap_ids) == word
    )


def test_sample_corpus_digests_match_reference_tokenizer(spark, data_dir):
    tokenizer = load_tokenizer(tokenizer_file(queries.WORD_VOCABULARY))
    expected = []
    for row in read_sample_rows(data_dir):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        contents = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, data_dir), expected)
