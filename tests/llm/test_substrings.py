"""Tests for substring deduplication, checked against a brute-force n-gram index."""

import random

import pytest

from changeflow.llm import packets
from changeflow.llm.doubling import find_shared_windows
from changeflow.llm.substrings import longest_shared_passages, remove_repeated_passages
from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    get_ngrams,
    split_words,
)


def expected_deduplicated_words(rows, width):
    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        for ngram in get_ngrams(split_words(text), width):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(words, width))
            if first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(width)
        }
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_positions
        ], len(removed_positions)


@pytest.mark.parametrize(
    "max_packets", [packets.MAX_PACKETS, 11], ids=["direct", "relayed"]
)
@pytest.mark.parametrize("min_words, seed_words", [(13, 4), (2, 4), (16, 1), (50, 7)])
def test_deduplication_matches_brute_force(
    spark, monkeypatch, min_words, seed_words, max_packets
):
    monkeypatch.setattr(packets, "MAX_PACKETS", max_packets)
    rng = random.Random(min_words)
    passage = random_words(rng, 120)
    texts = [" ".join(random_words(rng, rng.randrange(150), 2)) for _ in range(40)]
    for _ in range(60):
        start = rng.randrange(100)
        excerpt = passage[start : start + rng.choice([12, 13, 14, 49, 50, 70])]
        texts.append(
            "\n ".join(
                random_words(rng, rng.randrange(9)) + excerpt * 2 + random_words(rng, 3)
            )
        )
    texts += [*EDGE_CASE_TEXTS, *[" ".join(random_words(rng, 30_000))] * 2]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    deduped_df = remove_repeated_passages(
        documents(spark, rows, 5), min_words, seed_words
    )
    actual = collect_tuples(deduped_df, "doc_id", "text", "n_removed")
    assert sorted(
        (doc_id, split_words(text), n_removed) for doc_id, text, n_removed in actual
    ) == sorted(expected_deduplicated_words(rows, min_words))


def test_deduplication_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c d"),
        (2, " x\n\ta b\nc  y\n a b c \n"),
        (None, "a b c"),
    ]
    rows += [(3, "a  b  c")] * 2 + [(4, None), (5, "p q r p q r")]
    expected = [
        (1, "a b c", 0),
        (1, "a b c d", 0),
        (2, " x\n\ty\n ", 6),
        (None, "a b c", 0),
    ]
    expected += [(3, "", 3)] * 2 + [(4, None, 0), (5, "p q r p q r", 0)]
    deduped_df = remove_repeated_passages(documents(spark, rows), min_words=3)
    assert_rows(deduped_df.select("doc_id", "text", "n_removed"), expected)


def test_window_length_doubles_until_no_shared_windows_remain(spark):
    rng = random.Random(9)
    passage = random_words(rng, 40)
    texts = [
        " ".join(passage[:size] + random_words(rng, 20)) for size in (40, 40, 16, 15, 7)
    ]
    docs_df = documents(spark, [*texts, None])
    window_counts = [
        (length, shared_df.groupBy().sum("n_windows").first()[0])
        for length, shared_df in find_shared_windows(docs_df, seed_words=8)
    ]
    assert window_counts == [(8, 33 + 33 + 9 + 8), (16, 25 + 25 + 1), (32, 9 + 9)]
    lengths_df = longest_shared_passages(docs_df).select("doc_id", "shared_words")
    assert_rows(lengths_df, enumerate([32, 32, 16, 8, 0, 0]))
