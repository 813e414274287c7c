"""Tests for the Chosen Path similarity join, checked against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from changeflow.llm import near_duplicates
from changeflow.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from changeflow.llm.path_forest import plan_forest
from changeflow.llm.shingles import ShingleSets
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    random_words,
    get_shingles,
)


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.random()}"
    return words


def assert_groups_match_brute_force(spark, texts, similarity):
    component_ids = brute_force_components(texts, round(100 * similarity.threshold))
    sizes = [len(get_shingles(text)) for text in texts]
    expected = [
        (n, size, component_ids[n], component_ids[n] == n)
        for n, size in enumerate(sizes)
    ]
    result_df = find_near_duplicates(documents(spark, texts), similarity)
    assert_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "kept"), expected
    )


def test_groups_match_brute_force(spark):
    rng, word_lists = random.Random(10), []
    for _ in range(60):
        original = random_words(rng, rng.randrange(60, 300))
        word_lists += [original, apply_random_edits(rng, original, rng.randrange(6))]
    for _ in range(15):
        word_lists.append(apply_random_edits(rng, word_lists[-1], 1))
    # Sharing 17 of 20 shingles is exactly at the threshold; 16 of 19 is just below it.
    at_threshold = random_words(rng, 24)
    below_threshold = random_words(rng, 23)
    long_doc = random_words(rng, 30_000)
    word_lists += [
        at_threshold,
        at_threshold[:21],
        below_threshold,
        below_threshold[:20],
        long_doc,
        apply_random_edits(rng, long_doc, 100),
        long_doc[:20_000],
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS * 2]
    texts += ["ONE\n", "É", "é", "a b", "b a", "z " * 9, "z " * 6]
    rng.shuffle(texts)
    assert_groups_match_brute_force(spark, texts, SimilarityConfig(threshold=0.85))


def test_oversized_nodes_do_not_drop_matches(spark, monkeypatch, without_broadcast):
    monkeypatch.setattr(near_duplicates, "BROADCAST_REQUESTS", 0)
    rng = random.Random(11)
    original = random_words(rng, 200)
    shared_prefix = random_words(rng, 60)
    word_lists = [
        apply_random_edits(rng, original, rng.choice([0, 1, 1, 3, 4, 5, 6]))
        for _ in range(120)
    ]
    for _ in range(35):
        page = shared_prefix + random_words(rng, 25)
        word_lists += [page, apply_random_edits(rng, page, rng.randrange(1, 3))]
    rng.shuffle(word_lists)
    assert_groups_match_brute_force(
        spark, list(map(" ".join, word_lists)), SimilarityConfig(leaf_size=24)
    )


def test_preserves_duplicate_rows_and_null_ids(spark):
    rows = [(3, "a b"), (3, "a b"), (None, "a b"), (None, "c"), (4, "A  B"), (5, "c")]
    result_df = find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id", "kept"
    )
    assert_rows(
        result_df,
        [(3, 3, True), (None, None, True)] * 2 + [(4, 3, False), (5, 5, True)],
    )


def test_minhash_collision_rate_matches_independent_permutations():
    rng = random.Random(12)
    word_lists = [random_words(rng, 104, 10**9) for _ in range(1500)]
    texts = [" ".join(words[:size]) for words in word_lists for size in (104, 89)]
    signatures = ShingleSets(pa.array(texts), 5).min_hashes(128, seed=0)
    collision_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert np.mean(collision_counts) == pytest.approx(128 * 0.85, abs=0.4)
    assert np.var(collision_counts) == pytest.approx(128 * 0.85 * 0.15, rel=0.15)


def test_forest_scales_with_corpus_size_and_target_recall():
    small, large = (plan_forest(n_sets, 0.8, 0.99, 128) for n_sets in (10**4, 10**10))
    high_recall = plan_forest(10**4, 0.8, 0.9999, 128)
    assert small.depth < large.depth and small.trees < min(
        large.trees, high_recall.trees
    )
    assert plan_forest(0, 1.0, 0.99, 128).trees == 1
