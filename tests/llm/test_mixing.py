"""Tests for raking to multiple marginal targets and sampling with the fitted probabilities."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from changeflow.llm import mixing, queries
from changeflow.llm.mixing import (
    MarginalTarget,
    sample_to_targets,
    minhash_topic,
    word_count,
)
from tests.helpers import assert_rows, collect_dicts, create_df, collect_tuples
from tests.llm.corpus import documents

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
MARGINS = [
    MarginalTarget("source", {"web": 2, "books": 1, None: 1}),
    MarginalTarget("lang", {"en": 3, "de": 2, "absent": 9}),
    MarginalTarget("topic", temperature=1e9),
]


@pytest.fixture(scope="module")
def profiles(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 2, 1])[0]
        lang = "en" if rng.random() < (0.85 if source == "web" else 0.4) else "de"
        topic = rng.choices(range(3), [3, 1, 2] if lang == "en" else [1, 2, 2])[0]
        rows.append((doc_id, source, lang, topic, rng.randrange(1, 200)))
    return create_df(spark, SCHEMA, rows)


def compute_token_shares(rows, group_col, weight_col):
    token_counts = Counter()
    for row in rows:
        token_counts[row[group_col]] += row["n_tokens"] * row[weight_col]
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


def test_sample_meets_all_marginal_targets(profiles):
    rows = collect_dicts(sample_to_targets(profiles, MARGINS, keep_share=0.3))
    targets = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25, "spam": 0},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    for column, target_shares in targets.items():
        assert compute_token_shares(rows, column, "probability") == pytest.approx(
            target_shares, abs=1e-4
        )
        assert compute_token_shares(rows, column, "kept") == pytest.approx(
            target_shares, abs=0.02
        )
    expected_tokens = sum(row["n_tokens"] * row["probability"] for row in rows)
    assert expected_tokens == pytest.approx(0.3 * sum(row["n_tokens"] for row in rows))


def test_sample_is_independent_of_execution_plan(profiles, monkeypatch, request):
    expected = collect_tuples(
        sample_to_targets(profiles, MARGINS[:2], 0.3), "doc_id", "kept"
    )
    monkeypatch.setattr(mixing, "ONE_TASK_CELLS", 0)
    request.getfixturevalue("without_broadcast")
    resampled_df = sample_to_targets(profiles.repartition(5), MARGINS[:2], 0.3)
    assert_rows(resampled_df.select("doc_id", "kept"), expected)


def test_redistributes_shortfall_from_undersized_source(spark):
    rows = [(1, "tiny", None, 0, 10), (2, "a", None, 0, 490), (3, "b", None, 0, 500)]
    rows += [(None, "empty", None, None, None), (None, "a", None, None, -5)]
    uniform_target = MarginalTarget("source", {"tiny": 1, "a": 1, "b": 1, "empty": 1})
    sampled_df = sample_to_targets(
        create_df(spark, SCHEMA, rows),
        [uniform_target, MarginalTarget("lang")],
        keep_share=0.6,
    )
    expected = {"tiny": 1, "a": 295 / 490, "b": 295 / 500, "empty": 0}
    assert dict(collect_tuples(sampled_df, "source", "probability")) == pytest.approx(
        expected, abs=0.01
    )


def test_texts_with_shared_vocabulary_get_same_topic(spark):
    docs = documents(
        spark, ["Rivers carry water", "water, rivers and\tcarry!", "a b", None]
    )
    profiled_df = docs.orderBy("doc_id").select(
        minhash_topic("text"), word_count("text")
    )
    (first_topic, _), (second_topic, n_words), *rest = map(tuple, profiled_df.collect())
    assert (
        first_topic == second_topic and n_words == 4 and rest == [(None, 2), (None, 0)]
    )


def test_sample_corpus_language_shares_are_temperature_scaled(spark, data_dir):
    rows = collect_dicts(
        queries.raked_mixture(spark, data_dir).withColumn("all", lit(1))
    )
    weights = {
        lang: share ** (1 / 1.4)
        for lang, share in compute_token_shares(rows, "lang", "all").items()
    }
    expected = {
        lang: weight / sum(weights.values()) for lang, weight in weights.items()
    }
    assert compute_token_shares(rows, "lang", "probability") == pytest.approx(
        expected, abs=1e-3
    )
