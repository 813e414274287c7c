"""Tests for quality metrics, filtering policies and rule ablations."""

import random
from collections import Counter

import pytest

from changeflow.llm import quality, queries
from tests.helpers import (
    assert_rows,
    collect_dicts,
    create_df,
    get_physical_plan,
    collect_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    get_ngrams,
    read_sample_rows,
    split_words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = get_ngrams(words, 5)
    counts = Counter(ngrams)
    repeat_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab#é \n\r", k=rng.randrange(300))) for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a\na\n a\n \n \na\r",
        "a b c d e",
        "a b c d e",
        "z " * 50_000,
    ]
    metrics_df = quality.evaluate_rules(documents(spark, texts)).select(METRIC_COLUMNS)
    assert_rows(
        metrics_df,
        [
            (doc_id, *compute_expected_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_each_rule_violation_sets_its_failure_bit(spark):
    words = [word.replace("w", "word") for word in random_words(random.Random(2), 40)]
    failing_texts = {
        "too_few_words": " ".join(words[:9]),
        "repeated_passages": " ".join(words + words[:6]),
        "many_symbols": " ".join(f"{word}#" for word in words),
        "repeated_lines": " ".join(words) + "\nmenu" * 5,
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "shouting": " ".join(words).upper(),
        "mostly_digits": " ".join(str(1000 + number) for number in range(40)),
        "odd_word_length": " ".join(word * 3 for word in words),
    }
    docs = documents(spark, [*failing_texts.values(), " ".join(words[:10])])
    bitmasks = {rule.name: 1 << rule.bit for rule in quality.RULES}
    expected = [
        *enumerate(bitmasks[name] for name in failing_texts),
        (len(failing_texts), 0),
    ]
    assert_rows(quality.evaluate_rules(docs).select("doc_id", "failure_bits"), expected)


def test_persisted_ledger_is_reusable_across_policies(spark, tmp_path):
    uppercase_text = "A BIG LOUD TEXT THAT HAS JUST OVER TEN WORDS IN IT"
    quality.build_quality_ledger(
        documents(spark, [uppercase_text, None]), path=str(tmp_path / "ledger")
    )
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    for policy, should_keep in [
        (quality.MINIMAL_POLICY, True),
        (quality.STANDARD_POLICY, False),
    ]:
        result_df = quality.apply_policy(ledger_df, policy).select(
            "doc_id", "kept", "policy"
        )
        assert_rows(
            result_df, [(0, should_keep, policy.version), (1, False, policy.version)]
        )


def test_ablation_counts_rejections_unique_to_each_rule(spark):
    rows = [(0b001, 1), (0b011, 10), (0b110, 100), (0b100, 1000), (0, 5)]
    ledger_df = create_df(spark, "failure_bits long, n_words long", rows)
    assert_rows(
        quality.ablate_rules(ledger_df, quality.MINIMAL_POLICY),
        [("too_few_words", 2, 11, 1, 1), ("repeated_passages", 2, 110, 1, 100)],
    )


def test_rejects_rules_with_duplicate_bits(spark):
    with pytest.raises(ValueError):
        quality.evaluate_rules(documents(spark, []), [quality.RULES[0]] * 2)


def test_policy_filter_evaluates_udf_once_without_shuffle(spark, data_dir):
    evaluated_df = quality.evaluate_rules(queries.read_documents(spark, data_dir))
    plan = get_physical_plan(evaluated_df.where(quality.STANDARD_POLICY.accepts()))
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sample_corpus_results_match_quality_labels(spark, data_dir):
    result_df = queries.quality_verdicts(spark, data_dir)
    expected = [
        (row["doc_id"], *compute_expected_metrics(row["text"]))
        for row in read_sample_rows(data_dir)
    ]
    assert sorted(collect_tuples(result_df, *METRIC_COLUMNS)) == sorted(expected)
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(result_df)}
    labelled_rows = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in read_sample_rows(data_dir, "labels")
    ]
    matches = [
        row["kept"] == label for row, label in labelled_rows if not row["base_failed"]
    ]
    assert sum(matches) >= 0.99 * len(matches)
    assert not any(row["kept"] and row["base_failed"] for row in rows_by_id.values())
