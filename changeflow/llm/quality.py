"""Text quality rules, evaluated once per document and stored in a reusable ledger.

The ledger holds each document's measurements and one bit for every rule that it fails. A policy
is a versioned set of rules, represented as a bitmask. Applying a different policy or measuring a
rule's impact reads one integer per document instead of rescanning the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from changeflow.functions.rows import sum_or_zero
from changeflow.llm.arrays import parent_indices, mix64, segment_sums
from changeflow.llm.documents import DOCUMENT_KEY, document_key
from changeflow.llm.tasks import Columns, add_columns
from changeflow.llm.words import Words, is_whitespace
from changeflow.sources.scratch import materialize

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

MEASUREMENTS = {
    "n_words": "runs of characters between blanks",
    "word_chars": "code points in words",
    "n_symbols": "characters that are among SYMBOLS",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text has more than once",
    "n_stutters": "words that equal the word before them",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
}


@dataclass(frozen=True)
class Rule:
    """A quality check that can reject a document.

    Attributes:
        bit: Position in ``failure_bits``, from 0 to 62. Never reuse it for another rule.
        name: Rule name shown in reports.
        fails_when: SQL predicate on the ``MEASUREMENTS``; null counts as a pass.
    """

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "stuttering", "100 * n_stutters > 30 * n_words"),
    Rule(5, "shouting", "100 * n_capitals > 50 * word_chars"),
    Rule(6, "mostly_digits", "100 * n_digits > 60 * word_chars"),
    Rule(7, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass, with a ``version`` that is recorded in the results."""

    version: str
    rules: Sequence[Rule]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum({1 << rule.bit for rule in self.rules})

    def violations(self) -> Column:
        """Return a ledger row's ``failure_bits`` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask)

    def accepts(self) -> Column:
        """Return whether a ledger row passes every rule of this policy."""
        return self.violations() == 0


MINIMAL_POLICY = QualityPolicy("minimal-1", RULES[:2])
STANDARD_POLICY = QualityPolicy("standard-1", RULES[:8])


def evaluate_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the ``MEASUREMENTS`` and ``failure_bits`` of each full text, without a shuffle.

    Rows are evaluated independently, so duplicates and null ids need no special handling. Null text
    is treated as empty: all measurements are zero, which fails ``too_few_words``. Empty input
    returns an empty result. Existing columns with the output names are overwritten.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit <= 62 for bit in bits):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    schema = pa.schema([(name, pa.int64()) for name in MEASUREMENTS])
    failure_flags = [
        when(expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    ]
    measurements_df = add_columns(docs, ["text"], _compute_measurements, schema)
    return measurements_df.withColumn(
        "failure_bits", sum(failure_flags, lit(0).cast("long"))
    )


def build_quality_ledger(
    docs: DataFrame, rules: Sequence[Rule] = RULES, path: str | None = None
) -> DataFrame:
    """Write the output of ``evaluate_rules``, keyed by ``DOCUMENT_KEY``, and read it back.

    ``path`` must not already exist. If omitted, the ledger lasts until the application ends.
    """
    evaluated_df = evaluate_rules(docs.select(*document_key(), "text"), rules)
    ledger_df = evaluated_df.select(*DOCUMENT_KEY, *MEASUREMENTS, "failure_bits")
    if path is None:
        return materialize(ledger_df)
    ledger_df.write.parquet(path)
    return docs.sparkSession.read.schema(ledger_df.schema).parquet(path)


def apply_policy(
    ledger_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add a ``kept`` flag and the version of the applied ``policy`` to each row."""
    return ledger_df.withColumns(
        {"kept": policy.accepts(), "policy": lit(policy.version)}
    )


def ablate_rules(
    ledger_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Measure the impact of each ``rule`` in a policy. An empty ledger returns no rows.

    Returns:
        Document and word counts for the rows that fail the rule, and for those that fail only
        that rule and would be kept without it.
    """
    violation_counts_df = ledger_df.groupBy(
        policy.violations().alias("violations")
    ).agg(count("*").alias("docs"), F.sum("n_words").alias("words"))
    rule_structs = [
        struct(
            lit(rule.name).alias("rule"), lit(1 << rule.bit).cast("long").alias("flag")
        )
        for rule in policy.rules
    ]
    violations = col("violations")
    flag = col("flag")
    conditions = {
        "failed": violations.bitwiseAND(flag) != 0,
        "regained": violations == flag,
    }
    agg_exprs = [
        sum_or_zero(when(condition, col(unit))).alias(f"{unit}_{outcome}")
        for outcome, condition in conditions.items()
        for unit in ("docs", "words")
    ]
    return (
        violation_counts_df.select("*", inline(array(*rule_structs)))
        .groupBy("rule")
        .agg(*agg_exprs)
    )


def _compute_measurements(texts: pa.Array) -> Columns:
    words = Words(texts)
    data = words.data

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))

    is_space_or_continuation = is_whitespace(data) | ((data & 0xC0) == 0x80)
    line_counts = np.array(
        [_count_lines(text) for text in texts.cast(pa.binary()).to_pylist()]
    )
    measurements = {
        "n_words": words.counts,
        "word_chars": np.diff(words.text_bounds)
        - count_bytes(is_space_or_continuation),
        "n_symbols": count_bytes(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_lines": line_counts[:, 0],
        "n_dup_lines": line_counts[:, 1],
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.bounds),
        "n_stutters": segment_sums(_repeats_previous(words), words.bounds),
        "n_capitals": count_bytes((data >= ord("A")) & (data <= ord("Z"))),
        "n_digits": count_bytes((data >= ord("0")) & (data <= ord("9"))),
    }
    return [measurements[name] for name in MEASUREMENTS]


def _count_lines(text: bytes | None) -> tuple[int, int]:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _in_repeated_window(words: Words) -> np.ndarray:
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    # Salt each hash with its document index so that all windows can be sorted together.
    hashes += mix64(parent_indices(words.bounds)[window_starts].view(np.uint64))
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = window_starts[
        np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated


def _repeats_previous(words: Words) -> np.ndarray:
    is_repeated = np.zeros(len(words.starts) + 1, bool)
    is_repeated[1:-1] = words.hashes[1:] == words.hashes[:-1]
    is_repeated[words.bounds] = False
    return is_repeated[:-1]
