"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Sampling by source alone skews the language distribution, and vice versa. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), solves this by rescaling the sampling rate of each
cell (combination of values) to match each margin in turn until convergence. The fit operates only
on the aggregated cells. Everything in this module runs in the JVM.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from changeflow.llm.documents import WHITESPACE_CHARS, column, uniform
from changeflow.operators.skew import lookup_join
from changeflow.session import shuffle_partitions
from changeflow.sources.scratch import materialize, release

ITERATIONS_PER_CHECK = 4
# Up to this many cells, raking in a single task is faster than shuffling for every margin.
ONE_TASK_CELLS = 50_000
# The rate of a value with too few tokens for its target grows every iteration, so cap it.
_MAX_RATE = 1e100


@dataclass(frozen=True)
class MarginalTarget:
    """The target token distribution over one column's values. Null is treated as a regular value.

    Attributes:
        column: The column name. Its values are compared as strings.
        weights: The relative weight of each value. Unlisted values get no tokens, and the weights
            of values missing from the corpus are redistributed among the others.
        temperature: If ``weights`` is not set, each value is weighted by its token count raised to
            1 / temperature. A temperature of 1 preserves the distribution; higher ones flatten it.
    """

    column: str
    weights: Mapping[str | None, float] | None = None
    temperature: float = 1.0

    def __post_init__(self) -> None:
        if self.temperature <= 0 or any(
            weight < 0 for weight in (self.weights or {}).values()
        ):
            raise ValueError("the temperature must be positive and no weight negative")

    def weight(self, value: Column, token_count: Column) -> Column:
        """Return the weight of ``value`` given its ``token_count`` in the corpus."""
        if self.weights is None:
            return F.pow(token_count, 1 / self.temperature)
        non_null = {
            key: float(weight)
            for key, weight in self.weights.items()
            if key is not None
        }
        weight_map = map_from_arrays(
            lit(list(non_null)).cast("array<string>"),
            lit(list(non_null.values())).cast("array<double>"),
        )
        null_weight = float(self.weights.get(None, 0))
        return when(value.isNull(), null_weight).otherwise(
            coalesce(weight_map[value], lit(0.0))
        )


def word_count(text: Column | str) -> Column:
    """Count words as a proxy for tokens before a tokenizer is chosen. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")), lit(0)).cast(
        "long"
    )


def minhash_topic(text: Column | str, topics: int = 8) -> Column:
    """Assign a coarse topic id for unlabeled corpora, or null if the text has no long words.

    The content word with the minimum hash determines the topic, so the probability that two texts
    share a topic is at least the Jaccard similarity of their vocabularies. This needs no model and
    works for any language with space-separated words.
    """
    content_words = regexp_extract_all(text, lit(r"\p{L}{5,}"), 0)
    min_hash = array_min(transform(content_words, lambda word: xxhash64(lower(word))))
    return pmod(min_hash, lit(topics)).cast("int")


def sample_to_targets(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    keep_share: float,
    tokens_col: str = "n_tokens",
    seed: int = 0,
    tolerance: float = 1e-4,
    max_iterations: int = 200,
) -> DataFrame:
    """Add each document's calibrated sampling ``probability`` and a ``kept`` flag.

    Sampling is without replacement. A value with too few tokens to meet its target is kept in full,
    and the shortfall is spread proportionally over the others. Null or negative token counts are
    treated as zero. The random draw depends only on the seed and ``doc_id``, so it is deterministic
    and identical for rows with the same id, including null. Empty input gives an empty result.
    Existing ``probability`` and ``kept`` columns are overwritten.

    Args:
        docs: Rows with ``doc_id``, the margin columns and ``tokens_col``; text is not required. The
            input is scanned more than once, so it should be cheap to read.
        margins: The target distributions. Later ones take precedence if they conflict.
        keep_share: The fraction of all tokens to sample.
        tokens_col: The column holding each document's token count.
        seed: The random seed for sampling.
        tolerance: The fit has converged once no probability changes by more than this.
        max_iterations: The maximum number of passes over the margins before stopping with a warning.
    """
    if not margins or not 0 < keep_share <= 1:
        raise ValueError("mixing needs a margin, and a share above 0 and at most 1")
    keys = [f"value_{i}" for i in range(len(margins))]
    key_cols = [
        column(margin.column).cast("string").alias(key)
        for margin, key in zip(margins, keys)
    ]
    token_count = greatest(column(tokens_col).cast("double"), lit(0.0))
    cells = materialize(docs.groupBy(*key_cols).agg(F.sum(token_count).alias("tokens")))
    cell_targets = _with_targets(cells, dict(zip(keys, margins)), keep_share)
    fitted = _rake(cell_targets, keys, tolerance, max_iterations)
    release(cells)

    rates = fitted.select(*keys, _sampling_probability().alias("probability"))
    keyed_docs = docs.select(*key_cols, struct("*").alias("row"))
    joined = lookup_join(keyed_docs, rates, keys, null_matches_null=True)
    other_cols = [
        name for name in docs.columns if name.lower() not in ("probability", "kept")
    ]
    draw = uniform(lit(seed), col("row")["doc_id"].cast("long"))
    return joined.select(
        *[col("row")[name].alias(name) for name in other_cols],
        "probability",
        (draw < col("probability")).alias("kept"),
    )


def _with_targets(
    cells: DataFrame, margins: Mapping[str, MarginalTarget], keep_share: float
) -> DataFrame:
    """Add one column per margin with the target token count for the cell's value."""
    cell_targets = cells
    for key, margin in margins.items():
        token_count = F.sum("tokens")
        weight = when(token_count > 0, margin.weight(col(key), token_count)).otherwise(
            0.0
        )
        weights = cells.groupBy(key).agg(
            token_count.alias("supply"), weight.alias("weight")
        )
        total_tokens, total_weight = weights.agg(
            F.sum("supply"), F.sum("weight")
        ).first()
        tokens_per_weight = (
            keep_share * total_tokens / total_weight if total_weight else 0.0
        )
        targets = weights.select(
            key, (col("weight") * tokens_per_weight).alias(f"{key}_target")
        )
        cell_targets = lookup_join(cell_targets, targets, [key], null_matches_null=True)
    return cell_targets


def _sampling_probability() -> Column:
    return least("rate", lit(1.0))


def _rake(
    cells: DataFrame, keys: Sequence[str], tolerance: float, max_iterations: int
) -> DataFrame:
    """Add the ``rate`` column computed by iterative proportional fitting."""
    salt = pmod(xxhash64(*keys), lit(shuffle_partitions(cells.sparkSession)))
    fitted = materialize(cells.withColumns({"rate": lit(1.0), "salt": salt}))
    rake_fn = (
        _rake_single_partition if fitted.count() <= ONE_TASK_CELLS else _rake_salted
    )
    for _ in range(0, max_iterations, ITERATIONS_PER_CHECK):
        with_baseline = fitted.withColumn("before", _sampling_probability())
        previous = fitted
        fitted = rake_fn(with_baseline, list(keys) * ITERATIONS_PER_CHECK)
        release(previous)
        if fitted.where(
            F.abs(_sampling_probability() - col("before")) > tolerance
        ).isEmpty():
            return fitted
    warnings.warn(
        f"the mixture still moved after {max_iterations} sweeps", stacklevel=3
    )
    return fitted


def _rake_single_partition(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    raked = cells.coalesce(1)
    for key in keys:
        expected = _expected_tokens().over(Window.partitionBy(key))
        raked = raked.withColumn("rate", _raked_rate(key, expected))
    return materialize(raked)


def _rake_salted(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rake with salted keys to avoid skew: one language may have cells for millions of sites."""
    for key in keys:
        salted_key = struct(key, "salt")
        partial_sums = cells.groupBy(key, "salt").agg(
            _expected_tokens().alias("expected")
        )
        expected = F.sum("expected").over(Window.partitionBy(key))
        totals = partial_sums.select(
            salted_key.alias("share"), expected.alias("expected")
        )
        joined = cells.join(totals, salted_key == col("share"))
        raked = joined.withColumn("rate", _raked_rate(key, col("expected")))
        previous = cells
        cells = materialize(raked.select(cells.columns))
        release(previous)
    return cells


def _expected_tokens() -> Column:
    return F.sum(col("tokens") * _sampling_probability())


def _raked_rate(key: str, expected: Column) -> Column:
    factor = coalesce(try_divide(f"{key}_target", expected), lit(0.0))
    return least(col("rate") * factor, lit(_MAX_RATE))
