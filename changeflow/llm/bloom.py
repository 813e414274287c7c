"""A size-bounded Bloom filter that is built and queried entirely in the JVM.

It prefilters rows against a set of any size without shuffling them, and has no false negatives.
A set that needs more than ``MAX_WORDS`` only increases the false positive rate.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    inline,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

# Each text needs hundreds of lookups, so keep the false positive rate to about six per million.
BITS_PER_MEMBER = 32
NUM_HASHES = 8
# Maximum filter size in 64-bit words (32 MB).
MAX_WORDS = 2**22

_PAGE_WORDS = 4096


def build_bloom_filter(members_df: DataFrame, value_col: str) -> DataFrame:
    """Build a Bloom filter over ``value_col``, returned as one row with one ``filter`` column."""
    size = min(math.ceil(max(members_df.count(), 1) * BITS_PER_MEMBER / 64), MAX_WORDS)
    positions = [
        struct(*_bit_position(col(value_col), seed, lit(size)))
        for seed in range(NUM_HASHES)
    ]
    zero_words_df = members_df.sparkSession.range(size).select("id", lit(0))
    bits_df = members_df.select(inline(array(*positions))).union(zero_words_df)
    words_df = bits_df.groupBy("word").agg(bit_or("bit").alias("content"))
    # Pre-aggregate words into pages so that the final task reads few rows.
    pages_df = words_df.groupBy(_page_index(col("word")).alias("page")).agg(
        _collect_sorted("word")
    )
    return pages_df.agg(
        struct(lit(size).alias("size"), _collect_sorted("page")).alias("filter")
    )


def may_contain(bloom_filter: Column, value: Column) -> Column:
    """Test ``value`` against a filter from ``build_bloom_filter``. False positives are possible."""

    def is_bit_set(word: Column, bit: Column) -> Column:
        return (
            bloom_filter["content"][_page_index(word)][word % _PAGE_WORDS].bitwiseAND(
                bit
            )
            != 0
        )

    bit_checks = [
        is_bit_set(*_bit_position(value, seed, bloom_filter["size"]))
        for seed in range(NUM_HASHES)
    ]
    return reduce(operator.and_, bit_checks)


def passes_bloom_filter(filter_df: DataFrame, value_col: str) -> Column:
    """Return whether the Bloom filter in ``filter_df`` may contain each row's ``value_col``.

    Unlike a join, this never copies the filter into the rows.
    """
    return (
        broadcast(filter_df)
        .where(may_contain(col("filter"), col(value_col).outer()))
        .exists()
    )


def _bit_position(value: Column, seed: int, size: Column) -> tuple[Column, Column]:
    hashed = xxhash64(lit(seed), value)
    bit = call_function(
        "shiftleft", lit(1).cast("long"), hashed.bitwiseAND(63).cast("int")
    )
    return (shiftrightunsigned(hashed, 6) % size).alias("word"), bit.alias("bit")


def _page_index(word: Column) -> Column:
    return floor(word / _PAGE_WORDS)


def _collect_sorted(sort_col: str) -> Column:
    return sort_array(collect_list(struct(sort_col, "content")))["content"].alias(
        "content"
    )
