"""Approximate aggregations using fixed-size sketches, which avoid shuffling the raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    unix_millis,
    when,
)

from changeflow.functions.rows import all_not_null
from changeflow.functions.times import derive_date
from changeflow.operators.decode import change_times

# 2**14 registers keep the standard error of a distinct count below 1%.
_HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# Tracking this many values keeps the error of every count below 0.03% of all rows.
_TRACKED_VALUES = 10_000
# Per-task sketches are first merged into this many partial sketches, so no task merges them all.
_MERGE_FAN_IN = 64


def daily_buyer_sketches(lake: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of buyers per ``order_date``."""
    return (
        lake.where(all_not_null("user_id", "created_at"))
        .groupBy(derive_date("created_at").alias("order_date"))
        .agg(hll_sketch_agg("user_id", _HLL_PRECISION).alias("sketch"))
    )


def active_buyers(
    sketches: DataFrame, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over the trailing ``periods`` (in days) from daily sketches."""
    age = col("age")
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(periods) - 1)))
    )
    estimates = {
        f"buyers_{days}d": hll_sketch_estimate(
            hll_union_agg(when(age < days, col("sketch")))
        )
        for days in periods
    }
    days = exploded.groupBy(date_add("order_date", age).alias("order_date")).agg(
        F.min(age).alias("youngest"),
        *[value.alias(name) for name, value in estimates.items()],
    )
    return days.where(col("youngest") == 0).drop("youngest")


def delivery_lag(records: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag from change time to record time, per topic and day."""
    changes = change_times(records, ["topic", "record_ts"]).where(col("change_ms") >= 0)
    lag = unix_millis("record_ts") - col("change_ms")
    daily_stats = changes.groupBy(
        "topic", derive_date("record_ts").alias("record_date")
    ).agg(
        count("*").alias("record_count"),
        F.min(lag).alias("min_lag_ms"),
        F.max(lag).alias("max_lag_ms"),
        percentile_approx(lag, list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "found"
        ),
    )
    # Clamp to the observed range: the sketch stores doubles, so extreme lags can round outside it.
    quantiles = [
        least(greatest(col("found")[index], "min_lag_ms"), "max_lag_ms").alias(name)
        for index, name in enumerate(_LAG_QUANTILES)
    ]
    return daily_stats.select(
        "topic", "record_date", "record_count", "max_lag_ms", *quantiles
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find values that make up at least ``min_share`` of an integer column's non-null rows.

    The threshold is 10% below ``min_share``, so estimation error causes no false negatives.
    """
    threshold = 0.9 * min_share
    max_tracked = max(_TRACKED_VALUES, math.ceil(50 / min_share))
    keys = df.select(*[col(name).cast("bigint") for name in columns])
    values = keys.unpivot([], list(columns), "key_column", "key_value").where(
        all_not_null("key_value")
    )
    partial_sketches = (
        values.withColumn("branch", pmod(spark_partition_id(), _MERGE_FAN_IN))
        .groupBy("key_column", "branch")
        .agg(
            count("*").alias("filled_rows"),
            expr(f"approx_top_k_accumulate(key_value, {max_tracked})").alias("summary"),
        )
    )
    merged_sketches = partial_sketches.groupBy("key_column").agg(
        F.sum("filled_rows").alias("filled_rows"),
        expr(f"approx_top_k_combine(summary, {max_tracked})").alias("summary"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(summary, {math.ceil(2 / threshold)})"))
    candidates = merged_sketches.select(
        "key_column", top_k.alias("key_value", "estimated_rows"), "filled_rows"
    )
    return candidates.where(col("estimated_rows") >= threshold * col("filled_rows"))
