"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, timestamp_seconds, when

from changeflow.functions.times import epoch_ms
from changeflow.operators import sketches
from changeflow.operators.decode import change_times
from changeflow.plans.analytics import queries
from tests.helpers import ms, records, collect_tuples


def test_buyer_estimates_are_within_five_percent(spark, data):
    orders_df = data.read("lake_orders").dropna(subset=["user_id", "created_at"])
    buyer_days = {
        (user, created_at.date())
        for user, created_at in collect_tuples(orders_df, "user_id", "created_at")
    }
    estimates = collect_tuples(queries.approx_distinct_buyers(spark, data.folder))
    assert sorted(row[0] for row in estimates) == sorted({day for _, day in buyer_days})
    for window_end, *window_estimates in estimates:
        for window_days, estimate in zip((1, 7, 30), window_estimates):
            exact_count = len(
                {
                    user
                    for user, day in buyer_days
                    if 0 <= (window_end - day).days < window_days
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_buyer_estimates_are_accurate_at_high_cardinality(spark):
    lake_df = spark.range(600_000).select(
        col("id").cast("int").alias("user_id"),
        timestamp_seconds("id").alias("created_at"),
    )
    latest_row = max(
        collect_tuples(sketches.active_buyers(sketches.daily_buyer_sketches(lake_df)))
    )
    assert latest_row[1:] == pytest.approx((81_600, 600_000, 600_000), rel=0.05)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data):
    lags = defaultdict(list)
    change_times_df = change_times(data.topics().read(), ["topic", "record_ts"]).where(
        "change_ms >= 0"
    )
    for topic, record_ts, change_ms in collect_tuples(change_times_df):
        lags[topic, record_ts.date()].append(epoch_ms(record_ts) - change_ms)
    daily_stats = collect_tuples(queries.approx_delivery_lag(spark, data.folder))
    assert len(daily_stats) == len(lags)
    for topic, day, count, max_lag, *estimates in daily_stats:
        exact_lags = sorted(lags[topic, day])
        assert (count, max_lag) == (len(exact_lags), exact_lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert bisect_left(exact_lags, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(exact_lags, estimate) >= (quantile - 0.005) * count - 1


def test_extreme_lag_estimates_stay_within_observed_range(spark):
    extremes_df = records(spark, [{"__ts_ms": 2**63 - 2}, {"__ts_ms": -1}])
    (lag_stats,) = collect_tuples(sketches.delivery_lag(extremes_df))
    assert lag_stats[2:] == (1, *[ms() - (2**63 - 2)] * 4)


def assert_hot_keys(hot_keys, df):
    for column in df.columns:
        counts = Counter(
            value for (value,) in collect_tuples(df.dropna(subset=[column]), column)
        )
        total = counts.total()
        reported = {row[1]: row[2:] for row in hot_keys if row[0] == column}
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= set(reported)
        for value, (estimate, non_null_count) in reported.items():
            assert counts[value] >= 0.004 * total and non_null_count == total
            assert estimate == pytest.approx(counts[value], abs=0.001 * total)


def test_detects_hot_keys_in_lake_orders(spark, data):
    hot_keys = collect_tuples(queries.approx_hot_keys(spark, data.folder))
    assert_hot_keys(
        hot_keys, data.read("lake_orders").select("order_id", "user_id", "product_id")
    )


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    # Key -1 accounts for exactly 0.5% of the rows, and key -2 for just under 0.4%.
    key = (
        when(col("id") % 200 == 0, -1)
        .when(col("id") % 252 == 1, -2)
        .otherwise(col("id"))
    )
    df = spark.range(400_000, numPartitions=5).select(key.alias("key"))
    assert_hot_keys(collect_tuples(sketches.find_hot_keys(df, ["key"])), df)
