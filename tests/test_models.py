"""Tests for models against simple baselines on held-out data, and with minimal training data."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from changeflow.functions.times import instant, utc
from changeflow.models.cancellation import CancellationModel
from changeflow.models.delivery_time import DeliveryTimeModel
from changeflow.models.segments import buyer_segments
from changeflow.models.volume import forecast_volume
from changeflow.plans.analytics import queries
from changeflow.shop import ORDERS
from tests.helpers import (
    START_TIME,
    assert_rows,
    at,
    create_df,
    make_order,
    collect_tuples,
    to_naive_arrow,
)

TRAINING_FILTER = "created_at < TIMESTAMP_NTZ '2025-05-15'"


def to_pandas(df):
    return to_naive_arrow(df).to_pandas()


@pytest.fixture(scope="module")
def orders(data):
    orders_pdf = to_pandas(data.read("source_orders")).set_index("order_id")
    hours = (orders_pdf.updated_at - orders_pdf.created_at) / pd.Timedelta(hours=1)
    return orders_pdf.assign(
        method=orders_pdf.payment_method.map(repr),
        is_past=orders_pdf.created_at < "2025-05-15",
        cancelled=orders_pdf.status.map({"cancelled": 1, "delivered": 0}),
        hours=hours.where((orders_pdf.status == "delivered") & (hours >= 0)),
    )


def with_baseline(predictions_df, orders, target, statistic):
    """Return labeled predictions with the per-payment-method training statistic as a baseline."""
    scored_pdf = to_pandas(predictions_df).set_index("order_id")
    assert set(scored_pdf.index) == set(orders.index[orders.created_at >= "2025-05-15"])
    train_pdf = orders[orders.is_past]
    scored_pdf = scored_pdf.join(orders).dropna(subset=target)
    baseline = scored_pdf.method.map(train_pdf.groupby("method")[target].agg(statistic))
    return scored_pdf.assign(baseline=baseline.fillna(train_pdf[target].agg(statistic)))


def roc_auc(scores, labels):
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (
        scores.rank()[labels == 1].sum() / positives - (positives + 1) / 2
    ) / negatives


def test_cancellation_risk_auc_beats_payment_method_baseline(spark, data_dir, orders):
    scored_pdf = with_baseline(
        queries.cancellation_risk(spark, data_dir), orders, "cancelled", "mean"
    )
    assert (scored_pdf.label == scored_pdf.cancelled).all() and scored_pdf.risk.between(
        0, 1
    ).all()
    baseline_auc = roc_auc(scored_pdf.baseline, scored_pdf.label)
    assert roc_auc(scored_pdf.risk, scored_pdf.label) > baseline_auc


def test_delivery_estimate_mae_beats_payment_method_median(spark, data_dir, orders):
    estimates_df = queries.delivery_time_estimate(spark, data_dir)
    scored_pdf = with_baseline(estimates_df, orders, "hours", "median")
    assert np.allclose(scored_pdf.actual_hours, scored_pdf.hours)
    mae = (
        scored_pdf[["estimated_hours", "baseline"]]
        .sub(scored_pdf.hours, axis="index")
        .abs()
        .mean()
    )
    assert mae.estimated_hours < 0.9 * mae.baseline


PREDICTORS = {
    "risk": lambda train_df, test_df: CancellationModel.fit(train_df).score(test_df),
    "estimated_hours": lambda train_df, test_df: DeliveryTimeModel.fit(
        train_df
    ).estimate(test_df),
}


@pytest.mark.parametrize("column", PREDICTORS)
def test_predictions_are_deterministic_without_target_leakage(data, column):
    orders_df = data.read("source_orders")
    predict = PREDICTORS[column]
    masked_df = orders_df.withColumns(
        {"status": lit("cancelled"), "updated_at": col("created_at")}
    )
    actual_df = predict(
        orders_df.where(TRAINING_FILTER).repartition(5), masked_df
    ).select("order_id", column)
    assert_rows(
        actual_df,
        collect_tuples(
            predict(orders_df.where(TRAINING_FILTER), orders_df), "order_id", column
        ),
    )


@pytest.mark.parametrize("column", PREDICTORS)
@pytest.mark.parametrize("statuses", [[], ["delivered"], ["delivered", "cancelled"]])
def test_scores_edge_case_orders_with_minimal_training_data(spark, column, statuses):
    train_df = create_df(
        spark,
        ORDERS.source_schema,
        [make_order(1, status=status) for status in statuses],
    )
    edge_cases = [
        make_order(2, payment_method="unseen", quantity=-1, total_amount=Decimal(-5)),
        {},
    ]
    predictions = collect_tuples(
        PREDICTORS[column](
            train_df, create_df(spark, ORDERS.source_schema, edge_cases)
        ),
        column,
    )
    assert len(predictions) == 2 and all(0 <= value <= 1 for (value,) in predictions)


def test_buyers_are_assigned_to_nearest_centroid(spark, data):
    segments_df = queries.user_segments(spark, data.folder)
    buyers_pdf = to_pandas(segments_df)
    features = buyers_pdf[["recency_days", "order_count", "spend"]].astype(float)
    log_features = np.log1p(features.clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.95
    assert_rows(
        buyer_segments(data.read("source_orders").repartition(3)),
        collect_tuples(segments_df),
    )


def test_buyer_rfm_features_are_exact(spark, data_dir, orders):
    sales_pdf = orders[(orders.status != "cancelled") & orders.created_at.notna()]
    dates = sales_pdf.created_at.dt.normalize()
    expected = [
        (
            user_id,
            (dates.max() - dates[group.index].max()).days,
            len(group),
            group.total_amount.dropna().sum(),
        )
        for user_id, group in sales_pdf.groupby("user_id")
    ]
    assert_rows(queries.user_segments(spark, data_dir).drop("segment"), expected)


@pytest.mark.parametrize("different", [0, 1, 3, 5, 6])
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, different):
    amounts = [Decimal(amount) for amount in range(different)] * 2
    rows = [
        make_order(user_id, user_id=user_id, total_amount=amount)
        for user_id, amount in enumerate(amounts)
    ]
    segments_df = buyer_segments(create_df(spark, ORDERS.source_schema, rows))
    assignments = set(collect_tuples(segments_df, "spend", "segment"))
    assert len(assignments) == different
    assert {segment for _, segment in assignments} == set(range(min(different, 5)))


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(spark, data):
    start = utc("2025-05-25")
    records_df = data.topics().read()
    forecast_df = queries.change_volume_forecast(spark, data.folder)
    forecast_pdf = to_pandas(forecast_df).set_index(["topic", "hour_start"])
    records_pdf = to_pandas(records_df.select("topic", "record_ts"))

    def count_by_hour(lag_days):
        hours = records_pdf.record_ts.dt.floor("h") + pd.Timedelta(days=lag_days)
        return (
            records_pdf.groupby(["topic", hours])
            .size()
            .reindex(forecast_pdf.index, fill_value=0)
        )

    assert len(forecast_pdf) == 168 * records_pdf.topic.nunique()
    assert (forecast_pdf.actual_records == count_by_hour(0)).all() and (
        forecast_pdf.forecast_records >= 0
    ).all()
    assert (forecast_pdf.forecast_records - count_by_hour(0)).abs().sum() < (
        count_by_hour(7) - count_by_hour(0)
    ).abs().sum()

    train_df = records_df.where(col("record_ts") < instant(start))
    train_only_forecast_df = forecast_volume(train_df, start)
    assert_rows(
        train_only_forecast_df.drop("actual_records"),
        collect_tuples(forecast_df.drop("actual_records")),
    )


def test_forecast_uses_full_history(spark):
    def forecast_weekly_total(*hours_ago):
        rows = [("orders", at(hours=-hour)) for hour in hours_ago]
        forecast_df = forecast_volume(
            create_df(spark, "topic string, record_ts timestamp", rows), START_TIME
        )
        return forecast_df.agg(F.sum("forecast_records")).first()[0]

    uniform_hours = range(1, 1100)
    assert forecast_weekly_total(*uniform_hours) == pytest.approx(168)
    assert forecast_weekly_total(*uniform_hours, *[1099] * 100) < 160
