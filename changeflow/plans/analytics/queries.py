"""Queries for order and buyer reports, sketch-based estimates and predictions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from changeflow.functions.times import utc
from changeflow.models.cancellation import CancellationModel, cancellation_label
from changeflow.models.delivery_time import DeliveryTimeModel, delivery_hours
from changeflow.models.segments import buyer_segments
from changeflow.models.volume import forecast_volume
from changeflow.operators import reports, sketches
from changeflow.plans.dataset import Dataset, write_and_read_back
from changeflow.shop import FACT_TABLE

# The order models train on orders created before this date and score those created on or after it.
SCORED_FROM = date(2025, 5, 15)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily orders and revenue, with a trailing week and a month-to-date total."""
    dataset = Dataset(spark, data_dir)
    return reports.daily_revenue(dataset.read(FACT_TABLE), dataset.dimensions())


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fact table by month, status and payment method, with every subtotal."""
    dataset = Dataset(spark, data_dir)
    return reports.revenue_cube(dataset.read(FACT_TABLE), dataset.dimensions())


def top_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by revenue for each month."""
    return reports.top_products_monthly(Dataset(spark, data_dir).read("source_orders"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each monthly cohort of new buyers."""
    return reports.cohort_retention(Dataset(spark, data_dir).read(FACT_TABLE))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily buyer sketches and estimate distinct buyers per day, week and month."""
    daily_sketches = sketches.daily_buyer_sketches(
        Dataset(spark, data_dir).read("lake_orders")
    )
    return sketches.active_buyers(write_and_read_back(daily_sketches, "buyer_sketches"))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from source change to topic record, per topic and day."""
    return sketches.delivery_lag(Dataset(spark, data_dir).topics().read())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders, users and products that account for at least 0.5% of lake rows."""
    lake = Dataset(spark, data_dir).read("lake_orders")
    return sketches.find_hot_keys(lake, ["order_id", "user_id", "product_id"])


def _split_orders_by_date(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    orders = Dataset(spark, data_dir).read("source_orders")
    is_before_cutoff = col("created_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    return orders.where(is_before_cutoff), orders.where(~is_before_cutoff)


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = SCORED_FROM
) -> DataFrame:
    """Train on orders before the cutoff date and score the rest for cancellation risk."""
    training_orders, scoring_orders = _split_orders_by_date(spark, data_dir, cutoff)
    scored = CancellationModel.fit(training_orders).score(scoring_orders)
    return scored.select("order_id", cancellation_label().alias("label"), "risk")


def delivery_time_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = SCORED_FROM
) -> DataFrame:
    """Train on orders before the cutoff date and predict delivery time for the rest."""
    training_orders, scoring_orders = _split_orders_by_date(spark, data_dir, cutoff)
    predictions = DeliveryTimeModel.fit(training_orders).estimate(scoring_orders)
    return predictions.select(
        "order_id", delivery_hours().alias("actual_hours"), "estimated_hours"
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return buyer_segments(Dataset(spark, data_dir).read("source_orders"))


def change_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = utc("2025-05-25")
) -> DataFrame:
    """Forecast each topic's hourly record volume for a week, alongside the actual volume."""
    return forecast_volume(
        Dataset(spark, data_dir).topics(for_decoding=False).read(), start
    )
