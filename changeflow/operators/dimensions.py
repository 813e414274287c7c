"""Build and extend the dimension tables of the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    month,
    sequence,
    struct,
    when,
    year,
)

from changeflow.functions.rows import (
    is_distinct_from,
    all_not_null,
    enumerate_names,
    sum_or_zero,
)
from changeflow.functions.times import DAY, day_to_date, period_number
from changeflow.operators.lake_rows import get_latest_orders
from changeflow.operators.rules import assign_ids
from changeflow.shop import CANCELLED, STATUSES
from changeflow.sources.scratch import materialize


def build_dim_date(lake: DataFrame) -> DataFrame:
    """Build one row per UTC day from the first order to the last, keyed by ``yyyyMMdd``."""
    day = period_number("created_at", DAY)
    day_range = lake.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    days = day_range.select(explode(sequence("first", "last")).alias("day"))
    date = day_to_date(col("day"))
    date_key = year(date).cast("bigint") * 10_000 + month(date) * 100 + F.day(date)
    return days.select(date_key.alias("date_key"), date.alias("full_date"))


def find_missing_dates(dim_date: DataFrame, lake: DataFrame) -> DataFrame:
    """Return dates in the lake's range missing from ``dim_date``, skipping key collisions."""
    missing = build_dim_date(lake).join(dim_date, "full_date", "left_anti")
    existing = dim_date.where(all_not_null("full_date"))
    return missing.join(existing, "date_key", "left_anti").select(
        "date_key", "full_date"
    )


def build_dim_status(
    spark: SparkSession, statuses: Sequence[str] = STATUSES
) -> DataFrame:
    """Build the status dimension, keyed by 1-based position in ``statuses``."""
    key = (col("position") + 1).cast("bigint").alias("status_key")
    return enumerate_names(spark, statuses).select(
        key, col("name").alias("status_name")
    )


def status_coverage(dim_status: DataFrame, lake: DataFrame) -> DataFrame:
    """Return the status dimension with ``lake_rows``, the lake row count for each status."""
    counts = lake.groupBy(col("status").alias("status_name")).agg(
        count("*").alias("lake_rows")
    )
    coverage = dim_status.join(counts, "status_name", "left").fillna(0, ["lake_rows"])
    return coverage.select("status_key", "status_name", "lake_rows")


def find_new_payment_methods(dim_payment: DataFrame, lake: DataFrame) -> DataFrame:
    """Return new payment methods, assigning surrogate keys in name order after the current max."""
    names = lake.select(col("payment_method").alias("method_name")).dropna()
    new_methods = materialize(
        names.distinct().join(dim_payment, "method_name", "left_anti")
    )
    keyed_methods = assign_ids(
        new_methods, dim_payment, "payment_method_key", ["method_name"]
    )
    return keyed_methods.select("payment_method_key", "method_name")


def build_dim_user(lake: DataFrame) -> DataFrame:
    """Aggregate each buyer's first and last order times, order count, spend and top payment method."""
    paid_amount = when(is_distinct_from(col("status"), CANCELLED), col("total_amount"))
    by_method = (
        get_latest_orders(lake)
        .where(all_not_null("user_id"))
        .groupBy(col("user_id").alias("user_key"), "payment_method")
        .agg(
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
            count("*").alias("order_count"),
            sum_or_zero(paid_amount).alias("spend"),
        )
    )
    sort_key = struct(-col("order_count"), "payment_method")
    most_used_method = min_by(
        "payment_method", when(all_not_null("payment_method"), sort_key)
    )
    return by_method.groupBy("user_key").agg(
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
        F.sum("order_count").alias("order_count"),
        F.sum("spend").alias("spend"),
        most_used_method.alias("usual_method"),
    )


def product_price_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 product dimension with the validity period of each price.

    The daily price is the most frequent order price, with ties going to the highest. Aggregating
    by day first limits each window partition to one row per day, even for best-selling products.
    """
    daily_prices = (
        orders.where(all_not_null("created_at"))
        .groupBy("product_id", col("created_at").cast("date").alias("day"), "price")
        .count()
        .groupBy("product_id", "day")
        .agg(
            max_by("price", struct("count", "price")).alias("price"),
            F.sum("count").alias("orders"),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    price_changed = is_distinct_from(col("price"), lag("price").over(product_window))
    periods = (
        daily_prices.withColumn("opened", when(price_changed, col("day")))
        .withColumn("day", F.max("opened").over(product_window))
        .groupBy("product_id", "day", "price")
        .agg(F.sum("orders").alias("order_count"))
    )
    return periods.select(
        col("product_id").alias("product_key"),
        col("day").alias("valid_from"),
        lead("day").over(product_window).alias("valid_to"),
        "price",
        "order_count",
    )
