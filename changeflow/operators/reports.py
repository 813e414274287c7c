"""Sales reports over the star schema and the orders table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    grouping_id,
    last_day,
    lit,
    months_between,
    row_number,
    sequence,
    trunc,
    when,
)

from changeflow.functions.rows import (
    SUM_DECIMAL_TYPE,
    is_distinct_from,
    all_not_null,
    sum_or_zero,
)
from changeflow.functions.times import derive_date, month_label
from changeflow.operators.star import join_dimensions
from changeflow.shop import CANCELLED, DIM_DATE, DIM_STATUS, Dimensions


def filter_sales(orders: DataFrame) -> DataFrame:
    """Return the orders that count as sales: non-null ``created_at`` and not cancelled."""
    return orders.where(
        all_not_null("created_at") & is_distinct_from(col("status"), CANCELLED)
    )


def denormalize_facts(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace each fact row's dimension keys with their values and add the order month."""
    month = coalesce(month_label(derive_date("created_at")), lit("unknown"))
    return join_dimensions(facts, dimensions).select(
        month.alias("order_month"),
        "order_id",
        "user_key",
        "product_key",
        "full_date",
        "quantity",
        "price",
        "total_amount",
        "status_name",
        "method_name",
        "created_at",
    )


def daily_revenue(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute daily order count and revenue, with rolling 7-day and month-to-date revenue.

    Every day in the date dimension is included. The fact table holds multiple versions of an
    order, so each order counts once per day at its maximum amount, and is excluded if any
    version is cancelled.
    """
    order_days = (
        join_dimensions(
            facts.where(all_not_null("order_id")), dimensions, DIM_DATE, DIM_STATUS
        )
        .groupBy("order_id", "full_date")
        .agg(
            F.max("total_amount").alias("amount"),
            bool_or(col("status_name").eqNullSafe(CANCELLED)).alias("cancelled"),
        )
    )
    # Versions are already deduplicated, so the window sees at most one row per order and day.
    ever_cancelled = bool_or("cancelled").over(Window.partitionBy("order_id"))
    daily_sales = (
        order_days.withColumn("cancelled", ever_cancelled)
        .where(~col("cancelled"))
        .groupBy("full_date")
        .agg(count("*").alias("order_count"), F.sum("amount").alias("revenue"))
    )
    # Explode each day's revenue to the dates whose 7-day or month-to-date total includes it.
    day_offset = col("later")
    revenue = col("revenue")
    target_date = date_add("full_date", day_offset)
    daily_totals = (
        daily_sales.withColumn("later", explode(sequence(lit(0), lit(30))))
        .withColumn("same_month", target_date <= last_day("full_date"))
        .groupBy(target_date.alias("full_date"))
        .agg(
            F.sum(when(day_offset == 0, col("order_count"))).alias("order_count"),
            F.sum(when(day_offset == 0, revenue)).alias("revenue"),
            F.sum(when(day_offset < 7, revenue)).alias("revenue_7d"),
            F.sum(when(col("same_month"), revenue)).alias("revenue_month_to_date"),
        )
    )
    calendar = (
        dimensions[DIM_DATE]
        .select("full_date")
        .where(all_not_null("full_date"))
        .distinct()
    )
    return calendar.join(daily_totals, "full_date", "left").fillna(0)


def revenue_cube(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate facts by month, status and payment method, including all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask that distinguishes a rolled-up column from a real
    null: 4 for the month, 2 for the status and 1 for the method.
    """
    cube_columns = ["order_month", "status_name", "method_name"]
    enriched = join_dimensions(facts, dimensions).withColumn(
        "order_month", month_label("full_date")
    )
    order_cells = enriched.groupBy("order_id", *cube_columns).agg(
        count("*").alias("fact_rows"),
        sum_or_zero("quantity").alias("units"),
        sum_or_zero("total_amount").alias("amount"),
    )
    # The cube expands its input eightfold. Pre-aggregate orders that fall in a single cell, so
    # only the few that span cells keep their IDs for the distinct count.
    sums = [F.sum(name).alias(name) for name in ("fact_rows", "units", "amount")]
    cell_count = col("cells")
    pre_aggregated = (
        order_cells.withColumn(
            "cells", count("order_id").over(Window.partitionBy("order_id"))
        )
        .groupBy(
            *cube_columns, when(cell_count > 1, col("order_id")).alias("spanning_order")
        )
        .agg(count_if(cell_count == 1).alias("single_orders"), *sums)
    )
    cube = pre_aggregated.cube(*cube_columns).agg(
        grouping_id().cast("int").alias("rolled_up"),
        (F.sum("single_orders") + count_distinct("spanning_order")).alias(
            "order_count"
        ),
        *sums,
    )
    return cube.select(
        "rolled_up", *cube_columns, "fact_rows", "order_count", "units", "amount"
    )


def top_products_monthly(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` products by revenue, breaking ties by lowest product ID."""
    month = month_label(col("created_at").cast("date")).alias("order_month")
    product_sales = (
        filter_sales(orders)
        .groupBy(month, "product_id")
        .agg(
            sum_or_zero("total_amount").cast(SUM_DECIMAL_TYPE).alias("revenue"),
            sum_or_zero("quantity").alias("units"),
            count_distinct("user_id").alias("buyer_count"),
        )
    )
    # Spark applies the rank limit per task before the shuffle, so no task receives a full month.
    by_revenue = Window.partitionBy("order_month").orderBy(
        desc("revenue"), "product_id"
    )
    ranked = product_sales.withColumn("product_rank", row_number().over(by_revenue))
    return ranked.where(col("product_rank") <= top_n).select(
        "order_month", "product_rank", "product_id", "revenue", "units", "buyer_count"
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by the month of the first order."""
    month = trunc(derive_date("created_at"), "month").alias("month")
    user_months = (
        facts.where(all_not_null("user_key", "created_at"))
        .select("user_key", month)
        .distinct()
    )
    # One row per buyer and month keeps window partitions small, even for a guest account.
    cohorts = (
        user_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("user_key"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort"))
        )
    )
    return cohorts.select(
        month_label("cohort").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        "active_users",
        "cohort_size",
        (col("active_users") / col("cohort_size")).alias("retention"),
    )
