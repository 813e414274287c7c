"""Star schema data quality: pre-load checks, post-load checks and source reconciliation."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from changeflow.functions.rows import is_distinct_from, all_not_null, sum_or_zero
from changeflow.functions.times import derive_date, wall_clock_micros
from changeflow.operators.lake_rows import MONEY_TOLERANCE
from changeflow.operators.skew import lookup_join
from changeflow.operators.star import (
    is_after_watermark,
    lookup_value,
    with_hourly_watermarks,
    join_dimensions,
)
from changeflow.shop import DIM_STATUS, DIMENSIONS, Dimensions


def lookup_misses(lake: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Find lake values that match zero or multiple dimension keys, scanning the lake once."""

    def make_entry(table: str, value: Column) -> Column:
        name = lit(table).alias("dimension_name")
        return struct(name, value.cast("string").alias("lookup_value"))

    lake_entries = array(
        *[make_entry(dim.table, lookup_value(dim)) for dim in DIMENSIONS]
    )
    entry_dfs = [
        lake.select(explode(lake_entries).alias("entry"), lit(True).alias("in_lake"))
    ]
    for dim in DIMENSIONS:
        dim_df = dimensions[dim].where(all_not_null(dim.value))
        entry_dfs.append(
            dim_df.select(make_entry(dim.table, col(dim.value)), lit(False))
        )
    in_lake = col("in_lake")
    value_counts = (
        reduce(DataFrame.union, entry_dfs)
        .groupBy("entry.dimension_name", "entry.lookup_value")
        .agg(
            count_if(~in_lake).alias("match_count"),
            count_if(in_lake).alias("lake_rows"),
        )
    )
    return value_counts.where((col("lake_rows") > 0) & (col("match_count") != 1))


def check_fact_integrity(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count the fact rows that fail each of ten integrity checks, scanning the table once."""
    joined = join_dimensions(facts.groupBy(*facts.columns).count(), dimensions)
    keys = [dimension.fact_key for dimension in DIMENSIONS]
    wrong_date = col("known_time_key") & is_distinct_from(
        col("full_date"), derive_date("created_at")
    )

    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    failures = {
        **{
            f"null_{name}": count_where(~all_not_null(name))
            for name in ("order_id", *keys)
        },
        **{
            f"dangling_{key}": count_where(all_not_null(key) & ~col(f"known_{key}"))
            for key in keys
        },
        "wrong_date": count_where(wrong_date),
        "repeated_order": count_where(all_not_null("order_id"))
        - count_distinct("order_id"),
        "repeated_row": sum_or_zero(col("count") - 1),
    }
    totals = joined.agg(
        sum_or_zero("count").alias("checked_rows"),
        *[count.alias(name) for name, count in failures.items()],
    )
    checks = totals.unpivot(
        "checked_rows", list(failures), "check_name", "failing_rows"
    )
    return checks.select("check_name", "failing_rows", "checked_rows")


def reconcile_facts(
    source: DataFrame, facts: DataFrame, dimensions: Dimensions, watermark: int | None
) -> DataFrame:
    """Reconcile the fact table against the source, counting orders per day and verdict.

    The verdict is the first that applies: ``missing`` from the facts despite being at or before
    the watermark, ``deleted`` from the source, ``stale`` if no fact row matches the source on
    quantity, price and status, ``repeated``, or ``ok``.

    Args:
        source: A dump of the orders table.
        facts: The fact table.
        dimensions: The warehouse's dimensions.
        watermark: The fact table's watermark in epoch microseconds.
    """
    expected = source.select(
        "order_id", struct("quantity", "price", "status").alias("truth")
    )
    loaded = join_dimensions(
        facts.where(all_not_null("order_id")), dimensions, DIM_STATUS
    )
    matches_source = (
        col("quantity").eqNullSafe(col("truth.quantity"))
        & col("status_name").eqNullSafe(col("truth.status"))
        & (F.abs(col("price") - col("truth.price")) <= MONEY_TOLERANCE)
    )
    per_order = (
        lookup_join(loaded, expected, ["order_id"])
        .groupBy("order_id")
        .agg(
            F.count("*").alias("fact_rows"),
            count_if(matches_source).alias("agreeing_rows"),
            F.min("created_at").alias("loaded_created_at"),
        )
    )
    source_orders = source.select(
        "order_id", "created_at", lit(True).alias("in_source")
    )
    is_due = wall_clock_micros(col("created_at")) <= lit(watermark)
    orders = per_order.join(source_orders, "order_id", "full").where(
        all_not_null("fact_rows") | is_due
    )

    verdict = (
        when(~all_not_null("fact_rows"), "missing")
        .when(~all_not_null("in_source"), "deleted")
        .when(col("agreeing_rows") == 0, "stale")
        .when(col("fact_rows") > 1, "repeated")
        .otherwise("ok")
    )
    order_date = when(col("in_source"), col("created_at").cast("date")).otherwise(
        derive_date("loaded_created_at")
    )
    return orders.groupBy(order_date.alias("order_date"), verdict.alias("verdict")).agg(
        F.count("*").alias("order_count"), sum_or_zero("fact_rows").alias("fact_rows")
    )


def hourly_load_coverage(
    landed: DataFrame, facts: DataFrame, watermark: int | None
) -> DataFrame:
    """Count landed rows, loaded rows and lost orders for each hourly load.

    A row that is not after the watermark is usually a later version of an already loaded order.
    An order is lost if none of its rows is ever loaded; it is counted in its first row's run.

    Args:
        landed: Lake rows with a ``landed_at`` timestamp. They are read more than once.
        facts: The fact table before the first load.
        watermark: The fact table's watermark in epoch microseconds.
    """
    flagged = with_hourly_watermarks(landed, watermark).withColumn(
        "loaded", is_after_watermark()
    )
    order_rows = flagged.select("order_id", "run_at", "loaded").unionByName(
        facts.select("order_id", lit(True).alias("loaded")), allowMissingColumns=True
    )
    lost_counts = (
        order_rows.where(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(F.min("run_at").alias("run_at"), bool_or("loaded").alias("ever_loaded"))
        .where(~col("ever_loaded"))
        .groupBy("run_at")
        .agg(F.count("*").alias("lost_orders"))
    )
    runs = flagged.groupBy("run_at", "mark").agg(
        F.count("*").alias("landed_rows"), count_if("loaded").alias("loaded_rows")
    )
    return runs.join(lost_counts, "run_at", "left").fillna(0, ["lost_orders"])
