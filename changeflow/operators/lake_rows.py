"""Deduplicate, validate and profile lake tables with one row per change and no CDC metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import BinaryType, DateType, StringType, StructField

from changeflow.functions.rows import (
    all_of,
    all_not_null,
    true_condition_names_csv,
    enumerate_names,
    sum_or_zero,
)
from changeflow.operators.ordered import max_row_per_key
from changeflow.operators.rules import violation_conditions
from changeflow.operators.skew import fits_broadcast, lookup_join
from changeflow.shop import ORDERS
from changeflow.sources.scratch import materialize

# The lake stores money as doubles, so amounts within half a cent are considered equal.
MONEY_TOLERANCE = 0.005


def get_latest_orders(lake: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each order's latest row by ``updated_at``, breaking ties on the other columns.

    ``extra_aggs`` are computed over all of an order's rows and appended as columns.
    """
    keyed = lake.select(*ORDERS.columns).where(all_not_null("order_id"))
    return max_row_per_key(keyed, ["order_id"], ["updated_at"], *extra_aggs)


def get_latest_orders_by_ids(lake: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return the latest row for each ``order_id`` in ``requested_ids``.

    If the IDs can be broadcast, only matching orders are shuffled. Otherwise, the lake is
    deduplicated first so that a hot key cannot skew the join.
    """
    order_ids = materialize(requested_ids.select("order_id").distinct())
    if fits_broadcast(order_ids):
        return get_latest_orders(lake.join(order_ids, "order_id", "left_semi"))
    return get_latest_orders(lake).join(order_ids, "order_id", "left_semi")


def find_missing_rows(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct candidates that are not in ``existing``, using null-safe equality.

    If the candidates can be broadcast, they prefilter ``existing`` during the scan to avoid
    shuffling all of its rows.
    """
    if fits_broadcast(candidates):
        existing = lookup_join(
            existing,
            candidates,
            candidates.columns,
            "left_semi",
            null_matches_null=True,
        )
    new = candidates.distinct().alias("new")
    old = existing.distinct().alias("old")
    same_row = all_of(
        col(f"new.{name}").eqNullSafe(col(f"old.{name}")) for name in new.columns
    )
    return new.join(old, same_row, "left_anti")


def check_landed_orders(lake: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the validation rules each order violates; null if valid."""
    rules = {
        name: rule
        for field in ORDERS.fields
        for name, rule in violation_conditions(field).items()
    }
    required = [ORDERS.key, *(field.name for field in ORDERS.fields if field.required)]
    total = col("total_amount")
    expected_total = col("quantity") * col("price")
    exceeds_tolerance = F.abs(total - expected_total) > MONEY_TOLERANCE
    reasons = {
        "missing_required": ~all_not_null(*required),
        "bad_status": rules["bad_status"],
        "long_payment_method": rules["long_payment_method"],
        "total_mismatch": exceeds_tolerance
        | (total.isNull() != expected_total.isNull()),
        "time_reversed": col("updated_at") < col("created_at"),
    }
    return lake.withColumn("reasons", true_condition_names_csv(reasons))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, non-null count, exact distinct count, min and max.

    Min and max use the value for numbers, epoch seconds for dates and timestamps, and length for
    strings. All columns share one scan and one shuffle of only each task's distinct values.
    """
    slots = {
        data_type: f"slot_{index}" for index, (_, data_type) in enumerate(df.dtypes)
    }

    def build_cell(name: str, column_type: str) -> Column:
        """Build a struct with the value in its type's slot, so comparisons need no cast."""
        slot_values = [
            (
                col(name) if slot_type == column_type else lit(None).cast(slot_type)
            ).alias(slot)
            for slot_type, slot in slots.items()
        ]
        return struct(lit(df.columns.index(name)).alias("position"), *slot_values)

    unpivoted = df.select(inline(array(*[build_cell(*column) for column in df.dtypes])))
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    has_value = ~all_of(col(slot).isNull() for slot in slots.values())
    magnitude = coalesce(
        *[_magnitude(value_counts.schema[slot]) for slot in slots.values()]
    )
    stats = value_counts.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        sum_or_zero(when(has_value, col("count"))).alias("filled_count"),
        count_if(has_value).alias("distinct_count"),
        F.min(magnitude).alias("min_value"),
        F.max(magnitude).alias("max_value"),
    )
    column_names = enumerate_names(df.sparkSession, df.columns).toDF(
        "position", "column_name"
    )
    profile = column_names.join(stats, "position", "left").drop("position")
    return profile.fillna(0, ["row_count", "filled_count", "distinct_count"])


def _magnitude(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return length(value).cast("double")
    if isinstance(field.dataType, DateType):
        return unix_date(value) * 86_400.0
    return value.cast("double")
