"""Star schema transformations: build facts from lake rows and join facts to their dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_micros,
    when,
)

from changeflow.functions.rows import all_of, any_of, is_distinct_from
from changeflow.functions.times import (
    HOUR,
    derive_date,
    period_number,
    period_start,
    to_instant,
)
from changeflow.operators.lake_rows import get_latest_orders_by_ids
from changeflow.operators.skew import lookup_join
from changeflow.shop import (
    DIM_DATE,
    DIM_PAYMENT,
    DIM_STATUS,
    DIMENSIONS,
    FACT_SCHEMA,
    ORDERS,
    Dimension,
    Dimensions,
)
from changeflow.sources.scratch import materialize

REPAIRABLE_DIMENSIONS = (DIM_DATE, DIM_PAYMENT)


def lookup_value(dimension: Dimension) -> Column:
    """Return the natural key expression used to join a lake row to a dimension."""
    if dimension == DIM_DATE:
        return derive_date("created_at")
    return col({DIM_STATUS: "status", DIM_PAYMENT: "payment_method"}[dimension])


def normalize_timestamp(lake: DataFrame) -> DataFrame:
    """Convert ``created_at`` to an instant; other writers may store strings or wall-clock time."""
    created_at = to_instant(col("created_at"), lake.schema["created_at"].dataType)
    return lake.withColumn("created_at", created_at)


def incremental_filter(
    lake: DataFrame, watermark: int | None, column: str = "created_at"
) -> DataFrame:
    """Return rows strictly after ``watermark`` (epoch microseconds), or all rows if it is None.

    The watermark is a literal, so predicate pushdown skips older Parquet files and row groups.
    """
    return (
        lake
        if watermark is None
        else lake.where(col(column) > timestamp_micros(lit(watermark)))
    )


def lookup_key(
    df: DataFrame, dimension: Dimension, dim_df: DataFrame, one_key: bool = False
) -> DataFrame:
    """Add a dimension's surrogate key to lake rows by exact match, or null if unmatched.

    A value that matches multiple keys produces one row per key, unless ``one_key`` is set, in
    which case only the smallest key is used.
    """
    keys = dim_df.select(dimension.value, col(dimension.key).alias(dimension.fact_key))
    if one_key:
        min_key = F.min(dimension.fact_key).alias(dimension.fact_key)
        keys = keys.groupBy(dimension.value).agg(min_key)
    with_join_key = df.withColumn(dimension.value, lookup_value(dimension))
    return lookup_join(with_join_key, keys, [dimension.value]).drop(dimension.value)


def project_fact(df: DataFrame) -> DataFrame:
    """Project lake rows with resolved keys to the fact schema, keeping any extra columns first."""
    extra_columns = [
        name for name in df.columns if name not in (*ORDERS.columns, *FACT_SCHEMA.names)
    ]
    renamed = df.withColumnsRenamed(
        {"user_id": "user_key", "product_id": "product_key"}
    )
    return renamed.select(
        *extra_columns, *[col(field.name).cast(field.dataType) for field in FACT_SCHEMA]
    )


def to_facts(
    lake: DataFrame, dimensions: Dimensions, one_key: bool = False
) -> DataFrame:
    """Convert lake rows to facts without deduplicating. See ``lookup_key`` for ``one_key``."""
    for dimension in DIMENSIONS:
        lake = lookup_key(lake, dimension, dimensions[dimension], one_key)
    return project_fact(lake)


def join_dimension(
    facts: DataFrame, dimension: Dimension, dim_df: DataFrame
) -> DataFrame:
    """Left join a dimension, adding its value and a ``known_<fact key>`` match flag."""
    match_flag = f"known_{dimension.fact_key}"
    lookup = dim_df.select(
        col(dimension.key).alias(dimension.fact_key),
        dimension.value,
        lit(True).alias(match_flag),
    )
    joined = lookup_join(facts, lookup, [dimension.fact_key])
    return joined.withColumn(match_flag, col(match_flag).isNotNull())


def join_dimensions(
    facts: DataFrame, dimensions: Dimensions, *selected: Dimension
) -> DataFrame:
    """Apply ``join_dimension`` for the selected dimensions, or for all by default."""
    for dimension in selected or DIMENSIONS:
        facts = join_dimension(facts, dimension, dimensions[dimension])
    return facts


def with_hourly_watermarks(landed: DataFrame, watermark: int | None) -> DataFrame:
    """Add ``run_at``, the first full hour after a row landed, and ``mark``, that run's watermark.

    Each hourly load advances the watermark to the latest ``created_at`` it has seen. The
    watermarks are therefore a running maximum and can be computed without running the loads.

    Args:
        landed: Lake rows with a ``landed_at`` timestamp. They are read twice.
        watermark: The fact table's watermark before the first load, in epoch microseconds.
    """
    df = landed.withColumn(
        "run_at", period_start(period_number("landed_at", HOUR) + 1, HOUR)
    )
    hourly_max = materialize(
        df.groupBy("run_at").agg(F.max("created_at").alias("newest"))
    )
    # An unpartitioned window is safe here: a year has fewer than 9,000 hours.
    previous_runs = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
    initial_watermark = timestamp_micros(lit(watermark).cast("bigint"))
    run_watermark = greatest(
        initial_watermark, F.max("newest").over(previous_runs)
    ).alias("mark")
    return lookup_join(
        df, hourly_max.select("run_at", run_watermark), ["run_at"], "inner"
    )


def is_after_watermark() -> Column:
    """Return whether a row from ``with_hourly_watermarks`` is included in its hourly load."""
    return col("mark").isNull() | (col("created_at") > col("mark")).eqNullSafe(True)


def rows_by_hourly_run(landed: DataFrame, watermark: int | None) -> DataFrame:
    """Return the lake rows that each hourly run would load, with the run time as ``run_at``.

    A row is loaded by the first run after it lands or not at all, except that each run does a
    full reload until a watermark exists. Takes the same arguments as ``with_hourly_watermarks``.
    """
    loaded = with_hourly_watermarks(landed, watermark).where(is_after_watermark())
    if watermark is None:
        run = period_number("run_at", HOUR)
        is_full_load = col("mark").isNull()
        last_full_load = loaded.where(is_full_load).agg(F.max(run)).first()[0]
        runs = sequence(run, when(is_full_load, last_full_load).otherwise(run))
        exploded = loaded.withColumn("run", explode(runs))
        loaded = exploded.withColumn("run_at", period_start(col("run"), HOUR))
    return loaded.select("run_at", *ORDERS.columns)


def key_repairs(facts: DataFrame, lake: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Look up null and dangling date and payment keys again, and return the facts that change.

    The payment method comes from the order's latest lake row. The facts are scanned once.

    Returns:
        Each changed row's ``order_id``, ``created_at``, and both keys prefixed with ``old_``
        and ``new_``.
    """
    keys = [dimension.fact_key for dimension in REPAIRABLE_DIMENSIONS]
    joined = join_dimensions(
        facts.select("order_id", "created_at", *keys),
        dimensions,
        *REPAIRABLE_DIMENSIONS,
    )
    unmatched = materialize(joined.where(~all_of(col(f"known_{key}") for key in keys)))
    unmatched_payment = unmatched.where(~col(f"known_{DIM_PAYMENT.fact_key}"))
    methods = get_latest_orders_by_ids(lake, unmatched_payment).select(
        "order_id", "payment_method"
    )
    repairs = lookup_join(unmatched, methods, ["order_id"])
    for dimension, key in zip(REPAIRABLE_DIMENSIONS, keys):
        resolved_key = when(col(f"known_{key}"), col(f"old_{key}")).otherwise(col(key))
        repairs = repairs.withColumnRenamed(key, f"old_{key}")
        repairs = lookup_key(repairs, dimension, dimensions[dimension], one_key=True)
        repairs = repairs.withColumn(f"new_{key}", resolved_key)
    key_changed = any_of(
        is_distinct_from(col(f"old_{key}"), col(f"new_{key}")) for key in keys
    )
    key_columns = [f"{prefix}_{key}" for key in keys for prefix in ("old", "new")]
    return repairs.where(key_changed).select("order_id", "created_at", *key_columns)
