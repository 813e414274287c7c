"""Estimate an order's delivery time from features available at order time."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    percentile,
    rint,
    when,
)

from changeflow.functions.rows import all_not_null
from changeflow.functions.times import HOUR, MICROSECOND, wall_clock_micros
from changeflow.operators.skew import lookup_join
from changeflow.shop import DELIVERED
from changeflow.sources.scratch import materialize

_FACTORS = ("payment_method", "quantity_band", "price_band")
# Shrinkage prior: at this order count, a factor level's median gets a weight of 0.5.
_PRIOR_ORDERS = 10


def delivery_hours() -> Column:
    """Return the hours from creation to last update, or null if undelivered or negative."""
    micros = wall_clock_micros(col("updated_at")) - wall_clock_micros(col("created_at"))
    return when(
        (col("status") == DELIVERED) & (micros >= 0), micros / (HOUR // MICROSECOND)
    )


def _with_bands(orders: DataFrame) -> DataFrame:
    def log_band(value: Column, bands_per_doubling: int) -> Column:
        return floor(
            log2(greatest(value.cast("double"), lit(1.0))) * bands_per_doubling
        )

    return orders.withColumns(
        {
            "quantity_band": log_band(col("quantity"), 5),
            "price_band": log_band(col("price"), 3),
        }
    )


def _round_to_quarter_hour(hours: Column) -> Column:
    """Round to the nearest quarter hour to bound the distinct values an exact median buffers."""
    return rint(hours * 4) / 4


@dataclass(frozen=True)
class DeliveryTimeModel:
    """An additive model: a baseline duration plus payment method, quantity and price effects.

    Each effect is the median residual after applying the previous effects. Medians minimise
    absolute error and are robust to outliers, such as orders backdated by months.

    Attributes:
        typical_hours: Median duration of all training orders.
        effects: For each factor, a lookup table of its levels and their ``effect`` in hours.
    """

    typical_hours: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, orders: DataFrame) -> DeliveryTimeModel:
        """Fit the model on delivered orders, scanning ``orders`` once."""
        bucket_counts = materialize(
            _with_bands(orders)
            .withColumn("hours", _round_to_quarter_hour(delivery_hours()))
            .where(all_not_null("hours"))
            .groupBy(*_FACTORS, "hours")
            .count()
        )
        median = percentile("hours", 0.5, col("count"))
        baseline_hours = bucket_counts.agg(median).first()[0] or 0.0
        residuals = bucket_counts.withColumn("hours", col("hours") - baseline_hours)

        effects = {}
        shrinkage_factor = F.sum("count") / (F.sum("count") + _PRIOR_ORDERS)
        for factor in _FACTORS:
            level_effects = residuals.groupBy(factor).agg(
                _round_to_quarter_hour(median * shrinkage_factor).alias("effect")
            )
            effects[factor] = materialize(level_effects)
            residuals = _apply_factor_effect(residuals, factor, effects[factor], -1)
        return cls(baseline_hours, effects)

    def estimate(self, orders: DataFrame) -> DataFrame:
        """Add ``estimated_hours`` to each order, without using status or update time."""
        predictions = _with_bands(orders).withColumn("hours", lit(self.typical_hours))
        for factor, level_effects in self.effects.items():
            predictions = _apply_factor_effect(predictions, factor, level_effects, 1)
        estimate = greatest("hours", lit(0.0)).alias("estimated_hours")
        return predictions.select(*orders.columns, estimate)


def _apply_factor_effect(
    df: DataFrame, factor: str, level_effects: DataFrame, sign: int
) -> DataFrame:
    """Add ``sign`` times a factor's effect to ``hours``. Unseen levels have zero effect."""
    joined = lookup_join(df, level_effects, [factor], null_matches_null=True)
    hours = col("hours") + sign * coalesce("effect", lit(0.0))
    return joined.withColumn("hours", hours).drop("effect")
