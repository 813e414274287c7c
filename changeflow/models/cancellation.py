"""Predict an order's cancellation probability from features available at order time."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    log1p,
    rint,
    when,
)

from changeflow.functions.rows import all_not_null, sum_or_zero
from changeflow.operators.skew import lookup_join
from changeflow.shop import CANCELLED, DELIVERED
from changeflow.sources.scratch import materialize

# Smoothing prior: at this order count, a payment method's rate and the overall rate weigh equally.
_PRIOR_ORDERS = 20
# Features are quantized to this step to bound the number of distinct training rows.
_FEATURE_STEP = 0.2
# Floating-point sums vary slightly between runs, so weights are rounded well above that noise.
_WEIGHT_DIGITS = 5


def cancellation_label() -> Column:
    """Return 1 for a cancelled order, 0 for a delivered order, and null otherwise."""
    return when(col("status") == CANCELLED, 1).when(col("status") == DELIVERED, 0)


def _quantize(value: Column) -> Column:
    return rint(value / _FEATURE_STEP) * _FEATURE_STEP


def _with_size_features(orders: DataFrame) -> DataFrame:
    def quantized_log(value: Column) -> Column:
        return _quantize(log1p(greatest(value.cast("double"), lit(0.0))))

    amount = coalesce("total_amount", "price")
    quantity = coalesce("quantity", lit(1))
    return orders.withColumns(
        {"amount_size": quantized_log(amount), "quantity_size": quantized_log(quantity)}
    )


def _build_features(overall_rate: float) -> list[Column]:
    cancelled = coalesce("method_cancelled", lit(0)) + _PRIOR_ORDERS * overall_rate
    closed = coalesce("method_closed", lit(0)) + _PRIOR_ORDERS
    return [
        log(cancelled / (closed - cancelled)),
        col("amount_size"),
        col("quantity_size"),
    ]


@dataclass(frozen=True)
class CancellationModel:
    """A logistic regression on the target-encoded payment method and the order size.

    Attributes:
        methods: Closed and cancelled training order counts per payment method.
        overall_rate: Overall cancellation rate, used as the prior for rare and unseen methods.
        weights: Coefficients for the method's log odds, the log amount and the log quantity.
        intercept: Intercept of the regression.
    """

    methods: DataFrame
    overall_rate: float
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, orders: DataFrame) -> CancellationModel:
        """Fit the model on cancelled and delivered orders, scanning ``orders`` once."""
        bucket_counts = materialize(
            _with_size_features(orders)
            .withColumn("label", cancellation_label())
            .where(all_not_null("label"))
            .groupBy("payment_method", "amount_size", "quantity_size", "label")
            .count()
        )
        count_exprs = [
            sum_or_zero("count").alias("method_closed"),
            sum_or_zero(col("count") * col("label")).alias("method_cancelled"),
        ]
        method_counts = bucket_counts.groupBy("payment_method").agg(*count_exprs)
        closed, cancelled = bucket_counts.agg(*count_exprs).first()
        rate = (cancelled + 1) / (closed + 2)
        if cancelled in (0, closed):
            return cls(
                method_counts, rate, (0.0, 0.0, 0.0), math.log(rate / (1 - rate))
            )

        training_data = (
            lookup_join(
                bucket_counts, method_counts, ["payment_method"], null_matches_null=True
            )
            .groupBy(
                array(*map(_quantize, _build_features(rate))).alias("features"), "label"
            )
            .agg(F.sum("count").alias("weight"))
            .withColumn("features", array_to_vector("features"))
        )
        model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5).fit(
            training_data
        )
        weights = [
            round(float(weight), _WEIGHT_DIGITS) for weight in model.coefficients
        ]
        return cls(method_counts, rate, weights, round(model.intercept, _WEIGHT_DIGITS))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add the cancellation probability as ``risk``, without using status or update time."""
        enriched = lookup_join(
            orders, self.methods, ["payment_method"], null_matches_null=True
        )
        terms = zip(self.weights, _build_features(self.overall_rate))
        log_odds = sum(
            (feature * weight for weight, feature in terms), lit(self.intercept)
        )
        risk = 1 / (1 + exp(-log_odds))
        return _with_size_features(enriched).select(*orders.columns, risk.alias("risk"))
