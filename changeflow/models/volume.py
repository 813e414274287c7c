"""Forecast next week's hourly record volume for each topic."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    try_divide,
)

from changeflow.functions.times import (
    HOUR,
    MILLISECOND,
    epoch_ms,
    period_number,
    period_start,
)
from changeflow.sources.scratch import materialize

_HOURS_PER_WEEK = 168
# Smoothing prior: at this record count, an hour's history and the smoothed profile weigh equally.
_PRIOR_RECORDS = 200
# Ridge penalty that damps the trend when history is short, in weighted squared weeks.
_TREND_PRIOR = 0.25


def forecast_volume(
    records: DataFrame, start: datetime, decay: float = 0.85
) -> DataFrame:
    """Return ``forecast_records`` and ``actual_records`` per topic for 168 hours from ``start``.

    The forecast is a weekly level times each hour's seasonal share. It is fitted on all records
    before ``start``, with weights decaying by a factor of ``decay`` per week of age. The level
    extrapolates the weekly trend. High-volume hours use their median share across weeks, which
    is robust to a single outage or spike. Low-volume hours are noisy, so they are shrunk towards
    the product of their day-of-week and hour-of-day shares.
    """
    first_hour = epoch_ms(start) // (HOUR // MILLISECOND)
    hour = (period_number("record_ts", HOUR) - first_hour).alias("hour")
    counts = materialize(
        records.groupBy("topic", hour).agg(count("*").alias("records"))
    )

    forecast = _forecast(_build_hourly_history(counts, decay))
    return forecast.join(counts, ["topic", "hour"], "left").select(
        "topic",
        period_start(col("hour") + first_hour, HOUR).alias("hour_start"),
        coalesce("records", lit(0)).alias("actual_records"),
        "forecast_records",
    )


def _build_hourly_history(counts: DataFrame, decay: float) -> DataFrame:
    """Build zero-filled hourly counts since each topic's first record, covering at least a week."""
    first_hour = least(F.min("hour"), lit(-_HOURS_PER_WEEK)).alias("first")
    topics = counts.where(col("hour") < 0).groupBy("topic").agg(first_hour)
    week = floor(col("hour") / _HOURS_PER_WEEK)
    return (
        topics.select("topic", explode(sequence("first", lit(-1))).alias("hour"))
        .join(counts, ["topic", "hour"], "left")
        .select(
            "topic",
            week.alias("week"),
            F.pow(decay, -1 - week).alias("weight"),
            pmod("hour", lit(_HOURS_PER_WEEK)).alias("hour"),
            coalesce("records", lit(0)).alias("records"),
        )
    )


def _forecast(history: DataFrame) -> DataFrame:
    """Forecast hourly counts. Each window partition covers one topic: under 9,000 rows a year."""
    week, hour, weight, records = map(col, ("week", "hour", "weight", "records"))

    def topic_sum(value: Column | str, *partition_cols: Column) -> Column:
        return F.sum(value).over(Window.partitionBy("topic", *partition_cols))

    def seasonal_share(period: Column) -> Column:
        return _safe_divide(topic_sum("usual", period), topic_sum("usual"))

    # The oldest week may be partial, so scale up its level and down-weight it in the trend fit.
    hourly_stats = (
        history.withColumn("usual", weight * records / topic_sum(weight, hour))
        .withColumn(
            "smooth_share", seasonal_share(floor(hour / 24)) * seasonal_share(hour % 24)
        )
        .withColumn(
            "week_level",
            _safe_divide(topic_sum(records, week), topic_sum("smooth_share", week)),
        )
        .withColumn("say", weight * col("smooth_share"))
        .withColumn(
            "mean_week", _safe_divide(topic_sum(col("say") * week), topic_sum("say"))
        )
    )
    trend_weight = col("say")
    week_level = col("week_level")
    offset = week - col("mean_week")
    slope = topic_sum(trend_weight * offset * week_level) / (
        topic_sum(trend_weight * offset * offset) + _TREND_PRIOR
    )
    # The forecast week is week 0, so its level is the intercept of the trend line.
    level = _safe_divide(
        topic_sum(trend_weight * week_level), topic_sum(trend_weight)
    ) - slope * col("mean_week")

    smooth_share = F.max("smooth_share")
    effective_count = smooth_share * F.sum(weight * week_level)
    blend_weight = effective_count / (effective_count + _PRIOR_RECORDS)
    median_share = percentile(
        _safe_divide(records, week_level), 0.5, ceil(1e6 * weight)
    )
    blended_share = blend_weight * median_share + (1 - blend_weight) * smooth_share
    forecast = F.round(greatest(F.max("level"), lit(0.0)) * blended_share, 3)
    by_hour = hourly_stats.withColumn("level", level).groupBy("topic", "hour")
    return by_hour.agg(forecast.alias("forecast_records"))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
