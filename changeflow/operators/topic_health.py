"""Topic statistics and checks for delivery completeness and ordering."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lit,
    octet_length,
    struct,
    unix_micros,
)

from changeflow.functions.rows import sum_or_zero
from changeflow.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MILLISECOND,
    period_number,
)
from changeflow.operators.decode import change_times
from changeflow.operators.ordered import (
    max_row_per_key,
    latest_before,
    max_before,
    scan,
)
from changeflow.sources.scratch import materialize

_PARTITION_KEYS = ["topic", "record_partition"]
_LATENESS_THRESHOLDS = {
    "over_minute": timedelta(minutes=1),
    "over_hour": HOUR,
    "over_day": DAY,
}


def topic_summary(records: DataFrame) -> DataFrame:
    """Compute record count, tombstone count, offset range and payload size per partition."""
    return records.groupBy(*_PARTITION_KEYS).agg(
        count("*").alias("record_count"),
        count_if(col("record_value").isNull()).alias("tombstone_count"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        sum_or_zero(octet_length("record_value")).alias("value_bytes"),
    )


def compact_records(records: DataFrame) -> DataFrame:
    """Return the latest record per key and partition, unless that record is a tombstone."""
    keyed = records.where(col("record_key").isNotNull()).select(
        *_PARTITION_KEYS, "record_offset", "record_key", "record_value", "record_ts"
    )
    latest = max_row_per_key(keyed, ["record_key", *_PARTITION_KEYS], ["record_offset"])
    return latest.where(col("record_value").isNotNull())


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive records in each partition."""
    offset = col("record_offset")
    prev_offset = col("previous.record_offset")
    with_previous = scan(
        records.select(*_PARTITION_KEYS, "record_offset", "record_ts"),
        _PARTITION_KEYS,
        ["record_offset"],
        previous=latest_before(struct("record_offset", "record_ts")),
    )
    return with_previous.where(offset - 1 > prev_offset).select(
        *_PARTITION_KEYS,
        (prev_offset + 1).alias("gap_start"),
        (offset - 1).alias("gap_end"),
        (offset - 1 - prev_offset).alias("missing_count"),
        col("previous.record_ts").alias("before_ts"),
        col("record_ts").alias("after_ts"),
    )


def find_idle_periods(records: DataFrame, threshold: timedelta) -> DataFrame:
    """Find time gaps longer than ``threshold`` between consecutive records of a topic.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and
    last record matter, and the window sees one row per bucket regardless of topic volume.
    """
    buckets = records.groupBy(
        "topic", period_number("record_ts", threshold).alias("period")
    ).agg(F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("last_ts"))
    gaps = buckets.select(
        "topic",
        lag("last_ts")
        .over(Window.partitionBy("topic").orderBy("period"))
        .alias("silent_from"),
        col("first_ts").alias("silent_until"),
    )
    gap_micros = unix_micros("silent_until") - unix_micros("silent_from")
    idle_periods = gaps.where(gap_micros > threshold // MICROSECOND)
    return idle_periods.withColumn("silent_seconds", gap_micros / 1e6)


def event_lateness(records: DataFrame) -> DataFrame:
    """Summarize lateness per partition, relative to the maximum change time at earlier offsets."""
    changes = materialize(
        change_times(records, [*_PARTITION_KEYS, "record_offset"]).where(
            col("change_ms") >= 0
        )
    )
    scanned = scan(
        changes, _PARTITION_KEYS, ["record_offset"], newest=max_before(col("change_ms"))
    )
    lateness = greatest(col("newest") - col("change_ms"), lit(0))
    return scanned.groupBy(*_PARTITION_KEYS).agg(
        count("*").alias("record_count"),
        count_if(lateness > 0).alias("late_count"),
        *[
            count_if(lateness > threshold // MILLISECOND).alias(name)
            for name, threshold in _LATENESS_THRESHOLDS.items()
        ],
        F.max(lateness).alias("max_lateness_ms"),
    )


def find_out_of_order_keys(records: DataFrame) -> DataFrame:
    """Find keys whose changes cannot be ordered by offset.

    Such a key spans multiple partitions, or has a record that arrived after a newer change.
    """
    group_keys = ["record_key", *_PARTITION_KEYS]
    keyed = records.where(col("record_key").isNotNull())
    changes = materialize(change_times(keyed, [*group_keys, "record_offset"]))
    scanned = scan(
        changes, group_keys, ["record_offset"], newest=max_before(col("change_ms"))
    )
    key_stats = scanned.groupBy("topic", "record_key").agg(
        count("*").alias("record_count"),
        count_distinct("record_partition").alias("partition_count"),
        count_if(col("newest") > col("change_ms")).alias("overtaken_count"),
    )
    return key_stats.where((col("partition_count") > 1) | (col("overtaken_count") > 0))
