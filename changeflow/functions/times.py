"""UTC date and time helpers that use epoch arithmetic to be independent of the session time zone.

Source tables store wall-clock times (``timestamp_ntz``), which are interpreted as UTC. Records use
epoch milliseconds. The lake and the warehouse store instants (``timestamp``).
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_from_unix_date,
    expr,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ZONE_AFTER_SECONDS = r":[0-9]++:[0-9.]++\s*+\S"


def utc(text: str) -> datetime:
    """Parse an ISO date or datetime string, assuming UTC if it has no offset."""
    return _ensure_tz_aware(datetime.fromisoformat(text))


def epoch_ms(moment: datetime) -> int:
    """Convert a datetime to whole epoch milliseconds, treating naive values as UTC."""
    return (_ensure_tz_aware(moment) - _EPOCH) // MILLISECOND


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal, treating naive values as UTC."""
    return timestamp_micros(lit((_ensure_tz_aware(moment) - _EPOCH) // MICROSECOND))


def _ensure_tz_aware(moment: datetime) -> datetime:
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Compute exact integer floor division, avoiding the cast to double that ``/`` performs."""
    truncated = call_function("div", dividend, lit(divisor))
    return truncated - (dividend % divisor < 0).cast("int")


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    in_range = millis.between(epoch_ms(datetime.min), epoch_ms(datetime.max))
    return timestamp_millis(when(in_range, millis))


def wall_clock_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, interpreting it as UTC."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(20,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def to_instant(value: Column, data_type: DataType) -> Column:
    """Convert a value to a timestamp, defaulting to UTC. Unparseable strings become null."""
    if not isinstance(data_type, (StringType, DateType, TimestampNTZType)):
        return value.try_cast("timestamp")
    as_utc = timestamp_micros(wall_clock_micros(value.try_cast("timestamp_ntz")))
    if isinstance(data_type, StringType):
        has_timezone = as_utc.isNotNull() & value.rlike(_ZONE_AFTER_SECONDS)
        return when(has_timezone, value.try_cast("timestamp")).otherwise(as_utc)
    return as_utc


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of ``duration`` between the epoch and a timestamp."""
    return floor_div(unix_micros(timestamp), duration // MICROSECOND)


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a period, given its index from ``period_number``."""
    return timestamp_micros(period_index.cast("bigint") * (duration // MICROSECOND))


def day_to_date(epoch_day: Column) -> Column:
    """Convert days since the epoch to a date."""
    return date_from_unix_date(epoch_day.cast("int"))


def derive_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return day_to_date(period_number(timestamp, DAY))


def epoch_millis_to_day(millis: Column) -> Column:
    """Convert epoch milliseconds to UTC days since the epoch."""
    return floor_div(millis, DAY // MILLISECOND)


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")
