"""Arithmetic on `timestamp_ntz` columns stored in UTC.

`date_trunc` and `unix_timestamp` convert through the session time zone and shift timestamps that fall in
a daylight-saving gap. These functions are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, make_dt_interval

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Aware datetimes are converted to UTC; naive ones are assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def insert_time(loaded_at: datetime | None = None) -> Column:
    """Return the insert timestamp for history rows: `loaded_at` or the current time, truncated to seconds."""
    return timestamp_literal((loaded_at or utc_now()).replace(microsecond=0))


def has_timestamp(timestamp_col: str = "event_timestamp") -> Column:
    """Check whether the timestamp is after the Unix epoch, which is the default for missing values."""
    return col(timestamp_col) > timestamp_literal(EPOCH)


def at_hour(date: Column, hour: Column) -> Column:
    """Return the timestamp `hour` hours after the start of `date`."""
    return date.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def hour_start(timestamp_col: str = "event_timestamp") -> Column:
    """Truncate `timestamp_col` to the hour."""
    return at_hour(col(timestamp_col).cast("date"), F.hour(timestamp_col))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp."""
    return timestamp_literal(EPOCH) + make_dt_interval(secs=seconds)


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing `timestamp`, counted from year 1 so it is never negative."""
    return floor(
        seconds_between(timestamp_literal(datetime.min), timestamp)
        / duration.total_seconds()
    )


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period at `index`. The inverse of `period_index`."""
    return timestamp_literal(datetime.min) + lit(duration) * index
