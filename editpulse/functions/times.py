"""Time arithmetic on epoch microseconds, so that no result depends on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamps cover about 9.2e12 seconds either side of the epoch; leave headroom for window bounds.
_MAX_EPOCH_SECONDS = 9_000_000_000_000


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format `duration` as an interval string for watermarks, windows and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def _floor_micros(ts: Column | str, interval: timedelta) -> Column:
    micros = unix_micros(ts)
    return micros - pmod(micros, lit(to_micros(interval)))


def floor_to(ts: Column | str, interval: timedelta) -> Column:
    """Truncate `ts` to the start of its UTC minute, hour, day or other epoch-aligned bucket."""
    return timestamp_micros(_floor_micros(ts, interval))


def time_bucket_index(ts: Column | str, interval: timedelta) -> Column:
    """Return the epoch-aligned bucket index of `ts`; adjacent buckets differ by one."""
    return call_function("div", _floor_micros(ts, interval), lit(to_micros(interval)))


def time_bucket_start(bucket_index: Column, interval: timedelta) -> Column:
    """Return the start timestamp of a bucket indexed by `time_bucket_index`."""
    return timestamp_micros(bucket_index * to_micros(interval))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of `ts`, from 0 to 23."""
    return pmod(time_bucket_index(ts, HOUR), lit(DAY // HOUR)).cast("int")


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Return the timestamp exactly `duration` after `ts`."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return timestamp_seconds(when(in_range, seconds))
