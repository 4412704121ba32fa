"""Time bucketing and time zone conversions for ``TIMESTAMP_NTZ`` values.

Spark's ``date_trunc`` and casts convert these values through the session time zone, which shifts
them around daylight-saving transitions. These functions use epoch arithmetic instead, so results
are independent of the session time zone.
"""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, expr, lit

HOUR_S = 3600
SLOT_S = 1800

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Epoch milliseconds of 0001-01-02 and 9999-12-31: the range that has a four-digit year in every time zone.
_FIRST_MS = -62_135_510_400_000
_LAST_MS = 253_402_214_400_000


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval_literal(seconds: int) -> Column:
    """Build an interval literal for timestamp arithmetic."""
    return expr(f"INTERVAL {seconds} SECONDS")


def seconds_between(start: str, end: str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncated toward zero."""
    return expr(f"CAST(({end}) - ({start}) AS BIGINT)")


def hours_between(start: str, end: str) -> Column:
    """Return the number of hours from ``start`` to ``end``, truncated toward zero."""
    return expr(f"div(({end}) - ({start}), INTERVAL 1 HOUR)")


def epoch_hours(timestamp: str) -> Column:
    """Return whole hours since the epoch, for hour-based window frames and runs of consecutive hours."""
    return expr(
        f"div({_floored_epoch_micros_sql(timestamp, HOUR_S)}, {HOUR_S * 10**6})"
    )


def floor_to_hour(timestamp: str) -> Column:
    """Round ``timestamp`` down to the hour."""
    return expr(
        f"{_EPOCH_SQL} + INTERVAL 1 MICROSECOND * {_floored_epoch_micros_sql(timestamp, HOUR_S)}"
    )


def ceil_to_hour(timestamp: str) -> Column:
    """Return the first hour boundary at or after ``timestamp``."""
    return floor_to_hour(f"{timestamp} + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND")


def local_bucket_start(utc_time: str, zone: str, width_s: int = HOUR_S) -> Column:
    """Return the local start time of the UTC bucket containing ``utc_time``.

    This runs on every source row, so unlike ``utc_to_local`` it does only one time zone lookup.
    """
    return instant_to_local(
        f"timestamp_micros({_floored_epoch_micros_sql(utc_time, width_s)})", zone
    )


def utc_to_local(utc_time: str, zone: str) -> Column:
    """Convert UTC to wall-clock time in ``zone``."""
    return convert_timezone(lit("UTC"), lit(zone), expr(utc_time))


def local_to_utc(local_time: str, zone: str) -> Column:
    """Convert wall-clock time in ``zone`` to UTC."""
    return convert_timezone(lit(zone), lit("UTC"), expr(local_time))


def subtract_lookback(timestamp: str, lookback_hours: int) -> Column:
    """Subtract ``lookback_hours`` hours from ``timestamp``."""
    return expr(timestamp) - interval_literal(lookback_hours * HOUR_S)


def format_bound(timestamp: str) -> Column:
    """Format a range bound as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return expr(f"substring_index(CAST({timestamp} AS STRING), '.', 1)")


def epoch_ms_to_utc(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null if outside the supported date range."""
    return expr(
        f"CASE WHEN {epoch_ms} >= {_FIRST_MS} AND {epoch_ms} <= {_LAST_MS} "
        f"THEN {_EPOCH_SQL} + INTERVAL '0.001' SECOND * {epoch_ms} END"
    )


def utc_to_instant(utc_time: str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to the ``TIMESTAMP_LTZ`` type that watermarks require."""
    return expr(f"timestamp_micros({_epoch_micros_sql(utc_time)})")


def instant_to_local(instant: str, zone: str) -> Column:
    """Convert a ``TIMESTAMP_LTZ`` to wall-clock time in ``zone``."""
    shifted_sql = f"from_utc_timestamp({instant}, '{ZoneInfo(zone).key}')"
    return expr(f"{_EPOCH_SQL} + INTERVAL 1 MICROSECOND * unix_micros({shifted_sql})")


def _epoch_micros_sql(timestamp: str) -> str:
    return f"div(({timestamp}) - {_EPOCH_SQL}, INTERVAL 1 MICROSECOND)"


def _floored_epoch_micros_sql(timestamp: str, width_s: int) -> str:
    return f"({_epoch_micros_sql(timestamp)} - pmod({_epoch_micros_sql(timestamp)}, {width_s * 10**6}))"
