"""Expressions for TIMESTAMP_NTZ values. None of them depends on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The regex for timestamps in delivered files, and the matching format used by the exporter.
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Delay buckets for the freshness report, as (inclusive upper bound in minutes, label).
FRESHNESS_BUCKETS = (
    (30, "0-30 mins"),
    (120, "31-120 mins"),
    (1440, "121 mins - 24 hrs"),
)
STALEST_BUCKET = ">24 hrs"


def as_time(column: str) -> Column:
    """Parse a string as a timestamp. Return null unless it is a valid date and time in the delivery format."""
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({column} AS TIMESTAMP_NTZ) END"
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal in UTC. A naive `timestamp` is assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def minutes_between(start: str, end: str) -> Column:
    """Return whole minutes from `start` to `end`, truncated toward zero: 120 minutes 59 seconds is 120."""
    return F.expr(f"({end} - {start}) div INTERVAL 1 MINUTE")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return F.expr(f"(({end} - {start}) div INTERVAL 1 MICROSECOND) / 1000000")


def date_of(column: str) -> Column:
    """Return the date part of a timestamp."""
    return F.expr(f"CAST({column} AS DATE)")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return F.expr(
        f"CAST(CAST({column} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({column}))"
    )


def week_start(column: str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.expr(f"trunc(CAST({column} AS DATE), 'WEEK')")


def freshness_bucket(delay_minutes: str) -> Column:
    """Return the bucket label for a delay. Negative delays fall in the first bucket and nulls in the last."""
    branches = " ".join(
        f"WHEN {delay_minutes} <= {limit} THEN '{label}'"
        for limit, label in FRESHNESS_BUCKETS
    )
    return F.expr(f"CASE {branches} ELSE '{STALEST_BUCKET}' END")
