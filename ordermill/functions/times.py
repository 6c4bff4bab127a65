"""Date and time helpers that are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.numbers import as_column

_EPOCH = datetime(1970, 1, 1)


def timestamp(moment: datetime) -> Column:
    """Convert ``moment`` to a ``timestamp_ntz`` literal, matching the source timestamps."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def to_interval(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval in whole seconds for timestamp arithmetic."""
    return F.expr(f"INTERVAL {format_duration(duration)}")


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` in whole seconds for use in windows and triggers."""
    return f"{int(duration.total_seconds())} seconds"


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert an instant to ``timestamp_ntz`` in UTC, the implicit time zone of the sources."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), timestamp(_EPOCH))


def truncate_to_month(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_col, "month")


def truncate_to_quarter(date_col: Column | str) -> Column:
    """Return the first day of the quarter."""
    return F.trunc(date_col, "quarter")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index for calendar-month differences and window frames."""
    return F.year(date_col) * 12 + F.month(date_col)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return _seconds_between(start, end).cast("double") / 3600


def _seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return exact elapsed seconds. Avoids ``timestamp_diff``, which uses the session time zone."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")
