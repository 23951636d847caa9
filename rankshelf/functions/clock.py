"""Wall-clock arithmetic on `timestamp_ntz` that is independent of the session time zone.

`date_trunc`, `date_format` and `timestampdiff` convert naive timestamps through the session time zone,
which shifts times that fall in that zone's daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    current_timestamp,
    date_format,
    lit,
    minute,
    substring_index,
    timestamp_add,
    trunc,
    unix_micros,
)

from rankshelf.functions import ColumnOrName, as_column

MOSCOW = "Europe/Moscow"
SECONDS_PER_HOUR = 3600


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive `datetime` to a `timestamp_ntz` literal."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"expected a wall time without a zone, got {timestamp}")
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's calendar date."""
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return trunc(truncate_to_day(timestamp), "week")


def add_hours(timestamp: ColumnOrName, hours: Column | int) -> Column:
    """Add `hours`, which may be negative, to a wall-clock timestamp."""
    return timestamp_add("HOUR", lit(hours), timestamp)


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return add_hours(
        truncate_to_day(timestamp).cast("timestamp_ntz"), F.hour(timestamp)
    )


def truncate_to_minute(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the minute."""
    return timestamp_add("MINUTE", minute(timestamp), truncate_to_hour(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return wall-clock microseconds since 1970-01-01, for use in range window bounds."""
    seconds = (as_column(timestamp) - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def format_day(day: ColumnOrName) -> Column:
    """Format a date for the dashboard, e.g. `01-03-2025`."""
    return date_format(day, "dd-MM-yyyy")


def format_hour(hour: ColumnOrName) -> Column:
    """Format an hour for the dashboard, e.g. `2025-03-01 07:00`."""
    return substring_index(as_column(hour).cast("string"), ":", 2)


def utc_to_moscow(timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp to Moscow local time, using the offset in effect at that instant."""
    return convert_timezone(lit("UTC"), lit(MOSCOW), timestamp)


def moscow_to_utc(timestamp: ColumnOrName) -> Column:
    """Convert Moscow local time to UTC."""
    return convert_timezone(lit(MOSCOW), lit("UTC"), timestamp)


def moscow_now() -> Column:
    """Return the current query's start time in Moscow local time."""
    micros = unix_micros(current_timestamp())
    return utc_to_moscow(
        timestamp_add(
            "MICROSECOND", micros, timestamp_ntz_literal(datetime(1970, 1, 1))
        )
    )
