"""Arithmetic on ``timestamp_ntz`` columns, interpreted as UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, substring_index, when

from syncline.functions.json_values import ColumnOrName, as_column

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

# Preserve microsecond precision in JSON timestamps.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_MICROSECOND = "interval '0.000001' second"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def from_epoch(count: Column | int, unit: int = SECOND) -> Column:
    """Return the timestamp ``count`` units after the Unix epoch."""
    return expr(_EPOCH) + expr(_MICROSECOND) * (lit(count).cast("bigint") * unit)


def units_between(start: ColumnOrName, end: ColumnOrName, unit: int = 1) -> Column:
    """Return the number of whole units from ``start`` to ``end``, rounded toward negative infinity."""
    micros = call_function("div", as_column(end) - as_column(start), expr(_MICROSECOND))
    return (
        micros
        if unit == 1
        else call_function("div", micros - pmod(micros, lit(unit)), lit(unit))
    )


def to_epoch(timestamp: ColumnOrName, unit: int = SECOND) -> Column:
    return units_between(expr(_EPOCH), timestamp, unit)


def floor_time(timestamp: ColumnOrName, unit: int) -> Column:
    return from_epoch(to_epoch(timestamp, unit), unit)


def parse_time(text: ColumnOrName, *, allow_bare_date: bool = False) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if it is invalid.

    With ``allow_bare_date``, a date without a time is parsed as midnight.
    """
    text = as_column(text)
    time_pattern = f"(?:{_TIME_PATTERN})?" if allow_bare_date else _TIME_PATTERN
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}{time_pattern}\z"),
        text.try_cast("timestamp_ntz"),
    )


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)
