"""Epoch arithmetic. Calendar values are always UTC, whatever the session's time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    trunc,
    try_subtract,
    when,
)

from trailmart.functions.text import ColumnOrName, as_column

# Durations in the unit of `event_timestamp`, microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

END_OF_TIME = 2**63 - 1

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# The first and last epoch second of the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def to_micros(value: datetime | timedelta) -> int:
    """A duration, or a zone-aware instant since the epoch, in microseconds."""
    span = value - _EPOCH if isinstance(value, datetime) else value
    return span // timedelta(microseconds=1)


def floor_to_units(timestamp: ColumnOrName, unit: int) -> Column:
    """`timestamp / unit` towards minus infinity, in exact integer arithmetic."""
    value = as_column(timestamp)
    return call_function("div", value, lit(unit)) - (value % unit < 0).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return try_subtract(end, start) / float(SECOND)


def utc_date(timestamp: ColumnOrName = "event_timestamp") -> Column:
    return date_from_unix_date(floor_to_units(timestamp, DAY).cast("int"))


def utc_week(timestamp: ColumnOrName = "event_timestamp") -> Column:
    """The Monday on or before the timestamp's date."""
    return trunc(utc_date(timestamp), "week")


def session_start(session_id: ColumnOrName = "session_id") -> dict[str, Column]:
    """A session id read as epoch seconds: its date and `HH:mm:ss`; null outside years 1 to 9999."""
    seconds = as_column(session_id)
    seconds = when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds)
    hour, minute, second = (
        lpad(floor(pmod(seconds, cycle) / unit).cast("string"), 2, "0")
        for cycle, unit in ((86_400, 3_600), (3_600, 60), (60, 1))
    )
    return {
        "session_start_date": utc_date(seconds * SECOND),
        "session_start_time": concat(hour, lit(":"), minute, lit(":"), second),
    }
