"""Duration calculations underlying the session and user marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, when

from trailmart.functions.aggregates import time_span
from trailmart.functions.times import seconds_between
from trailmart.operators.flatten import flatten
from trailmart.operators.groups import Groups


def compute_durations(events: DataFrame, *keys: str) -> DataFrame:
    """Return the event count, first and last timestamps, and duration in seconds by `keys`."""
    grouped = flatten(events, *keys, "event_timestamp").groupBy(*keys)
    return grouped.agg(count("*").alias("event_cnt"), *time_span()).withColumn(
        "session_seconds", seconds_between("first_timestamp", "last_timestamp")
    )


def attach_session_duration(df: DataFrame) -> DataFrame:
    """Add each row's total session duration as `session_seconds` (null if `session_key` is null)."""
    sessions = Groups.of(df, "session_key").with_totals(
        _start=F.min("event_timestamp"), _end=F.max("event_timestamp")
    )
    duration = when(isnotnull("session_key"), seconds_between("_start", "_end"))
    return sessions.rows().select(*df.columns, duration.alias("session_seconds"))
