"""Backfill missing session ids. The marts otherwise group such events into one session per client."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    try_subtract,
    when,
)

from trailmart.functions.aggregates import timestamped_value
from trailmart.functions.times import SECOND, floor_to_units
from trailmart.operators.flatten import client_events
from trailmart.operators.groups import Groups
from trailmart.operators.measures import last_non_null, lag_value


def repair_session_ids(events: DataFrame, timeout_seconds: int = 1800) -> DataFrame:
    """Return the events missing a `session_id`, with an assigned id and the `method` used.

    An event takes the id of the client's latest session if it was active within the timeout
    ('inherited'). The remaining events are sessionized by splitting on inactivity longer than the
    timeout ('gap'), using each new session's start time in epoch seconds as its id.
    """
    timeout = timeout_seconds * SECOND
    event_time = col("event_timestamp")
    timeline = client_events(events, "session_id").drop("page_title")

    # Break timestamp ties by sorting events with an id first, in ascending id order.
    forward_filled = Groups.of(timeline, "client_id").with_sequence(
        [event_time, isnull("session_id"), "session_id"],
        anchor=last_non_null(timestamped_value("session_id")),
    )
    is_within_timeout = try_subtract(event_time, "anchor.event_timestamp") <= timeout
    events_to_repair = forward_filled.transform(
        lambda df: df.filter("session_id IS NULL")
        .withColumn("session_id", when(is_within_timeout, col("anchor.value")))
        .drop("anchor")
    )

    # Sort unassigned events before those that inherited an id, so their lag only sees each other.
    sort_keys = [isnotnull("session_id"), event_time]
    lagged = events_to_repair.with_sequence(sort_keys, neighbour=lag_value(event_time))

    # Among events with the same timestamp, only one starts a session. It must sort first again.
    is_continuation = coalesce(
        try_subtract(event_time, "neighbour") <= timeout, lit(False)
    )
    sessionized = lagged.with_sequence(
        [*sort_keys, is_continuation],
        start=last_non_null(when(~is_continuation, event_time)),
    )
    return sessionized.rows().select(
        "client_id",
        "event_timestamp",
        "event_name",
        coalesce("session_id", floor_to_units("start", SECOND)).alias("session_id"),
        when(isnull("session_id"), "gap").otherwise("inherited").alias("method"),
    )
