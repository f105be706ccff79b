"""Multi-touch attribution of sign-ups to traffic sources."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, try_subtract, when

from trailmart.functions.aggregates import earliest_value, any_true, total
from trailmart.operators.flatten import SESSION_KEYS, session_events
from trailmart.operators.groups import Groups
from trailmart.operators.measures import last_non_null, running_sum
from trailmart.rules import SiteRules
from trailmart.runtime import materialize

UNKNOWN_SOURCE = "(not set)"


def session_touches(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Return one row per session with its last-click `source` and a `converted` flag."""
    return (
        session_events(events, "session_source")
        .groupBy(*SESSION_KEYS)
        .agg(
            coalesce(earliest_value("session_source"), lit(UNKNOWN_SOURCE)).alias(
                "source"
            ),
            any_true(rules.is_signup()).alias("converted"),
        )
    )


def multi_touch_attribution(
    events: DataFrame, rules: SiteRules, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution credit for each source.

    A conversion's touches are its client's sessions within `lookback` before it. A self-join would
    be quadratic for a high-volume client, so this uses a sweep line instead: each conversion adds
    a lookback window to the client's timeline, and running sums track the windows that cover each
    session.
    """
    touches = materialize(session_touches(events, rules))
    timeline = Groups.of(touches, "client_id").transform(
        lambda sessions: _with_lookback_starts(sessions, int(lookback.total_seconds()))
    )
    is_session = col("is_session")
    sort_keys = ["at", "is_session"]

    # A window's start and end rows share a session id. Their rank difference is its touch count.
    ranked = timeline.with_sequence(sort_keys, rank=running_sum(is_session.cast("int")))
    weighted = ranked.transform(_with_linear_shares)

    window_start_flag = (~is_session).cast("int")
    window_end_flag = (is_session & col("converted")).cast("int")
    running_totals = weighted.with_sequence(
        sort_keys,
        opened=running_sum(window_start_flag),
        still_open=running_sum(window_start_flag - window_end_flag),
        open_shares=running_sum(
            when(is_session, -col("share")).otherwise(col("share"))
        ),
    ).with_sequence(
        sort_keys,
        opened_before=last_non_null(when(is_session, col("opened")), include_row=False),
    )
    # A session is the first touch of every window that started since the previous session. A
    # conversion ends its own window, but still counts as one of that window's touches.
    covering_window_count = col("still_open") + window_end_flag
    return (
        running_totals.rows()
        .filter(is_session & (covering_window_count > 0))
        .groupBy("source")
        .agg(
            F.sum(covering_window_count).alias("touch_cnt"),
            (F.sum("opened") - total("opened_before")).alias("first_credit"),
            F.sum(window_end_flag).alias("last_credit"),
            F.sum((col("open_shares") + col("share")).cast("double")).alias(
                "linear_credit"
            ),
        )
    )


def _with_lookback_starts(sessions: DataFrame, lookback_seconds: int) -> DataFrame:
    """Add a window start row `lookback_seconds` before each converting session.

    Session rows are positioned at their id, which is their start time in epoch seconds.
    """
    is_session_flags = when(col("converted"), lit([True, False])).otherwise(lit([True]))
    session_start = col("session_id")
    row_time = when(col("is_session"), session_start).otherwise(
        try_subtract(session_start, lit(lookback_seconds))
    )
    return sessions.withColumn("is_session", explode(is_session_flags)).withColumn(
        "at", row_time
    )


def _with_linear_shares(ranked: DataFrame) -> DataFrame:
    session_window = Window.partitionBy(*SESSION_KEYS)
    touch_count = F.max("rank").over(session_window) - F.min("rank").over(
        session_window
    )
    return ranked.withColumn(
        "share", _to_decimal(when(touch_count > 0, 1 / touch_count).otherwise(0))
    )


def _to_decimal(share: Column) -> Column:
    # Decimals avoid floating-point error when a running sum adds a share and later subtracts it.
    return share.cast("decimal(25, 24)")
