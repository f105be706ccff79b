"""The session mart: one row per session and login state.

A mid-session login produces two rows. Each has its own counters and pages, but both report the full
session duration. The mart is derived from mergeable summaries, so late-arriving events can be
applied incrementally without reprocessing earlier events.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, least, lit, struct, when

from trailmart.functions.aggregates import timestamped_value
from trailmart.functions.keys import login_flag, user_key
from trailmart.functions.text import yes_no_flag
from trailmart.functions.times import seconds_between, session_start
from trailmart.functions.urls import has_path, strip_url_query
from trailmart.marts.page import PATH_SORT_COLUMNS
from trailmart.marts.snapshots import with_build_date
from trailmart.operators.flatten import materialize_attributes, flatten
from trailmart.operators.groups import Groups
from trailmart.operators.measures import lead_value
from trailmart.operators.skew import HotKeys
from trailmart.rules import COUNTER_COLUMNS, SiteRules, is_page_view

SOURCE_COLUMNS = (
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "user_id",
    "platform",
    "device",
    "session_traffic_source_last_click",
    "event_params",
)

GRAIN = ("session_key", "client_id", "user_id")

# Maps each mart column to the attribute whose earliest non-null value it takes.
_DIMENSIONS = {
    "platform_channel": "platform",
    "operating_system": "operating_system",
    "traffic_source": "session_source",
    "traffic_medium": "session_medium",
    "traffic_campaign": "session_campaign",
    "traffic_term": "session_term",
    "traffic_content": "session_content",
}
_DIMENSION_ATTRIBUTES = (*_DIMENSIONS.values(), "session_number")
_PROJECTED_COLUMNS = (
    *GRAIN,
    *_DIMENSION_ATTRIBUTES,
    "event_timestamp",
    "session_id",
    "session_engaged",
)

ATTRIBUTES = (*_PROJECTED_COLUMNS, "event_name", "page_title", "page_location")


def session_mart(
    events: DataFrame,
    rules: SiteRules,
    build_date: date | None = None,
    hot_sessions: HotKeys | None = None,
) -> DataFrame:
    """Return each session's start, campaign, landing/second/last page, duration, counters and flags."""
    decoded = materialize_attributes(events, ATTRIBUTES, rules.strict_keys)
    summaries = summarize_sessions(decoded, rules, hot_sessions)
    return with_build_date(describe_sessions(summaries), build_date)


def build_session_rows(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Build mart rows without materializing attributes, for callers that need only a few columns."""
    return describe_sessions(summarize_sessions(events, rules))


def summarize_sessions(
    events: DataFrame, rules: SiteRules, hot_sessions: HotKeys | None = None
) -> DataFrame:
    """Aggregate events into one mergeable summary per session and login state."""
    flattened = flatten(events, *ATTRIBUTES, strict=rules.strict_keys)
    view = when(is_page_view() & has_path(), struct(*PATH_SORT_COLUMNS))
    projected = flattened.select(
        *_PROJECTED_COLUMNS,
        view.alias("first_view"),
        *(rules.counted(name).alias(name) for name in COUNTER_COLUMNS),
    )
    # Convert each event to a single-event summary after the shuffle to reduce shuffle size.
    summary_columns = {
        **{name: timestamped_value(name) for name in _DIMENSION_ATTRIBUTES},
        **{name: expr(f"if({name}, 1L, 0L)") for name in COUNTER_COLUMNS},
        "first_timestamp": col("event_timestamp"),
        "last_timestamp": col("event_timestamp"),
        "second_view": lit(None),
        "last_view": col("first_view"),
    }
    sessions = _with_next_row(projected, hot_sessions)
    return _merge_session_summaries(
        sessions.transform(lambda rows: rows.withColumns(summary_columns))
    )


def merge_session_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries of disjoint event sets into one per session and login state."""
    return _merge_session_summaries(_with_next_row(summaries))


def describe_sessions(summaries: DataFrame) -> DataFrame:
    """Build mart rows from fully merged summaries."""
    counters = [col(name).alias(f"session_{name}") for name in COUNTER_COLUMNS]
    return summaries.select(
        "session_key",
        user_key().alias("user_key"),
        "client_id",
        "user_id",
        *(column.alias(name) for name, column in session_start().items()),
        *(col(f"{source}.value").alias(name) for name, source in _DIMENSIONS.items()),
        strip_url_query("first_view.page_location").alias("landing_page_path"),
        strip_url_query("second_view.page_location").alias("second_page_path"),
        strip_url_query("last_view.page_location").alias("last_page_path"),
        col("session_number.value").alias("session_number"),
        *counters[:2],
        when(
            isnotnull("session_key"),
            seconds_between("first_timestamp", "last_timestamp"),
        ).alias("session_session_time"),
        *counters[2:],
        yes_no_flag(col("session_number.value") == 1).alias("is_first_visit_session"),
        yes_no_flag(col("session_engaged") == "1").alias("is_engaged_session"),
        login_flag().alias("is_login_yn"),
    )


def _with_next_row(rows: DataFrame, hot_sessions: HotKeys | None = None) -> Groups:
    """Group by session and add the next row as `successor`, ordered by login state and first view."""
    sort_columns = ["client_id", "user_id", isnull("first_view"), "first_view"]
    successor = lead_value(struct("client_id", "user_id", "first_view"))
    sessions = Groups.of(rows, "session_key", hot_keys=hot_sessions)
    return sessions.with_sequence(sort_columns, successor=successor)


def _merge_session_summaries(sessions: Groups) -> DataFrame:
    """Aggregate to one summary per login state, each with the time span of the whole session."""
    merged = sessions.transform(_aggregate_to_grain).with_totals(
        first_timestamp=F.min("first_timestamp"), last_timestamp=F.max("last_timestamp")
    )
    return merged.rows()


def _aggregate_to_grain(summaries: DataFrame) -> DataFrame:
    # Every view except the first is a successor, so the earliest successor is the second view.
    # This avoids collecting the session's pages into a list.
    is_same_login = expr(
        "successor.client_id <=> client_id AND successor.user_id <=> user_id"
    )
    second_view_candidate = least(
        when(is_same_login, col("successor.first_view")), "second_view"
    )
    min_columns = (
        "session_id",
        "first_timestamp",
        "first_view",
        *_DIMENSION_ATTRIBUTES,
    )
    max_columns = ("session_engaged", "last_timestamp", "last_view")
    return summaries.groupBy(*GRAIN).agg(
        *(F.min(name).alias(name) for name in min_columns),
        *(F.max(name).alias(name) for name in max_columns),
        *(F.sum(name).alias(name) for name in COUNTER_COLUMNS),
        F.min(second_view_candidate).alias("second_view"),
    )
