"""The event mart: one row per user-triggered event, numbered within its session."""

from datetime import date

from pyspark.sql import DataFrame

from trailmart.functions.keys import event_key
from trailmart.functions.titles import event_category
from trailmart.marts.snapshots import with_build_date
from trailmart.operators.flatten import (
    FINDER_PROPERTIES,
    PLAN_OPTIONS,
    materialize_attributes,
    flatten,
)
from trailmart.operators.groups import Groups
from trailmart.operators.measures import row_position
from trailmart.operators.skew import HotKeys
from trailmart.rules import SiteRules

SOURCE_COLUMNS = (
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "user_id",
    "event_params",
    "user_properties",
)

_DETAIL_COLUMNS = (
    "event_label",
    "event_button_text",
    "platform_channel",
    *FINDER_PROPERTIES,
    *PLAN_OPTIONS,
)

# Sort by every column so that only identical rows tie and event numbering is deterministic.
_SORT_COLUMNS = (
    "event_timestamp",
    "event_name",
    "page_location",
    "page_title",
    "user_key",
    *_DETAIL_COLUMNS,
)

ATTRIBUTES = ("session_key", *_SORT_COLUMNS)


def event_mart(
    events: DataFrame,
    rules: SiteRules,
    build_date: date | None = None,
    hot_sessions: HotKeys | None = None,
) -> DataFrame:
    """Return non-automatic events with their keys, category, session position and attributes."""
    reported = materialize_attributes(
        events.filter(rules.is_reported()), ATTRIBUTES, rules.strict_keys
    )
    return with_build_date(
        number_events(reported.select(*ATTRIBUTES), hot_sessions), build_date
    )


def reported_events(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Return flattened non-automatic events, avoiding a shuffle for callers that need no ordering."""
    reported = events.filter(rules.is_reported())
    return flatten(reported, *ATTRIBUTES, strict=rules.strict_keys)


def number_events(
    reported: DataFrame, hot_sessions: HotKeys | None = None
) -> DataFrame:
    """Number events per session and select the mart columns. Requires complete sessions."""
    sessions = Groups.of(reported, "session_key", hot_keys=hot_sessions)
    numbered = sessions.with_sequence(_SORT_COLUMNS, event_order=row_position())
    return numbered.rows().select(
        event_key().alias("event_key"),
        "user_key",
        "session_key",
        "event_name",
        "event_timestamp",
        event_category().alias("event_name_1depth"),
        "event_order",
        "page_title",
        "page_location",
        *_DETAIL_COLUMNS,
    )
