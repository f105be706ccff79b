"""The page mart: one row per page view, with its hierarchies and its position in the session."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from trailmart.functions.keys import page_key
from trailmart.functions.text import yes_no_flag
from trailmart.functions.times import seconds_between
from trailmart.functions.titles import title_hierarchy
from trailmart.functions.urls import clean_url_path, strip_url_query, url_hierarchy
from trailmart.marts.snapshots import with_build_date
from trailmart.operators.flatten import (
    LAST_CLICK_FIELDS,
    materialize_attributes,
    flatten,
)
from trailmart.operators.groups import Groups
from trailmart.operators.measures import lead_value, row_position
from trailmart.operators.skew import HotKeys
from trailmart.rules import SiteRules, is_page_view

SOURCE_COLUMNS = (
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "user_id",
    "session_traffic_source_last_click",
    "event_params",
    "user_properties",
)

# Sort by every column so that only identical rows tie and page view numbering is deterministic.
PAGE_SORT_COLUMNS = (
    "event_timestamp",
    "page_location",
    "page_title",
    "user_key",
    "page_referrer",
    *LAST_CLICK_FIELDS,
    "platform_channel",
)

ATTRIBUTES = ("session_key", *PAGE_SORT_COLUMNS)

# Prefix of PAGE_SORT_COLUMNS, sufficient when views with the same URL are interchangeable.
PATH_SORT_COLUMNS = PAGE_SORT_COLUMNS[:2]

# Sentinel values in `page_stay_seconds` for views with no observed end time.
SINGLE_VIEW_STAY_SECONDS = 0.0
LAST_VIEW_STAY_SECONDS = -1.0


def page_mart(
    events: DataFrame,
    rules: SiteRules,
    build_date: date | None = None,
    hot_sessions: HotKeys | None = None,
) -> DataFrame:
    """Return page views with title and URL hierarchies, dwell time, flags and last-click campaign."""
    views = materialize_attributes(
        events.filter(is_page_view()), ATTRIBUTES, rules.strict_keys
    )
    return with_build_date(
        describe_views(views.select(*ATTRIBUTES), hot_sessions), build_date
    )


def page_views(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Return flattened page views, avoiding a shuffle for callers that need no ordering."""
    views = events.filter(is_page_view())
    return flatten(views, *ATTRIBUTES, strict=rules.strict_keys)


def describe_views(views: DataFrame, hot_sessions: HotKeys | None = None) -> DataFrame:
    """Build mart rows from page views. Requires complete sessions."""
    # Derive the string columns after the shuffle to reduce shuffle size.
    sequenced = with_page_sequence_columns(
        Groups.of(views, "session_key", hot_keys=hot_sessions), PAGE_SORT_COLUMNS
    )
    with_paths = sequenced.withColumn("page_path", strip_url_query())
    hierarchies = {**title_hierarchy(), **url_hierarchy("clean_path")}
    return with_paths.withColumn("clean_path", clean_url_path()).select(
        page_key().alias("page_key"),
        "user_key",
        "session_key",
        "event_timestamp",
        "page_title",
        "page_location",
        "page_path",
        "page_referrer",
        "page_order",
        *(level.alias(name) for name, level in hierarchies.items()),
        "page_stay_seconds",
        "is_landing_page",
        "is_last_page",
        *LAST_CLICK_FIELDS,
        "platform_channel",
    )


def with_page_sequence_columns(
    sessions: Groups, sort_columns: Sequence[str]
) -> DataFrame:
    """Add the columns derived from the order of page views within each session.

    Adds page_order, next_timestamp, is_exit, page_stay_seconds, is_landing_page and is_last_page.
    The view in a single-page session counts as an exit, but is not flagged as a last page.
    """
    ordered = sessions.with_sequence(
        sort_columns,
        page_order=row_position(),
        next_view=lead_value(struct("event_timestamp")),
    )
    next_timestamp = col("next_view.event_timestamp")
    is_landing = col("page_order") == 1
    is_exit = isnull("next_view")
    is_single_view = is_landing & is_exit
    is_last = ~is_single_view & isnull(next_timestamp)
    stay_seconds = (
        when(is_single_view, SINGLE_VIEW_STAY_SECONDS)
        .when(is_last, LAST_VIEW_STAY_SECONDS)
        .otherwise(seconds_between("event_timestamp", next_timestamp))
    )
    columns = {
        "next_timestamp": next_timestamp,
        "is_exit": is_exit,
        "page_stay_seconds": stay_seconds,
        "is_landing_page": yes_no_flag(is_landing),
        "is_last_page": yes_no_flag(is_last),
    }
    return ordered.rows().withColumns(columns).drop("next_view")
