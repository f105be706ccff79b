"""Traffic reports: sessions over time and by campaign, channel and referrer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    try_multiply,
    when,
)

from trailmart.functions.aggregates import any_true, time_span
from trailmart.functions.keys import is_logged_in
from trailmart.functions.times import HOUR, utc_week, floor_to_units
from trailmart.functions.urls import url_host, url_parameter
from trailmart.marts.page import PAGE_SORT_COLUMNS
from trailmart.operators.flatten import (
    FIRST_TOUCH_FIELDS,
    SESSION_KEYS,
    client_events,
    session_events,
)
from trailmart.operators.groups import Groups
from trailmart.operators.measures import running_sum
from trailmart.rules import SiteRules
from trailmart.runtime import materialize

_CHANNEL_FIELDS = ("source", "medium", "campaign")


def daily_site_kpis(session_mart: DataFrame) -> DataFrame:
    """Aggregate sessions, visitors, engagement and conversions per day.

    Each session key counts once per day, regardless of how many logins it has.
    """
    counters = ("pageview_cnt", "calc_cnt", "counsel_cnt", "purchase_cnt")
    valid_rows = session_mart.filter(
        "session_key IS NOT NULL AND session_start_date IS NOT NULL"
    )
    sessions = valid_rows.groupBy("session_start_date", "session_key").agg(
        # Only a few (client ID, session ID) pairs can share a session key, so this set stays small.
        collect_set("client_id").alias("clients"),
        any_true(col("is_login_yn") == "Y").alias("logged_in"),
        any_true(col("is_engaged_session") == "Y").alias("engaged"),
        F.max("session_session_time").alias("seconds"),
        *(F.sum(f"session_{name}").alias(name) for name in counters),
    )
    is_first_client = col("client_number") == 0
    return (
        sessions.select("*", posexplode("clients").alias("client_number", "client_id"))
        .groupBy("session_start_date")
        .agg(
            count_if(is_first_client).alias("session_cnt"),
            count_distinct("client_id").alias("client_cnt"),
            count_if(is_first_client & col("logged_in")).alias("login_session_cnt"),
            count_if(is_first_client & col("engaged")).alias("engaged_session_cnt"),
            *(F.sum(when(is_first_client, col(name))).alias(name) for name in counters),
            avg(when(is_first_client, col("seconds"))).alias("avg_session_seconds"),
        )
    )


def campaign_performance(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Count sessions and their quote, consultation and sign-up conversions by last-click campaign."""
    last_click_fields = ("session_source", "session_medium", "session_campaign")
    sessions = (
        session_events(events, *last_click_fields)
        .groupBy(*SESSION_KEYS)
        .agg(
            _earliest_channel(last_click_fields).alias("channel"),
            any_true(rules.is_quote()).alias("quoted"),
            any_true(rules.is_counsel_request()).alias("asked"),
            any_true(rules.is_signup()).alias("signed_up"),
        )
    )
    return sessions.groupBy(*_channel_columns()).agg(
        count("*").alias("session_cnt"),
        count_distinct("client_id").alias("client_cnt"),
        count_if("quoted").alias("calc_session_cnt"),
        count_if("asked").alias("counsel_session_cnt"),
        count_if("signed_up").alias("signup_session_cnt"),
        (count_if("signed_up") / count("*")).alias("signup_rate"),
    )


def acquisition_report(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Count clients that return, log in and sign up, by first-seen week and first-touch channel."""
    clients = (
        client_events(events, "session_id", "user_id", *FIRST_TOUCH_FIELDS)
        .groupBy("client_id")
        .agg(
            _earliest_channel(tuple(FIRST_TOUCH_FIELDS)).alias("channel"),
            utc_week(F.min("event_timestamp")).alias("first_week"),
            (F.min("session_id") < F.max("session_id")).alias("returned"),
            any_true(is_logged_in()).alias("logged_in"),
            any_true(rules.is_signup()).alias("signed_up"),
        )
    )
    return clients.groupBy("first_week", *_channel_columns()).agg(
        count("*").alias("client_cnt"),
        count_if("returned").alias("returning_client_cnt"),
        count_if("logged_in").alias("login_client_cnt"),
        count_if("signed_up").alias("signup_client_cnt"),
    )


def landing_referrer_report(views: DataFrame) -> DataFrame:
    """Count sessions per referrer host and compare the landing `utm_source` to the recorded source.

    `views` is the page mart or its unordered rows.
    """
    sort_columns = PAGE_SORT_COLUMNS[: PAGE_SORT_COLUMNS.index("session_source") + 1]
    landing_views = (
        views.filter("session_key IS NOT NULL")
        .groupBy("session_key")
        .agg(F.min(struct(*sort_columns)).alias("view"))
        .select(
            url_host("view.page_referrer").alias("referrer_host"),
            url_parameter("view.page_location", "utm_source").alias("utm_source"),
            "view.session_source",
        )
    )
    return landing_views.groupBy("referrer_host", "utm_source").agg(
        count("*").alias("session_cnt"),
        count_if(col("session_source") == col("utm_source")).alias("matching_cnt"),
        count_if(isnull("session_source")).alias("unattributed_cnt"),
    )


def concurrent_sessions(events: DataFrame) -> DataFrame:
    """Compute the number of sessions started and the peak concurrency for each hour.

    Takes a running sum of session starts (+1) and ends (-1) within each hour. Sessions carried over
    from earlier hours are a constant offset, so they are added afterwards, using a global window
    over just one row per hour.
    """
    intervals = session_events(events).groupBy(*SESSION_KEYS).agg(*time_span())
    deltas = intervals.selectExpr(
        "stack(2, first_timestamp, 1, last_timestamp, -1) AS (at, change)"
    )
    deltas = materialize(deltas.withColumn("hour", floor_to_units("at", HOUR)))

    # On timestamp ties, session starts sort before session ends.
    is_start = col("change") == 1
    running_counts = Groups.of(deltas, "hour").with_sequence(
        ["at", ~is_start], rise=running_sum("change")
    )
    peak_sort_key = struct((-col("rise")).alias("drop"), "at")
    hourly_stats = (
        running_counts.rows()
        .groupBy("hour")
        .agg(
            count_if(is_start).alias("started_cnt"),
            F.sum("change").alias("net"),
            F.min(when(is_start, peak_sort_key)).alias("peak"),
        )
    )
    carryover_count = F.sum("net").over(Window.orderBy("hour")) - col("net")
    return hourly_stats.select(
        timestamp_micros(try_multiply("hour", lit(HOUR))).alias("hour_start"),
        "started_cnt",
        (carryover_count - col("peak.drop")).alias("peak_open_cnt"),
        col("peak.at").alias("peak_timestamp"),
    ).filter("started_cnt > 0")


def _earliest_channel(fields: Sequence[str]) -> Column:
    """Return source, medium and campaign from the group's earliest event with a non-null source."""
    channel_columns = [
        col(field).alias(name) for field, name in zip(fields, _CHANNEL_FIELDS)
    ]
    return F.min(
        when(isnotnull(fields[0]), struct("event_timestamp", *channel_columns))
    )


def _channel_columns() -> list[Column]:
    return [col(f"channel.{name}").alias(name) for name in _CHANNEL_FIELDS]
