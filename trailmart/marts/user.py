"""The user mart: one row per client, login and member ID.

Profile and counters come from events that have a session ID entry. Total time and first touch come
from all events for the user key and are repeated on each of its rows. Every aggregate is partially
computed before the shuffle, so users with very many events do not cause skew.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    try_subtract,
    try_sum,
    when,
)

from trailmart.functions.aggregates import earliest_value, time_span
from trailmart.functions.keys import login_flag, user_key
from trailmart.functions.times import SECOND
from trailmart.marts.snapshots import with_build_date
from trailmart.operators.flatten import flatten
from trailmart.operators.joins import join_null_safe
from trailmart.rules import COUNTER_COLUMNS, SiteRules

SOURCE_COLUMNS = (
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "user_id",
    "is_active_user",
    "device",
    "traffic_source",
    "event_params",
    "user_properties",
)

GRAIN = ("client_id", "user_id", "mid")

# Maps each mart column to the attribute whose earliest non-null value it takes.
_DIMENSIONS = {
    "platform_channel": "platform_channel",
    "gender": "gender",
    "age": "age",
    "operating_system": "operating_system",
    "traffic_source": "first_source",
    "traffic_medium": "first_medium",
    "traffic_campaign": "first_campaign",
}

ATTRIBUTES = (
    *GRAIN,
    *_DIMENSIONS.values(),
    "session_id",
    "event_timestamp",
    "event_name",
    "page_title",
    "is_active_user",
    "in_session",
)


def user_mart(
    events: DataFrame, rules: SiteRules, build_date: date | None = None
) -> DataFrame:
    """Return profile, first-touch acquisition, session totals and conversion counters per user."""
    spans = flatten(events, *ATTRIBUTES, strict=rules.strict_keys).select(
        user_key().alias("user_key"),
        "session_id",
        *(
            col("event_timestamp").alias(name)
            for name in ("first_timestamp", "last_timestamp")
        ),
    )
    return with_build_date(
        describe_users(summarize_users(events, rules), spans), build_date
    )


def summarize_users(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Summarize events per user, session and profile. Summaries of disjoint events can be unioned."""
    flattened = flatten(events, *ATTRIBUTES, strict=rules.strict_keys)
    # The profile rarely changes within a session. Including it in the grouping key leaves only
    # fixed-width aggregates, so Spark uses hash aggregation instead of sort aggregation.
    has_null_timestamp = count("event_timestamp") < count("*")
    summaries = flattened.groupBy(
        *GRAIN, "session_id", "in_session", *_DIMENSIONS.values()
    ).agg(
        *time_span(),
        when(~has_null_timestamp, F.min("event_timestamp")).alias("event_timestamp"),
        *rules.counters(*COUNTER_COLUMNS),
        F.max("is_active_user").alias("is_active_user"),
    )
    return summaries.withColumn("user_key", user_key())


def describe_users(summaries: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Build mart rows from summaries. Requires all summaries for each user key in the input.

    Pass `spans` for the same events (see `compute_user_lifetimes`) to avoid summarizing them twice.
    """
    users = (
        summaries.filter("in_session")
        .groupBy(*GRAIN)
        .agg(
            *(
                earliest_value(source).alias(name)
                for name, source in _DIMENSIONS.items()
            ),
            *(F.sum(name).alias(f"user_{name}") for name in COUNTER_COLUMNS),
            count_distinct("session_id").alias("user_session_cnt"),
            F.max("is_active_user").alias("is_active_user"),
        )
        .withColumn("user_key", user_key())
    )
    # Null user keys have no lifetime. A null-safe join lets AQE split their skewed partition.
    lifetimes = compute_user_lifetimes(summaries if spans is None else spans).filter(
        "user_key IS NOT NULL"
    )
    counters = [f"user_{name}" for name in COUNTER_COLUMNS]
    return join_null_safe(users, lifetimes, ["user_key"], "left").select(
        "user_key",
        *GRAIN,
        *_DIMENSIONS,
        "user_first_touch_timestamp",
        *counters[:2],
        "user_session_cnt",
        coalesce("user_total_session_time", lit(0.0)).alias("user_total_session_time"),
        *counters[2:],
        "is_active_user",
        login_flag().alias("is_login_yn"),
    )


def compute_user_lifetimes(spans: DataFrame) -> DataFrame:
    """Compute the first-touch timestamp and total session time per user key.

    `spans` has user_key, session_id, first_timestamp and last_timestamp, with any number of rows per
    session. Durations are summed as integer microseconds, so the total is independent of row order.
    """
    sessions = spans.groupBy("user_key", "session_id").agg(
        F.min("first_timestamp").alias("start"),
        try_subtract(F.max("last_timestamp"), F.min("first_timestamp")).alias(
            "duration"
        ),
    )
    return sessions.groupBy("user_key").agg(
        timestamp_micros(F.min("start")).alias("user_first_touch_timestamp"),
        (try_sum("duration") / float(SECOND)).alias("user_total_session_time"),
    )
