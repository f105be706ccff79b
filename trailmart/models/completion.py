"""Predict, when an application is opened, the probability that it is completed in that session."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, lit, log1p, when

from trailmart.functions.aggregates import any_true, first_timestamp_where, latest_value
from trailmart.functions.keys import is_logged_in
from trailmart.functions.times import to_micros, seconds_between
from trailmart.functions.titles import funnel_step
from trailmart.models.classifier import train_classifier, with_score
from trailmart.operators.flatten import SESSION_KEYS, session_events
from trailmart.operators.groups import Groups
from trailmart.rules import SiteRules

_OUTCOME_COLUMNS = (*SESSION_KEYS, "opened_timestamp", "completed")
_CONTEXT_FEATURES = ("platform_channel", "session_medium", "age")
_COUNT_FEATURES = (
    "pageview_cnt",
    "detail_view_cnt",
    "calc_cnt",
    "counsel_cnt",
    "purchase_cnt",
)


def train_completion(
    events: DataFrame, rules: SiteRules, cutoff: datetime, model_path: str
) -> None:
    """Train the completion model on events before `cutoff` and save it to `model_path`."""
    applications = build_application_features(
        events.filter(col("event_timestamp") < to_micros(cutoff)), rules
    )
    feature_columns = [
        name for name in applications.columns if name not in _OUTCOME_COLUMNS
    ]
    train_classifier(applications, feature_columns, "completed", model_path, penalty=10)


def score_completion(
    events: DataFrame, rules: SiteRules, cutoff: datetime, model_path: str
) -> DataFrame:
    """Return the score and actual outcome of each application opened at or after `cutoff`."""
    applications = build_application_features(events, rules).filter(
        col("opened_timestamp") >= to_micros(cutoff)
    )
    return with_score(applications, model_path).select(*_OUTCOME_COLUMNS, "score")


def build_application_features(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Build point-in-time features and the completion label for sessions that open an application."""
    event_features = session_events(
        events, "user_id", "session_number", *_CONTEXT_FEATURES
    ).select(
        *SESSION_KEYS,
        *_CONTEXT_FEATURES,
        "event_timestamp",
        "session_number",
        *(rules.counted(name).alias(name) for name in _COUNT_FEATURES),
        is_logged_in().alias("logged_in"),
        when(rules.is_application_view() & ~rules.is_signup(), funnel_step()).alias(
            "open_step"
        ),
    )
    sessions = Groups.of(event_features, *SESSION_KEYS).with_totals(
        opened_timestamp=first_timestamp_where(isnotnull("open_step")),
        last_signup=F.max(when(col("purchase_cnt"), col("event_timestamp"))),
    )
    minutes_browsing = (
        seconds_between(F.min("event_timestamp"), "opened_timestamp") / 60
    )
    return (
        sessions.rows()
        .filter("event_timestamp <= opened_timestamp")
        .groupBy(*SESSION_KEYS, "opened_timestamp")
        .agg(
            any_true(col("last_signup") > col("opened_timestamp")).alias("completed"),
            *(latest_value(name).alias(name) for name in _CONTEXT_FEATURES),
            *(log1p(count_if(name)).alias(name) for name in _COUNT_FEATURES),
            F.min("open_step").alias("entry_step"),
            any_true("calc_cnt").alias("quoted"),
            any_true("logged_in").alias("logged_in"),
            log1p(greatest(F.max("session_number"), lit(0))).alias("visits"),
            log1p(minutes_browsing).alias("minutes_browsing"),
        )
    )
