"""Signup propensity model for known clients."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    when,
)

from trailmart.functions.aggregates import any_true, total
from trailmart.functions.keys import is_logged_in
from trailmart.functions.times import DAY, to_micros
from trailmart.models.classifier import train_classifier, with_score
from trailmart.operators.flatten import client_events
from trailmart.rules import SiteRules, is_page_view

PREDICTION_HORIZON = timedelta(days=14)

# Offsets of the training snapshots before the cutoff. Every label window ends by the cutoff.
_SNAPSHOT_OFFSETS = (
    PREDICTION_HORIZON,
    PREDICTION_HORIZON + timedelta(days=7),
    PREDICTION_HORIZON + timedelta(days=14),
)
_DECAY_DAYS = 7
_LABEL_COLUMN = "signed_up_later"


def train_propensity(
    events: DataFrame, rules: SiteRules, cutoff: datetime, path: str
) -> None:
    """Train on point-in-time snapshots of the events before `cutoff` and save the model."""
    training_events = events.filter(col("event_timestamp") < to_micros(cutoff))
    snapshots = build_client_snapshots(
        training_events, rules, [cutoff - offset for offset in _SNAPSHOT_OFFSETS]
    )
    features = [
        name
        for name in snapshots.columns
        if name not in ("client_id", "as_of", _LABEL_COLUMN)
    ]
    train_classifier(snapshots, features, _LABEL_COLUMN, path, penalty=3)


def score_propensity(
    events: DataFrame, rules: SiteRules, cutoff: datetime, path: str
) -> DataFrame:
    """Score each client seen before `cutoff`, with its actual label over `PREDICTION_HORIZON`."""
    scored = with_score(build_client_snapshots(events, rules, [cutoff]), path)
    return scored.select("client_id", _LABEL_COLUMN, "score")


def build_client_snapshots(
    events: DataFrame, rules: SiteRules, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Build point-in-time features and a label for each as-of time and client seen before it."""
    days_ago = (col("as_of").cast("double") - col("event_timestamp")) / DAY
    is_past = col("event_timestamp") < col("as_of")
    in_horizon = ~is_past & (
        col("event_timestamp") < col("as_of") + to_micros(PREDICTION_HORIZON)
    )

    def when_past(value: Column) -> Column:
        return when(is_past, value)

    action_flags = {
        "views": is_page_view(),
        "detail_views": rules.is_detail_view(),
        "quotes": rules.is_quote(),
        "counsel_requests": rules.is_counsel_request(),
        "application_views": rules.is_application_view(),
        "signups": rules.is_signup(),
    }
    features = {
        "days_since_last": log1p(F.min(when_past(days_ago))),
        "days_since_first": log1p(F.max(when_past(days_ago))),
        "visits": log1p(greatest(F.max(when_past(col("session_number"))), lit(0))),
        "logged_in": any_true(when_past(is_logged_in())),
    }
    for name in action_flags:
        is_past_action = is_past & col(name)
        features[name] = log1p(count_if(is_past_action))
        features[f"recent_{name}"] = log1p(
            total(when(is_past_action, exp(-days_ago / _DECAY_DAYS)))
        )

    return (
        client_events(events, "user_id", "session_number")
        .withColumns(action_flags)
        .withColumn("as_of", explode(lit([to_micros(as_of) for as_of in as_of_times])))
        .groupBy("client_id", "as_of")
        .agg(
            any_true(in_horizon & col("signups")).alias(_LABEL_COLUMN),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter("days_since_last IS NOT NULL")
    )
