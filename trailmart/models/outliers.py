"""Session anomaly detection for scrapers, quote harvesting and broken tracking."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    greatest,
    isnull,
    lit,
    sqrt,
    when,
)

from trailmart.functions.keys import is_logged_in
from trailmart.functions.times import MINUTE
from trailmart.operators.flatten import SESSION_KEYS, flatten
from trailmart.rules import SiteRules, is_page_view
from trailmart.runtime import materialize

# Added to each variance so that a near-constant feature cannot dominate the score.
_VARIANCE_FLOOR = 0.01

# Columns that a working tracker populates on every event.
_EXPECTED_COLUMNS = (
    *SESSION_KEYS,
    "event_timestamp",
    "event_name",
    "page_title",
    "page_location",
)


def build_session_features(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Compute non-negative volume, rate and tracking quality features for each session.

    All events are included, even those with a null timestamp, client ID or session ID. A client's
    events without a session ID are grouped into one pseudo-session, as they are in the marts.
    """
    view_count = count_if(is_page_view())
    quote_count = count_if(rules.is_quote())
    duration = F.max("event_timestamp").cast("double") - F.min("event_timestamp")
    minutes = coalesce(duration, lit(0.0)) / MINUTE
    login_id = when(is_logged_in(), col("user_id"))
    is_incomplete = greatest(*map(isnull, _EXPECTED_COLUMNS))
    features = {
        "page_views": view_count,
        "views_per_minute": view_count / (minutes + 1),
        "views_per_interaction": view_count / (count("*") - view_count + 1),
        "quotes": quote_count,
        "quotes_per_view": quote_count / (view_count + 1),
        "signups": count_if(rules.is_signup()),
        "minutes": minutes,
        "incomplete_events": count_if(is_incomplete),
        "switches_login": coalesce(F.min(login_id) != F.max(login_id), lit(False)),
    }
    return (
        flatten(events, *_EXPECTED_COLUMNS, "user_id")
        .groupBy(*SESSION_KEYS)
        .agg(
            *(feature.cast("double").alias(name) for name, feature in features.items())
        )
    )


def score_session_anomalies(features: DataFrame) -> DataFrame:
    """Add `anomaly_score` and `main_reason` to the output of `build_session_features`.

    The score is the Mahalanobis distance of the log-transformed features from their mean, and
    `main_reason` is the feature that contributes most. The distance accounts for correlations: many
    views in half an hour suggest an engaged visitor, while many views in a minute without any
    interaction are anomalous. No thresholds or labels are needed.
    """
    features = materialize(features)
    names = [name for name in features.columns if name not in SESSION_KEYS]
    log_exprs = [f"log1p({name})" for name in names]
    moments = features.selectExpr(
        *(f"avg({x})" for x in log_exprs),
        *(f"covar_pop({x}, {y})" for x in log_exprs for y in log_exprs),
    ).first()
    means, *covariance = np.reshape(
        [value or 0.0 for value in moments], (-1, len(names))
    )
    precision = np.linalg.inv(covariance + _VARIANCE_FLOOR * np.eye(len(names)))

    # Decompose the squared distance into one term per feature.
    offsets = array(*(expr(x) - mean for x, mean in zip(log_exprs, means.tolist())))
    dot_products = (
        " + ".join(f"{w}D * offsets[{j}]" for j, w in enumerate(row))
        for row in precision
    )
    terms = array(
        *(expr(f"offsets[{i}] * ({dot})") for i, dot in enumerate(dot_products))
    )
    squared_distance = aggregate("terms", lit(0.0), lambda acc, term: acc + term)
    max_term_position = array_position("terms", array_max("terms")).cast("int")
    return (
        features.withColumn("offsets", offsets)
        .withColumn("terms", terms)
        .select(
            *SESSION_KEYS,
            sqrt(F.abs(squared_distance)).alias("anomaly_score"),
            element_at(lit(names), max_term_position).alias("main_reason"),
            *names,
        )
    )
