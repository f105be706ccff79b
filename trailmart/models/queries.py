"""Named queries that train a model on a data directory, save it and score with the saved model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trailmart.functions.times import to_micros
from trailmart.models import (
    completion,
    next_page,
    outliers,
    propensity,
    recommendations,
    segments,
)
from trailmart.presets import SHOP_RULES, TRAINING_CUTOFF
from trailmart.reports.navigation import build_page_transitions
from trailmart.reports.products import collect_viewed_products
from trailmart.runtime import materialize, new_scratch_path
from trailmart.sources.dataset import tracked_events


def signup_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each known client's probability of signing up within two weeks of the cutoff."""
    events = tracked_events(spark, data_dir)
    model_path = new_scratch_path(spark, "propensity")
    propensity.train_propensity(events, SHOP_RULES, cutoff, model_path)
    return propensity.score_propensity(events, SHOP_RULES, cutoff, model_path)


def application_completion_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict in-session completion probability for applications opened at or after the cutoff."""
    events = tracked_events(spark, data_dir)
    model_path = new_scratch_path(spark, "completion")
    completion.train_completion(events, SHOP_RULES, cutoff, model_path)
    return completion.score_completion(events, SHOP_RULES, cutoff, model_path)


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's activity counts and assign it to one of six behavioural segments."""
    clients = materialize(
        segments.build_client_features(tracked_events(spark, data_dir), SHOP_RULES)
    )
    if clients.isEmpty():
        return clients.withColumn("segment", lit(0))
    model_path = new_scratch_path(spark, "segments")
    segments.train_segments(clients, model_path)
    return segments.assign_segments(clients, model_path)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend three products per client, excluding those it viewed before the cutoff."""
    training_events = tracked_events(spark, data_dir).filter(
        col("event_timestamp") < to_micros(cutoff)
    )
    return recommendations.recommend_products(
        collect_viewed_products(training_events, SHOP_RULES)
    )


def next_page_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the top three next pages at each step of the sessions from the cutoff onward."""
    transitions = materialize(build_page_transitions(tracked_events(spark, data_dir)))
    model_path = new_scratch_path(spark, "next-page")
    next_page.train_next_page(transitions, cutoff, model_path)
    return next_page.predict_next_page(transitions, cutoff, model_path)


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's anomaly score, top contributing feature and feature values."""
    features = outliers.build_session_features(
        tracked_events(spark, data_dir), SHOP_RULES
    )
    return outliers.score_session_anomalies(features)
