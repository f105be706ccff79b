"""Named queries that replay a stored table through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from trailmart.functions.aggregates import time_span
from trailmart.operators.flatten import flatten
from trailmart.presets import REFRESH_DATE, SHOP_RULES
from trailmart.quality.duplicates import HIT_KEY_COLUMNS
from trailmart.runtime import new_scratch_path
from trailmart.sources.dataset import event_feed, shard_lines, tracked_events
from trailmart.streaming.applications import (
    LiveFunnelMart,
    QuoteSignupPairs,
    StalledApplications,
)
from trailmart.streaming.ingest import DeduplicatedDeliveries, IngestedEvents
from trailmart.streaming.live_table import LiveTable
from trailmart.streaming.replay import replay_export, replay_table
from trailmart.streaming.sessions import LivePageStay, LiveSessions
from trailmart.streaming.traffic import HourlyConversions, VisitorTypeCounts


def stream_shard_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as they arrive, and aggregate the stored lines by shard and status."""
    lines = replay_export(
        shard_lines(spark, data_dir), new_scratch_path(spark, "inbox")
    )
    ingested = IngestedEvents(
        spark, new_scratch_path(spark, "live"), SHOP_RULES
    ).catch_up(lines)
    return ingested.groupBy("shard_name", "status").agg(
        count("*").alias("line_cnt"), *time_span()
    )


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed and return each hit with the ID of its retained delivery."""
    deduplicated = _run_replay(event_feed(spark, data_dir), DeduplicatedDeliveries)
    return flatten(deduplicated, *HIT_KEY_COLUMNS, "delivery_id")


def stream_funnel_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel mart by appending the feed's application events."""
    return _run_replay(
        event_feed(spark, data_dir), LiveFunnelMart, build_date=REFRESH_DATE
    )


def stream_session_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live session table from all tracked events, replayed in arbitrary order."""
    return _run_replay(
        tracked_events(spark, data_dir, LiveSessions.columns), LiveSessions
    )


def stream_page_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order and dwell time of the feed's page views, updated as more views arrive."""
    return _run_replay(event_feed(spark, data_dir), LivePageStay)


def stream_hourly_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's page views and conversions per platform in sliding one-hour windows."""
    return _run_replay(event_feed(spark, data_dir), HourlyConversions)


def stream_quote_to_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feed's premium quotes to the sign-ups that follow within an hour."""
    return _run_replay(event_feed(spark, data_dir), QuoteSignupPairs)


def stream_known_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's daily traffic by visitor type: anonymous, new, returning or customer."""
    history = tracked_events(spark, data_dir)
    return _run_replay(event_feed(spark, data_dir), VisitorTypeCounts, history=history)


def stream_stalled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's application attempts that were idle for 30 minutes without a sign-up."""
    return _run_replay(event_feed(spark, data_dir), StalledApplications)


def _run_replay(
    df: DataFrame, table_cls: type[LiveTable], **kwargs: object
) -> DataFrame:
    spark = df.sparkSession
    table = table_cls(spark, new_scratch_path(spark, "live"), SHOP_RULES, **kwargs)
    return table.catch_up(replay_table(df, new_scratch_path(spark, "inbox")))
