"""Readers for the site's input tables, each stored as `<name>.parquet` in one data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from trailmart import schema
from trailmart.sources.events import read_with_schema, read_events


def events_path(data_dir: str) -> str:
    return f"{data_dir}/tracked_events.parquet"


def tracked_events(
    spark: SparkSession, data_dir: str, columns: Iterable[str] = schema.EVENT_COLUMNS
) -> DataFrame:
    """Read the nested event export."""
    return read_events(spark, events_path(data_dir), columns)


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events delivered after the export, each with a delivery ID and an arrival time."""
    return read_with_schema(spark, schema.FEED_SCHEMA, f"{data_dir}/event_feed.parquet")


def shard_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of archived JSON export shards, each with a line ID."""
    return read_with_schema(
        spark, schema.LINE_SCHEMA, f"{data_dir}/shard_lines.parquet"
    )


def metric_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained metric definitions."""
    return read_with_schema(
        spark, schema.METRIC_PATTERN_SCHEMA, f"{data_dir}/metric_patterns.parquet"
    )


def attribute_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tracking plan: the event parameter and user property keys the site should send."""
    return read_with_schema(
        spark, schema.ATTRIBUTE_PLAN_SCHEMA, f"{data_dir}/attribute_plan.parquet"
    )
