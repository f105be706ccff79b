"""Named queries that read and load event exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count_distinct, count_if

from trailmart.operators.flatten import flatten
from trailmart.presets import ARCHIVE_FIRST_DAY, ARCHIVE_LAST_DAY, SALE_DAY, SHOP_RULES
from trailmart.rules import is_page_view
from trailmart.runtime import new_scratch_path
from trailmart.sources import json_export
from trailmart.sources.dataset import shard_lines, tracked_events
from trailmart.sources.events import append_daily_shards, read_daily_shards


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flattened overview of all events, read with the declared schema."""
    return _select_event_overview(tracked_events(spark, data_dir), "event_date")


def scan_daily_shard(
    spark: SparkSession, data_dir: str, day: str = SALE_DAY
) -> DataFrame:
    """Return a flattened overview of one day's events, reading only that day's shard."""
    root = new_scratch_path(spark, "daily-shards")
    append_daily_shards(tracked_events(spark, data_dir), root)
    return _select_event_overview(read_daily_shards(spark, root, [day]), "event_date")


def load_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived JSON lines into event and quarantine tables; return each with its status."""
    output_root = new_scratch_path(spark, "loaded-shards")
    table_paths = (f"{output_root}/events", f"{output_root}/quarantine")
    json_export.load_lines(shard_lines(spark, data_dir), *table_paths)
    load_results = json_export.read_load_results(spark, *table_paths)
    return _select_event_overview(load_results, "line_id", "shard_name", "status")


def scan_shard_range(
    spark: SparkSession,
    data_dir: str,
    first_day: str = ARCHIVE_FIRST_DAY,
    last_day: str = ARCHIVE_LAST_DAY,
) -> DataFrame:
    """Aggregate export shards by day, using an intraday shard only if the final one is missing."""
    root = new_scratch_path(spark, "export")
    json_export.write_shard_files(shard_lines(spark, data_dir), root)
    lines = json_export.read_shard_range(spark, root, first_day, last_day)
    shard_keys = ("shard_day", "shard_name")
    flattened = flatten(
        lines, *shard_keys, "status", "client_id", "event_name", "page_title"
    )
    return flattened.groupBy(*shard_keys).agg(
        count_if(col("status") == json_export.STATUS_LOADED).alias("event_cnt"),
        count_if(is_page_view()).alias("pageview_cnt"),
        count_if(SHOP_RULES.on_application_page()).alias("funnel_cnt"),
        count_distinct("client_id").alias("client_cnt"),
    )


def _select_event_overview(events: DataFrame, *leading_columns: str) -> DataFrame:
    return flatten(
        events,
        *leading_columns,
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "operating_system",
        "session_id",
        "page_title",
        array_size("event_params").alias("param_cnt"),
    )
