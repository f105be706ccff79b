"""Named queries that compute estimates or samples from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from trailmart.marts.page import page_views
from trailmart.operators.flatten import flatten
from trailmart.presets import SHOP_RULES
from trailmart.runtime import new_scratch_path, write_and_reload
from trailmart.sketches import page_stats, reach, sampling
from trailmart.sources.dataset import tracked_events


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per product by day, week and month, from stored daily sketches."""
    daily_sketches = reach.build_daily_reach_sketches(
        tracked_events(spark, data_dir), SHOP_RULES
    )
    return reach.roll_up_reach(
        write_and_reload(daily_sketches, new_scratch_path(spark, "daily-reach"))
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the visitor overlap between each pair of traffic sources."""
    return reach.estimate_audience_overlap(tracked_events(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 dwell time per site section and channel."""
    return page_stats.estimate_stay_quantiles(
        page_views(tracked_events(spark, data_dir), SHOP_RULES)
    )


def approx_frequent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the full URLs that account for roughly 0.2% or more of all page views."""
    return page_stats.estimate_frequent_pages(
        page_views(tracked_events(spark, data_dir), SHOP_RULES)
    )


def client_sample(spark: SparkSession, data_dir: str, rate: float = 0.1) -> DataFrame:
    """Write all events of a deterministic client sample, and count events and sessions per client."""
    sampled_events = sampling.sample_clients(tracked_events(spark, data_dir), rate)
    stored_events = write_and_reload(
        sampled_events, new_scratch_path(spark, "client-sample")
    )
    return (
        flatten(stored_events, "client_id", "session_id")
        .groupBy("client_id")
        .agg(
            count("*").alias("event_cnt"),
            count_distinct("session_id").alias("session_cnt"),
        )
    )
