"""Named queries that build a mart from a data directory, write a snapshot and read it back."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.marts import event, funnel, page, session, user
from trailmart.marts.snapshots import write_snapshot
from trailmart.presets import BUILD_DATE, SALE_DAY, SHOP_RULES
from trailmart.runtime import new_scratch_path
from trailmart.sources.dataset import tracked_events
from trailmart.sources.events import append_daily_shards


def event_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-automatic events with their keys, session position and attributes."""
    events = tracked_events(spark, data_dir, event.SOURCE_COLUMNS)
    return _stored(event.event_mart(events, SHOP_RULES, BUILD_DATE))


def page_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views with their hierarchies, dwell time, landing and exit flags and campaign."""
    events = tracked_events(spark, data_dir, page.SOURCE_COLUMNS)
    return _stored(page.page_mart(events, SHOP_RULES, BUILD_DATE))


def session_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return start, campaign, key pages, duration, counters and flags per session and login state."""
    events = tracked_events(spark, data_dir, session.SOURCE_COLUMNS)
    return _stored(session.session_mart(events, SHOP_RULES, BUILD_DATE))


def user_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile, acquisition, session totals and counters per client, login and member ID."""
    events = tracked_events(spark, data_dir, user.SOURCE_COLUMNS)
    return _stored(user.user_mart(events, SHOP_RULES, BUILD_DATE))


def funnel_a_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application page events with their product and parsed funnel step."""
    events = tracked_events(spark, data_dir, funnel.SOURCE_COLUMNS)
    return _stored(funnel.funnel_mart(events, SHOP_RULES, BUILD_DATE))


def funnel_b_mart(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Return the funnel mart for a single day, built from that day's shard only."""
    shards_path = new_scratch_path(spark, "daily-shards")
    events = tracked_events(spark, data_dir, ("event_date", *funnel.SOURCE_COLUMNS))
    append_daily_shards(events, shards_path)
    return _stored(
        funnel.daily_funnel_mart(spark, shards_path, day, SHOP_RULES, BUILD_DATE)
    )


def _stored(mart: DataFrame) -> DataFrame:
    return write_snapshot(mart, new_scratch_path(mart.sparkSession, "mart"), BUILD_DATE)
