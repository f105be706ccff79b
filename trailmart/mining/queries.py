"""Named queries that mine frequent patterns from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.marts.event import reported_events
from trailmart.mining import patterns
from trailmart.presets import SHOP_RULES
from trailmart.sources.dataset import tracked_events


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequences of two to five pages that occur in at least 0.2% of sessions."""
    return patterns.frequent_page_sequences(tracked_events(spark, data_dir))


def plan_option_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan option combinations that occur in at least 2% of quotes."""
    reported = reported_events(tracked_events(spark, data_dir), SHOP_RULES)
    return patterns.plan_option_itemsets(reported, SHOP_RULES)
