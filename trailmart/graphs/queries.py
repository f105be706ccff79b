"""Named graph queries over the events in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.graphs import identity, removal_effects, site_graph
from trailmart.presets import SHOP_RULES
from trailmart.sources.dataset import tracked_events


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each client's cross-device identity from shared logins."""
    return identity.stitch_identities(tracked_events(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's PageRank over the observed page transitions."""
    return site_graph.page_importance(tracked_events(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of the shortest observed click path from the home page to each page."""
    return site_graph.click_depth(tracked_events(spark, data_dir))


def page_signup_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a visitor on each page signs up within 15 more page views."""
    return site_graph.page_signup_probability(
        tracked_events(spark, data_dir), SHOP_RULES
    )


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sign-ups to traffic sources in proportion to their Markov removal effects."""
    return removal_effects.markov_attribution(
        tracked_events(spark, data_dir), SHOP_RULES
    )
