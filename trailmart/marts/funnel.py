"""The sign-up funnel mart: one row per event on an application page."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trailmart.functions.keys import funnel_key, page_key
from trailmart.functions.titles import funnel_product, funnel_steps
from trailmart.marts.snapshots import with_build_date
from trailmart.operators.flatten import prevent_filter_pushdown, flatten
from trailmart.rules import SiteRules
from trailmart.sources.events import parse_day, read_daily_shards

SOURCE_COLUMNS = (
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "user_id",
    "event_params",
)
ATTRIBUTES = ("user_key", "session_key", "event_timestamp", "event_name", "page_title")


def funnel_mart(
    events: DataFrame,
    rules: SiteRules,
    build_date: date | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return application page events with their product and parsed funnel step.

    The transformation is stateless, so `events` may be a stream. `keep` lists passthrough columns.
    """
    flattened = flatten(events, *keep, *ATTRIBUTES, strict=rules.strict_keys)
    funnel_events = (
        prevent_filter_pushdown(flattened, "page_title")
        .filter(rules.on_application_page())
        .select(
            *keep,
            funnel_key().alias("funnel_key"),
            "user_key",
            "session_key",
            page_key().alias("page_key"),
            "event_timestamp",
            funnel_product().alias("insurance_name"),
            *funnel_steps(),
            "event_name",
            "page_title",
        )
    )
    return with_build_date(funnel_events, build_date)


def daily_funnel_mart(
    spark: SparkSession,
    root: str,
    day: str,
    rules: SiteRules,
    build_date: date | None = None,
) -> DataFrame:
    """Build the funnel mart from one `yyyyMMdd` shard under `root`, without reading any others."""
    parse_day(day)
    return funnel_mart(
        read_daily_shards(spark, root, [day], SOURCE_COLUMNS), rules, build_date
    )
