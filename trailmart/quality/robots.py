"""Bot detection based on each client's page view rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, try_add, when

from trailmart.functions.times import END_OF_TIME, MINUTE, seconds_between
from trailmart.operators.flatten import client_events
from trailmart.operators.groups import Groups
from trailmart.operators.measures import last_non_null, running_sum
from trailmart.operators.quantiles import quantile, with_ranks
from trailmart.rules import is_page_view


def detect_bot_clients(events: DataFrame, views_per_minute: int = 30) -> DataFrame:
    """Flag clients with at least `views_per_minute` page views in any 60-second window.

    Also returns each client's view count, peak views per minute and median gap between views.
    Views with the same client and timestamp are deduplicated.
    """
    views = client_events(events.filter(is_page_view())).select(
        "client_id", "event_timestamp"
    )
    client_deltas = Groups.of(views, "client_id").transform(_sliding_window_deltas)

    is_view = col("change") == 1
    sliding_counts = client_deltas.with_sequence(
        ["at", "change"],
        recent_views=running_sum("change"),
        view_before=last_non_null(when(is_view, col("at")), include_row=False),
    )
    gaps = sliding_counts.transform(
        lambda df: df.filter(is_view).select(
            "client_id",
            "recent_views",
            seconds_between("view_before", "at").alias("gap"),
        )
    )
    return (
        with_ranks(gaps, "gap")
        .rows()
        .groupBy("client_id")
        .agg(
            count("*").alias("view_cnt"),
            F.max("recent_views").alias("peak_minute_views"),
            quantile("gap", 0.5).alias("median_gap_seconds"),
            (F.max("recent_views") >= views_per_minute).alias("is_robot"),
        )
    )


def _sliding_window_deltas(views: DataFrame) -> DataFrame:
    """Emit +1 at each view and -1 a minute later, so a running sum gives a sliding window count."""
    event_time = col("event_timestamp")
    expiry_time = coalesce(try_add(event_time, lit(MINUTE)), lit(END_OF_TIME))
    deltas = stack(lit(2), event_time, lit(1), expiry_time, lit(-1)).alias(
        "at", "change"
    )
    return views.distinct().select("client_id", deltas)
