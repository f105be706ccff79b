"""Approximate page statistics. `views` is the page mart, or its unordered rows from `page_views`."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from trailmart.functions.urls import clean_url_path, strip_url_query, url_hierarchy
from trailmart.marts.page import PAGE_SORT_COLUMNS, with_page_sequence_columns
from trailmart.operators.groups import Groups

STAY_PERCENTILES = (50, 90, 99)

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_NUM_MERGE_GROUPS = 256


def estimate_stay_quantiles(views: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive dwell times per site section and channel."""
    sessions = Groups.of(views.filter("session_key IS NOT NULL"), "session_key")
    section = url_hierarchy(clean_url_path(strip_url_query()))["page_loc_1depth"]
    quantiles = percentile_approx(
        "page_stay_seconds",
        [p / 100 for p in STAY_PERCENTILES],
        math.ceil(1 / rank_error),
    )
    return (
        with_page_sequence_columns(sessions, PAGE_SORT_COLUMNS)
        .filter("page_stay_seconds > 0")
        .groupBy(section.alias("page_loc_1depth"), "platform_channel")
        .agg(
            count("*").alias("view_cnt"),
            *(
                quantiles[i].alias(f"p{p}_seconds")
                for i, p in enumerate(STAY_PERCENTILES)
            ),
        )
    )


def estimate_frequent_pages(views: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the most viewed full URLs in a single pass, without shuffling the long tail.

    Every URL with at least `min_share` of the views is returned, and none with less than half that.
    The error in each count is at most `min_share / 4` of the total views.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of its input size.
    num_counters = math.ceil(3.5 * 4 / min_share)
    partial_sketches = (
        views.filter("page_location IS NOT NULL")
        .select("page_location")
        .groupBy(spark_partition_id() % _NUM_MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(page_location, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("views"),
        )
    )
    # Group by a constant: otherwise an empty partition emits an empty sketch, on which Spark fails.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("views").alias("total_view_cnt"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"))
    pages = merged_sketch.select(
        top_k.alias("page_location", "approx_view_cnt"), "total_view_cnt"
    )
    return pages.filter(
        col("approx_view_cnt") >= 0.75 * min_share * col("total_view_cnt")
    )
