"""Approximate distinct visitor counts using sketches, which unlike plain counts are mergeable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from trailmart.functions.times import utc_date
from trailmart.operators.flatten import flatten, select_product_events
from trailmart.operators.groups import Groups
from trailmart.operators.measures import row_position
from trailmart.rules import SiteRules
from trailmart.runtime import materialize

# Sketches keep 2^14 entries, for a standard error of about 0.8%.
LOG_SKETCH_SIZE = 14


def build_daily_reach_sketches(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Build an event count and a HyperLogLog sketch of clients per product and day.

    Only events on detail and application pages are included.
    """
    product_events = select_product_events(events).filter(
        rules.on_detail_page() | rules.on_application_page()
    )
    return product_events.groupBy("insurance_name", utc_date().alias("day")).agg(
        count("*").alias("event_cnt"),
        hll_sketch_agg(_client_hash(), LOG_SKETCH_SIZE).alias("clients"),
    )


def roll_up_reach(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event and estimated client counts per product by day/week/month."""
    periods_expr = """stack(
        3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month')
    ) AS (grain, period_start)"""
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("insurance_name", "grain", "period_start")
        .agg(
            F.sum("event_cnt").alias("event_cnt"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("approx_client_cnt"),
        )
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the size of the client union and intersection for each pair of last-click sources.

    Events are aggregated to one theta sketch per source, so the self-join scales with output size.
    """
    source_sketches = materialize(
        flatten(events, "client_id", "session_source")
        .dropna()
        .groupBy("session_source")
        .agg(theta_sketch_agg(_client_hash(), LOG_SKETCH_SIZE).alias("clients"))
    )
    indexed_sketches = (
        Groups.of(source_sketches.withColumn("site", lit(0)), "site")
        .with_sequence(["session_source"], number=row_position())
        .rows()
        .select("session_source", "clients", "number")
    )
    preceding_index = explode(sequence(lit(1), col("number") - 1)).alias("number")
    right = indexed_sketches.filter("number > 1").select(
        "session_source", "clients", preceding_index
    )
    left = indexed_sketches.toDF("source_a", "a", "number")
    pairs = left.join(right.toDF("source_b", "b", "number"), "number")
    union_count = theta_sketch_estimate(theta_union("a", "b", LOG_SKETCH_SIZE))
    intersection_count = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.select(
        "source_a",
        "source_b",
        union_count.alias("approx_union_cnt"),
        least(intersection_count, union_count).alias("approx_shared_cnt"),
    )


def _client_hash() -> Column:
    # Hash the ID because sketches ignore empty strings but count every numeric value.
    return xxhash64("client_id")
