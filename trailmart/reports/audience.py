"""Audience reports: demographics, retention, active clients and profile history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    grouping_id,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from trailmart.functions.aggregates import any_true, latest_value, total
from trailmart.functions.times import utc_date, utc_week
from trailmart.operators.flatten import PROFILE_PROPERTIES, client_events
from trailmart.operators.groups import Groups
from trailmart.operators.measures import lead_value, row_position, lag_value
from trailmart.rules import SiteRules
from trailmart.runtime import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def audience_cube(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Count clients and conversions by latest age, gender and channel, with all subtotals.

    `rolled_up` is the grouping id, with one bit set per aggregated dimension. It distinguishes
    subtotal rows from groups whose dimension value is null.
    """
    dimensions = ("age", "gender", "platform_channel")
    clients = (
        client_events(events, *dimensions)
        .groupBy("client_id")
        .agg(
            *(latest_value(name).alias(name) for name in dimensions),
            *rules.counters("pageview_cnt", "calc_cnt", "purchase_cnt"),
        )
    )
    segment_counts = clients.groupBy(*dimensions).agg(
        count("*").alias("client_cnt"),
        count_if(col("calc_cnt") > 0).alias("calc_client_cnt"),
        count_if(col("purchase_cnt") > 0).alias("signup_client_cnt"),
        F.sum("pageview_cnt").alias("pageview_cnt"),
    )
    count_columns = segment_counts.columns[len(dimensions) :]
    cube = segment_counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(c).alias(c) for c in count_columns),
    )
    return cube.select("rolled_up", *dimensions, *count_columns)


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each client's first active week."""
    # The collected set stays small: at most one entry per calendar week for each client.
    active_weeks = collect_set(utc_week()).alias("weeks")
    clients = client_events(events).groupBy("client_id").agg(active_weeks)
    activity = clients.select(
        array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    cohort_counts = activity.groupBy("cohort_week", week_offset).agg(
        count("*").alias("active_client_cnt")
    )
    cohort_size = F.max("active_client_cnt").over(Window.partitionBy("cohort_week"))
    return cohort_counts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention_rate": col("active_client_cnt") / cohort_size,
        }
    )


def rolling_active_clients(events: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active client counts for each day with events.

    On any date, a client is counted only through its latest active day. This turns distinct counts
    into sums, so only pre-aggregated daily totals are exploded over the following four weeks.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    client_days = (
        client_events(events, "is_active_user")
        .groupBy("client_id", utc_date().alias("day"))
        .agg(any_true("is_active_user").alias("active"))
    )
    # Window partitions stay small: a client has at most one row per calendar day.
    next_day = lead("day").over(
        Window.partitionBy("client_id", "active").orderBy("day")
    )
    interval_counts = (
        client_days.withColumn(
            "length", least(datediff(next_day, "day"), lit(max_window_days))
        )
        .groupBy("day", "length")
        .agg(count_if("active").alias("clients"))
    )
    exploded_intervals = interval_counts.withColumn(
        "age", explode(sequence(lit(0), col("length") - 1))
    )
    daily_totals = exploded_intervals.groupBy(
        date_add("day", "age").alias("activity_date")
    ).agg(
        *(
            total(when(col("age") < window_days, col("clients"))).alias(
                f"active_{window_days}d"
            )
            for window_days in ACTIVITY_WINDOW_DAYS
        ),
        any_true(col("age") == 0).alias("has_events"),
    )
    return (
        daily_totals.filter("has_events")
        .drop("has_events")
        .withColumn("stickiness", try_divide("active_1d", f"active_{max_window_days}d"))
    )


def user_property_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of client profile properties, with numbered versions."""
    partition_keys = ("client_id", "property_key")
    observations = (
        materialize(
            client_events(events, *PROFILE_PROPERTIES).drop("event_name", "page_title")
        )
        .withColumnsRenamed({**PROFILE_PROPERTIES, "event_timestamp": "valid_from"})
        .unpivot(
            ["client_id", "valid_from"],
            list(PROFILE_PROPERTIES.values()),
            "property_key",
            "property_value",
        )
        .filter("property_value IS NOT NULL")
    )
    # Deduplicate to the greatest value per timestamp, then drop rows where the value is unchanged.
    sort_keys = ["valid_from", "property_value"]
    versions = (
        Groups.of(observations, *partition_keys)
        .with_sequence(sort_keys, next_time=lead_value("valid_from"))
        .transform(lambda df: df.filter("NOT next_time <=> valid_from"))
        .with_sequence(sort_keys, former_value=lag_value("property_value"))
        .transform(lambda df: df.filter("NOT former_value <=> property_value"))
        .with_sequence(
            sort_keys, version=row_position(), valid_to=lead_value("valid_from")
        )
    )
    return versions.rows().select(
        *partition_keys, "version", "property_value", "valid_from", "valid_to"
    )
