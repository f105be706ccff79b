"""Anomaly detection on daily event volumes, to catch broken tracking and traffic spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, explode, stddev_samp, when

from trailmart.functions.times import utc_date
from trailmart.functions.titles import event_category
from trailmart.runtime import materialize


def detect_daily_event_anomalies(
    reported_events: DataFrame, baseline_days: int = 14, min_baseline_days: int = 7
) -> DataFrame:
    """Compute the z-score of each event category's daily count against a trailing baseline.

    `reported_events` has the event mart's event_name and event_timestamp. Only days with data are
    included, and a category with no events on such a day gets a count of 0. The collected arrays
    and window partitions hold at most one entry per calendar day.
    """
    group_keys = ["event_name_1depth", "activity_date"]
    dated_events = reported_events.filter("event_timestamp IS NOT NULL").select(
        event_category(), utc_date()
    )
    daily_counts = materialize(
        dated_events.toDF(*group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("event_cnt"))
    )
    activity_dates = daily_counts.agg(collect_set("activity_date")).scalar()
    categories = (
        daily_counts.select(group_keys[0]).distinct().withColumn("days", activity_dates)
    )
    date_spine = categories.select(group_keys[0], explode("days").alias(group_keys[1]))

    baseline_window = (
        Window.partitionBy(group_keys[0])
        .orderBy(group_keys[1])
        .rowsBetween(-baseline_days, -1)
    )
    count = col("event_cnt")
    has_baseline = F.count(count).over(baseline_window) >= min_baseline_days
    mean = when(has_baseline, avg(count).over(baseline_window))
    stddev = when(has_baseline, stddev_samp(count).over(baseline_window))
    has_variance = F.min(count).over(baseline_window) < F.max(count).over(
        baseline_window
    )
    score_columns = {
        "baseline_mean": mean,
        "baseline_stddev": stddev,
        "z_score": when(has_variance, (count - mean) / stddev),
    }
    return (
        date_spine.join(daily_counts, group_keys, "left")
        .fillna(0)
        .withColumns(score_columns)
    )
