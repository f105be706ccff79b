"""Named queries that validate, clean and audit the events in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trailmart import marts
from trailmart.functions.keys import page_key
from trailmart.marts.event import reported_events
from trailmart.marts.page import page_views
from trailmart.marts.session import build_session_rows
from trailmart.operators.flatten import flatten
from trailmart.plans.build import BuildSettings, build_marts
from trailmart.presets import BUILD_DATE, SALE_DAY, SHOP_RULES
from trailmart.quality import (
    duplicates,
    links,
    reconciliation,
    robots,
    session_repair,
    tracking_plan,
    validation,
    volume,
)
from trailmart.runtime import (
    materialize_concurrently,
    new_scratch_path,
    write_and_reload,
)
from trailmart.sources.dataset import attribute_plan, events_path, tracked_events
from trailmart.sources.inputs import ParquetTable


def validate_events(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Store valid events, quarantine invalid ones and count each violation type per daily shard."""
    target = new_scratch_path(spark, "validated")
    events = tracked_events(spark, data_dir)
    return validation.validate(
        events, f"{target}/valid", f"{target}/quarantine", strict
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deduplicated events and return each hit key with its occurrence count."""
    hits = duplicates.deduplicate_events(tracked_events(spark, data_dir))
    return flatten(
        write_and_reload(hits, new_scratch_path(spark, "hits")),
        *duplicates.HIT_KEY_COLUMNS,
        "copy_cnt",
    )


def attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each planned attribute is present, usable, in the wrong slot or repeated."""
    plan = attribute_plan(spark, data_dir)
    return tracking_plan.compute_attribute_coverage(
        tracked_events(spark, data_dir), plan
    )


def bag_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attribute keys of each event type and flag those not in the tracking plan."""
    plan = attribute_plan(spark, data_dir)
    return tracking_plan.profile_bag_keys(tracked_events(spark, data_dir), plan)


def mart_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan rows and join fan-out for each foreign key between the marts."""
    events = tracked_events(spark, data_dir)
    pages = page_views(events, SHOP_RULES).withColumn("page_key", page_key())
    # The audit reads only key columns, so the event and page rows do not need to be ordered.
    mart_keys = {
        "event_mart": reported_events(events, SHOP_RULES).select("session_key"),
        "page_mart": pages.select("session_key", "page_key"),
        "session_mart": build_session_rows(events, SHOP_RULES).select(
            "session_key", "user_key"
        ),
        "user_mart": marts.user_mart(events, SHOP_RULES).select("user_key"),
        "funnel_a_mart": marts.funnel_mart(events, SHOP_RULES).select(
            "user_key", "page_key"
        ),
    }
    return links.audit_foreign_keys(
        dict(zip(mart_keys, materialize_concurrently(*mart_keys.values())))
    )


def mart_reconciliation(
    spark: SparkSession, data_dir: str, stored_at: str | None = None
) -> DataFrame:
    """Reconcile the stored marts' row counts and counters against the source events."""
    source = ParquetTable(events_path(data_dir))
    target = stored_at or new_scratch_path(spark, "marts")
    settings = BuildSettings(source, target, SHOP_RULES, SALE_DAY, BUILD_DATE)
    if stored_at is None:
        build_marts(spark, settings)
    return reconciliation.reconcile_build(spark, settings)


def repair_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing session IDs by inheriting a session or sessionizing on inactivity gaps."""
    return session_repair.repair_session_ids(tracked_events(spark, data_dir))


def robot_clients(
    spark: SparkSession, data_dir: str, views_per_minute: int = 30
) -> DataFrame:
    """Compute each client's page view rate and flag likely bots."""
    return robots.detect_bot_clients(tracked_events(spark, data_dir), views_per_minute)


def daily_event_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event category's daily volume with its trailing two-week baseline."""
    reported_df = reported_events(tracked_events(spark, data_dir), SHOP_RULES)
    return volume.detect_daily_event_anomalies(reported_df)
