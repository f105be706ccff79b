"""Named queries that run a maintenance job in scratch storage and report on its output."""

import uuid
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailmart.marts import funnel, session, user
from trailmart.operators.flatten import get_attribute, prevent_filter_pushdown, flatten
from trailmart.plans import build, erasure, merge, publish, session_history
from trailmart.plans.backfill import FunnelBackfill
from trailmart.plans.changes import diff_user_marts
from trailmart.plans.incremental import IncrementalMart
from trailmart.presets import (
    ARCHIVE_BUILD_DATE,
    ARCHIVE_SHARD_DAY,
    ARCHIVE_WEEK,
    BUILD_DATE,
    FIRST_DAY,
    LAST_DAY,
    REFRESH_DATE,
    SALE_DAY,
    SHOP_RULES,
)
from trailmart.runtime import (
    materialize_concurrently,
    run_concurrently,
    new_scratch_path,
    write_and_reload,
    temporary_scratch,
)
from trailmart.sources.dataset import (
    event_feed,
    events_path,
    shard_lines,
    tracked_events,
)
from trailmart.sources.events import (
    EVENT_WRITE_OPTIONS,
    append_daily_shards,
    read_daily_shards,
)
from trailmart.sources.inputs import DailyFolders, EventSource, NamedTable, ParquetTable
from trailmart.sources.json_export import write_shard_files


def build_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store all six marts, then report their row counts and key uniqueness."""
    settings = _shop_build_settings(
        ParquetTable(events_path(data_dir)), new_scratch_path(spark, "marts")
    )
    build.build_marts(spark, settings)
    return build.build_report(spark, settings).drop("control_total")


def build_marts_from_shards(
    spark: SparkSession, data_dir: str, days: tuple[str, str] = ARCHIVE_WEEK
) -> DataFrame:
    """Build and store all six marts from a date range of daily exports and report their totals."""
    source = DailyFolders(new_scratch_path(spark, "export"), *days)
    write_shard_files(shard_lines(spark, data_dir), source.location)
    settings = build.BuildSettings(
        source,
        new_scratch_path(spark, "marts"),
        SHOP_RULES,
        ARCHIVE_SHARD_DAY,
        ARCHIVE_BUILD_DATE,
    )
    build.build_marts(spark, settings)
    return build.build_report(spark, settings).drop("null_key_rows", "shared_key_rows")


def build_marts_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six marts to the catalog from a named table and return their data dictionary."""
    namespace = f"trailmart_{uuid.uuid4().hex[:12]}"
    location = new_scratch_path(spark, "namespace")
    spark.sql("CREATE NAMESPACE IDENTIFIER(?) LOCATION ?", [namespace, location])
    source = NamedTable(f"{namespace}_events")
    tracked_events(spark, data_dir).createTempView(source.location)
    publish.publish_marts(spark, _shop_build_settings(source, namespace))
    return publish.build_data_dictionary(spark, namespace)


def erase_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase clients who opted out of personal data use from the stored events and marts."""
    destination = new_scratch_path(spark, "erased")
    # The original tables still contain these clients and are deleted when this block exits.
    with temporary_scratch(spark):
        source = ParquetTable(new_scratch_path(spark, "events"))
        events = write_and_reload(
            tracked_events(spark, data_dir), source.location, **EVENT_WRITE_OPTIONS
        )
        settings = _shop_build_settings(source, new_scratch_path(spark, "marts"))
        build.build_marts(spark, settings)
        sizes_before = write_and_reload(
            erasure.summarize_table_sizes(spark, settings),
            f"{destination}/sizes-before",
        )
        consent_df = events.select(
            "user_pseudo_id", get_attribute("findprod_persInfo_yn").alias("answer")
        )
        opted_out_df = prevent_filter_pushdown(consent_df, "answer").filter(
            "answer = 'N'"
        )
        new_settings = erasure.erase_clients(
            settings, opted_out_df, destination, events_unchanged=True
        )
        sizes_after = erasure.summarize_table_sizes(spark, new_settings)
    return sizes_before.selectExpr("table_name", "rows AS rows_before").join(
        sizes_after.toDF("table_name", "rows_after", "seconds_after"), "table_name"
    )


def write_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dated session mart snapshot from the shards before the build date."""
    events = tracked_events(spark, data_dir, ("event_date", *session.SOURCE_COLUMNS))
    path = new_scratch_path(spark, "session-history")
    return session_history.write_session_snapshot(events, SHOP_RULES, path, BUILD_DATE)


def write_mart_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two daily session mart snapshots to one table, rebuild the first and summarize each."""
    events = tracked_events(spark, data_dir, ("event_date", *session.SOURCE_COLUMNS))
    path = new_scratch_path(spark, "session-history")
    previous_date = BUILD_DATE - timedelta(days=1)
    write = partial(session_history.write_session_snapshot, events, SHOP_RULES, path)
    run_concurrently(spark, [partial(write, previous_date), partial(write, BUILD_DATE)])
    write(previous_date)
    return session_history.summarize_snapshots(spark, path)


def funnel_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Backfill the daily funnel mart over a date range and report daily totals."""
    shards_path = new_scratch_path(spark, "daily-shards")
    events = tracked_events(spark, data_dir, ("event_date", *funnel.SOURCE_COLUMNS))
    append_daily_shards(events, shards_path)
    backfill = FunnelBackfill(
        spark, shards_path, new_scratch_path(spark, "funnel"), SHOP_RULES, BUILD_DATE
    )
    backfill.run(first_day, last_day)
    return backfill.report()


def merge_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the daily shards, skipping duplicates, and report daily row counts."""
    shards_path = new_scratch_path(spark, "daily-shards")
    append_daily_shards(tracked_events(spark, data_dir), shards_path)
    feed = event_feed(spark, data_dir)
    inserted_df = merge.merge_feed(feed, shards_path)
    return merge.build_merge_report(
        read_daily_shards(spark, shards_path), feed, inserted_df
    )


def event_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event mart after upserting the feed and renumbering affected sessions' events."""
    return _run_mart_upsert(spark, data_dir, "event_mart")


def page_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page mart after upserting the feed and updating order, dwell times and flags."""
    return _run_mart_upsert(spark, data_dir, "page_mart")


def session_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session mart after upserting the feed's events into their sessions."""
    return _run_mart_upsert(spark, data_dir, "session_mart")


def user_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user mart after upserting the feed's events into their users' rows."""
    return _run_mart_upsert(spark, data_dir, "user_mart")


def user_mart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user mart rows that the feed inserts or updates, with each metric's delta."""
    events = tracked_events(spark, data_dir)
    new_events = merge.find_new_events(
        event_feed(spark, data_dir), events.select(merge.fingerprint())
    )
    summaries = (user.summarize_users(df, SHOP_RULES) for df in (events, new_events))
    existing_df, new_df = materialize_concurrently(*summaries)
    return diff_user_marts(
        user.describe_users(existing_df), user.describe_users(existing_df.union(new_df))
    )


def _shop_build_settings(source: EventSource, target: str) -> build.BuildSettings:
    return build.BuildSettings(source, target, SHOP_RULES, SALE_DAY, BUILD_DATE)


def _run_mart_upsert(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    mart = IncrementalMart(spark, name, new_scratch_path(spark, name), SHOP_RULES)
    mart.create(tracked_events(spark, data_dir), BUILD_DATE)
    mart.upsert(event_feed(spark, data_dir), REFRESH_DATE)
    return mart.read()
