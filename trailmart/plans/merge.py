"""Merge new, late-arriving and redelivered events into the stored events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, sha2, struct, to_json, unhex

from trailmart.runtime import materialize
from trailmart.schema import EVENT_COLUMNS
from trailmart.sources.events import append_daily_shards, read_daily_shards, shard_day

FINGERPRINT_COLUMN = "fingerprint"


def fingerprint() -> Column:
    """Return the SHA-256 hash of the full event, so comparisons shuffle only 32 bytes per event."""
    return unhex(sha2(to_json(struct(*EVENT_COLUMNS)), 256)).alias(FINGERPRINT_COLUMN)


def find_new_events(feed: DataFrame, stored_fingerprints: DataFrame) -> DataFrame:
    """Add a fingerprint column, deduplicate on it and drop events in `stored_fingerprints`."""
    deduplicated_df = feed.select(*EVENT_COLUMNS, fingerprint()).dropDuplicates(
        [FINGERPRINT_COLUMN]
    )
    return deduplicated_df.join(
        stored_fingerprints.distinct(), FINGERPRINT_COLUMN, "left_anti"
    )


def merge_feed(feed: DataFrame, root: str) -> DataFrame:
    """Append the feed events missing from the daily shards under `root` and return them.

    Only shards for days present in the feed are read, and existing files are never rewritten.
    Events appended by an interrupted run count as stored, so rerunning completes the merge.
    """
    spark = feed.sparkSession
    # Safe to collect: there is at most one value per table partition.
    days = {day for (day,) in feed.select(shard_day()).distinct().collect()}
    stored_fingerprints = read_daily_shards(spark, root, days).select(fingerprint())
    inserted_df = materialize(
        find_new_events(feed, stored_fingerprints).drop(FINGERPRINT_COLUMN)
    )
    append_daily_shards(inserted_df, root)
    return inserted_df


def build_merge_report(
    merged_df: DataFrame, feed: DataFrame, inserted_df: DataFrame
) -> DataFrame:
    """Count the pre-merge, delivered, inserted, skipped and post-merge rows per `event_date`."""
    tagged_df = (
        merged_df.select("event_date", lit("merged").alias("side"))
        .union(feed.select("event_date", lit("delivered")))
        .union(inserted_df.select("event_date", lit("inserted")))
    )
    merged_count, delivered_count, inserted_count = (
        count_if(col("side") == side) for side in ("merged", "delivered", "inserted")
    )
    return tagged_df.groupBy("event_date").agg(
        (merged_count - inserted_count).alias("stored_cnt"),
        delivered_count.alias("delivered_cnt"),
        inserted_count.alias("inserted_cnt"),
        (delivered_count - inserted_count).alias("skipped_cnt"),
        merged_count.alias("merged_cnt"),
    )
