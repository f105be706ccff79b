"""Audit event attributes against the site's tracking plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from trailmart.functions.aggregates import total
from trailmart.operators.joins import broadcast_if_small
from trailmart.schema import BAG_COLUMNS, VALUE_FIELDS

_ENTRY_KEYS = ["bag", "bag_key"]


def explode_bag_entries(events: DataFrame) -> DataFrame:
    """Explode both key-value arrays (bags) into one row per non-null entry.

    The columns are event_name, bag, bag_key, both value fields, `is_first` (the key's first
    occurrence in the bag) and `is_repeated` (the key occurs again later in the bag).
    """
    bags = events.unpivot("event_name", list(BAG_COLUMNS), "bag", "entries")
    entries = bags.withColumn("keys", col("entries.key")).select(
        "event_name", "bag", "keys", posexplode("entries").alias("offset", "entry")
    )
    later_keys = F.slice("keys", col("offset") + 2, array_size("keys"))
    return entries.filter("entry IS NOT NULL").select(
        "event_name",
        "bag",
        col("entry.key").alias("bag_key"),
        "entry.value.*",
        (array_position("keys", col("entry.key")) == col("offset") + 1).alias(
            "is_first"
        ),
        array_contains(later_keys, col("entry.key")).alias("is_repeated"),
    )


def compute_attribute_coverage(events: DataFrame, plan: DataFrame) -> DataFrame:
    """Count how often each planned attribute is present, filled, in the wrong field or duplicated."""
    deduplicated_entries = explode_bag_entries(events).filter("is_first")
    planned_entries = deduplicated_entries.join(
        broadcast_if_small(plan.select(*_ENTRY_KEYS)), _ENTRY_KEYS, "left_semi"
    )
    value_counts = planned_entries.groupBy(*_ENTRY_KEYS, *VALUE_FIELDS).agg(
        count("*").alias("events"), count_if("is_repeated").alias("repeats")
    )
    # Pre-aggregate per key and value field to avoid joining the plan to event-level rows.
    string_values = {slot: col(slot).cast("string") for slot in VALUE_FIELDS}
    slot_structs = [
        struct(
            lit(slot).alias("slot"),
            string_values[slot].alias("value"),
            string_values[other_slot].alias("other"),
        )
        for slot, other_slot in (VALUE_FIELDS, VALUE_FIELDS[::-1])
    ]
    is_filled = isnotnull("value")
    in_wrong_slot = ~is_filled & isnotnull("other")
    key_stats = (
        value_counts.select(
            *_ENTRY_KEYS, "events", "repeats", inline(array(*slot_structs))
        )
        .groupBy(*_ENTRY_KEYS, "slot")
        .agg(
            F.sum("events").alias("present_cnt"),
            F.sum("repeats").alias("repeated_cnt"),
            total(when(is_filled, col("events"))).alias("filled_cnt"),
            total(when(in_wrong_slot, col("events"))).alias("wrong_slot_cnt"),
            count_distinct("value").alias("distinct_value_cnt"),
        )
    )
    coverage = (
        plan.join(key_stats, [*_ENTRY_KEYS, "slot"], "left")
        .drop(*_ENTRY_KEYS, "slot")
        .fillna(0)
    )
    event_count = events.agg(count("*")).scalar()
    return coverage.withColumn("fill_rate", try_divide("filled_cnt", event_count))


def profile_bag_keys(events: DataFrame, plan: DataFrame) -> DataFrame:
    """Profile the keys observed for each event name and flag those in the tracking plan."""
    profile = (
        explode_bag_entries(events)
        .groupBy("event_name", *_ENTRY_KEYS)
        .agg(
            count("*").alias("entry_cnt"),
            count("string_value").alias("string_cnt"),
            count("int_value").alias("int_cnt"),
            F.max(length("string_value")).alias("max_length"),
        )
    )
    planned_keys = plan.select(*_ENTRY_KEYS, lit(True).alias("planned")).distinct()
    return profile.join(planned_keys, _ENTRY_KEYS, "left").select(
        *profile.columns, isnotnull("planned").alias("is_planned")
    )
