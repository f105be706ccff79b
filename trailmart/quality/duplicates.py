"""Deduplicate events that were stored or fired more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from trailmart.operators.flatten import get_attribute, prevent_filter_pushdown
from trailmart.runtime import materialize

# Events that match on these attributes are the same hit, even if a retry changed other parameters.
HIT_KEY_COLUMNS = (
    "user_pseudo_id",
    "session_id",
    "event_timestamp",
    "event_name",
    "page_location",
    "event_label",
)

# Maximum number of rows in the Bloom filter of duplicate hits. Each row is one 64-bit word.
_FILTER_WORDS = 1 << 20


def hit_key() -> Column:
    """Return a nested event's `HIT_KEY_COLUMNS` as a struct, for null-safe comparison."""
    return struct(*(get_attribute(name).alias(name) for name in HIT_KEY_COLUMNS))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one full event per hit key, with its number of occurrences in `copy_cnt`.

    Full events are expensive to shuffle and most are unique, so only the hit key hashes are counted
    and the duplicate hashes are added to a bounded-size Bloom filter. Events that do not match the
    filter pass through without a shuffle. The rest are grouped by their actual key values, so hash
    collisions or a saturated filter add shuffle cost but never change the result.

    `events` is scanned three times and must return the same rows each time.
    """
    events = events.drop("copy_cnt")
    hashed_df = prevent_filter_pushdown(
        events.withColumn("_hash", xxhash64(hit_key())), "_hash"
    )
    word_index, mask = _bloom_word_and_mask(col("_hash"))
    duplicate_hashes = hashed_df.groupBy("_hash").count().filter("count > 1")
    bloom_df = materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
    )

    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    unique_df, candidates_df = (
        hashed_df.join(broadcast(bloom_df), might_contain, join_type).drop("_hash")
        for join_type in ("left_anti", "left_semi")
    )
    return unique_df.withColumn("copy_cnt", lit(1).cast("long")).union(
        _collapse_duplicates(candidates_df)
    )


def _bloom_word_and_mask(hash_col: Column) -> tuple[Column, Column]:
    """Return a hash's Bloom filter word index and the mask of its three bits in that word."""
    one = lit(1).cast("long")
    positions = (
        shiftright(hash_col, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in positions
    )
    return pmod(hash_col, _FILTER_WORDS), bit1.bitwiseOR(bit2).bitwiseOR(bit3)


def _collapse_duplicates(events: DataFrame) -> DataFrame:
    # Map-side partial aggregation collapses heavily duplicated events before the shuffle.
    hits = events.groupBy(hit_key()).agg(
        any_value(struct(*events.columns)).alias("event"), count("*").alias("copy_cnt")
    )
    return hits.select("event.*", "copy_cnt")
