"""Audit referential integrity between the marts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from trailmart.functions.aggregates import total

# Relationship name -> (child mart, parent mart, join key).
FOREIGN_KEYS = {
    "event_to_session": ("event_mart", "session_mart", "session_key"),
    "page_to_session": ("page_mart", "session_mart", "session_key"),
    "session_to_user": ("session_mart", "user_mart", "user_key"),
    "funnel_to_user": ("funnel_a_mart", "user_mart", "user_key"),
    "funnel_to_page": ("funnel_a_mart", "page_mart", "page_key"),
}


def audit_foreign_keys(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Report orphan rows and join output size for each relationship in `FOREIGN_KEYS`."""
    audits = (
        audit_foreign_key(marts[child], marts[parent], join_key).select(
            lit(name).alias("link"), "*"
        )
        for name, (child, parent, join_key) in FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.union, audits)


def audit_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Compute child-to-parent join statistics from per-key counts, without running the join."""
    tagged_df = child_df.select(join_key, lit(True).alias("is_child")).union(
        parent_df.select(join_key, lit(False))
    )
    key_counts = tagged_df.groupBy(join_key).agg(
        count_if("is_child").alias("children"),
        count_if(~col("is_child")).alias("parents"),
    )
    child_count = col("children")
    parent_count = when(isnotnull(join_key), col("parents"))
    return key_counts.agg(
        total(child_count).alias("child_rows"),
        total(when(isnull(join_key), child_count)).alias("null_key_rows"),
        total(when(parent_count == 0, child_count)).alias("orphan_rows"),
        total(when(parent_count > 1, child_count)).alias("ambiguous_rows"),
        total(child_count * parent_count).alias("joined_rows"),
    )
