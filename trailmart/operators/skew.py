"""Skew detection: find hot keys with too many rows for a single task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    element_at,
    lit,
    map_from_arrays,
    when,
    xxhash64,
)

HOT_KEY_ROWS_SETTING = "spark.trailmart.hotKeyMinRows"
DEFAULT_HOT_KEY_ROWS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """The skewed grouping keys of a table.

    Attributes:
        keys: the grouping columns.
        parts: maps each hot key's hash to the number of partitions its rows would fill.
    """

    keys: tuple[str, ...]
    parts: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.parts)

    def contains(self) -> Column:
        """Return a predicate that is true for rows with a hot key. Never null."""
        return _key_hash(self.keys).isin(list(self.parts))

    def part_count(self) -> Column:
        """Return the number of partitions to split a row's group into; 1 if its key is not hot."""
        partition_counts = map_from_arrays(
            lit(list(self.parts)), lit(list(self.parts.values()))
        )
        return when(
            self.contains(), element_at(partition_counts, _key_hash(self.keys))
        ).otherwise(1)


def find_hot_keys(df: DataFrame, *keys: str) -> HotKeys:
    """Return the keys that have more rows than an average shuffle partition.

    Runs one job, which reads only the key columns and shuffles only partial counts. There are always
    fewer such keys than partitions, so the result is small for any table. Groups with at most
    `spark.trailmart.hotKeyMinRows` rows are not worth splitting and are never considered hot.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    key_counts = df.select(_key_hash(keys).alias("key")).rollup("key").count()
    top_keys = (
        key_counts.filter(col("count") > min_rows)
        .orderBy(desc("count"))
        .limit(num_partitions + 1)
    )
    counts = dict(top_keys.collect())
    threshold = max(min_rows, counts.pop(None, 0) / num_partitions)
    return HotKeys(
        keys,
        {key: math.ceil(n / threshold) for key, n in counts.items() if n > threshold},
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(keys: Sequence[str]) -> Column:
    # A hash collision only routes a non-hot key through the hot-key path; the result is the same.
    return xxhash64(*keys)
