"""Null-safe joins and size-checked broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_BYTES_SETTING = "spark.trailmart.broadcastMaxBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `left` rows whose key is in `right`, broadcasting the keys if small enough."""
    distinct_keys = broadcast_if_small(right.select(*keys).distinct())
    return join_null_safe(left, distinct_keys, keys, "left_semi")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of `df` fits `spark.trailmart.broadcastMaxBytes`.

    AQE detects a small join side only after shuffling the large one; the hint avoids that shuffle.
    Larger inputs fall back to a shuffle join, where AQE splits skewed keys. Estimating the size
    triggers a job, so `df` should be materialized.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = (
        df.agg(F.sum(_estimate_size_bytes(struct("*"), df.schema))).first()[0] or 0
    )
    return broadcast(df) if size_bytes <= max_bytes else df


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    word_size = lit(8).cast("long")
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
        return sum(field_sizes, 2 * word_size)
    if isinstance(data_type, ArrayType | MapType):
        value, data_type = value.cast("string"), StringType()
    if isinstance(data_type, StringType | BinaryType):
        return word_size + coalesce(octet_length(value), lit(0))
    return word_size
