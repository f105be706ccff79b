"""Lookups in the key-value arrays ("bags") `event_params` and `user_properties`.

Entries are looked up by array position. Unlike `filter` with a lambda, this supports code
generation and lets Parquet skip the unused value field. Unlike maps, it tolerates duplicate keys.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    array_size,
    coalesce,
    get,
    lit,
    raise_error,
    when,
)


def bag_value(
    array_col: str, key: str, value_field: str, strict: bool = False
) -> Column:
    """Return a field of the first entry with `key`, or null. If `strict`, fail on duplicates."""
    position = array_position(f"{array_col}.key", key).cast("int")
    # Select the field before indexing: the reverse order breaks Spark's nested column pruning.
    value = get(f"{array_col}.value.{value_field}", position - 1)
    if not strict:
        return value
    is_duplicate = entry_count(array_col, key) > 1
    return when(
        is_duplicate, raise_error(f"{array_col} repeats the key {key}")
    ).otherwise(value)


def event_param_string(key: str, strict: bool = False) -> Column:
    return bag_value("event_params", key, "string_value", strict)


def event_param_int(key: str, strict: bool = False) -> Column:
    return bag_value("event_params", key, "int_value", strict)


def user_property(key: str, strict: bool = False) -> Column:
    return bag_value("user_properties", key, "string_value", strict)


def has_entry(array_col: str, key: str) -> Column:
    """Return whether the array has an entry with `key`, even one without a value. Never null."""
    return coalesce(array_contains(f"{array_col}.key", key), lit(False))


def entry_count(array_col: str, key: str) -> Column:
    """Return the number of entries with `key`, or null if the array is null."""
    return array_size(f"{array_col}.key") - array_size(
        array_remove(f"{array_col}.key", key)
    )


def has_repeated_key(array_col: str) -> Column:
    """Return whether the array contains a duplicate non-null key. Never null."""
    keys = array_compact(f"{array_col}.key")
    return coalesce(array_size(keys) > array_size(array_distinct(keys)), lit(False))
