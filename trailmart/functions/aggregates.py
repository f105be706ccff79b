"""Order-independent aggregates that keep one value per group and support partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, struct, when

from trailmart.functions.text import ColumnOrName, as_column


def timestamped_value(value: ColumnOrName) -> Column:
    """Return a struct that sorts by event timestamp and then value, or null for a null value."""
    column = as_column(value)
    return when(isnotnull(column), struct("event_timestamp", column.alias("value")))


def earliest_value(value: ColumnOrName) -> Column:
    """Return the group's earliest non-null value, breaking ties by the smallest value."""
    return F.min(timestamped_value(value))["value"]


def latest_value(value: ColumnOrName) -> Column:
    """Return the group's latest non-null value, breaking ties by the largest value."""
    return F.max(timestamped_value(value))["value"]


def any_true(condition: ColumnOrName) -> Column:
    """Return whether any row in the group matches the condition. Never null."""
    return count_if(condition) > 0


def first_timestamp_where(condition: Column) -> Column:
    """Return the earliest timestamp among the rows that match the condition."""
    return F.min(when(condition, col("event_timestamp")))


def time_span() -> list[Column]:
    """Return the group's `first_timestamp` and `last_timestamp`."""
    return [
        F.min("event_timestamp").alias("first_timestamp"),
        F.max("event_timestamp").alias("last_timestamp"),
    ]


def total(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 instead of null when there are none."""
    return coalesce(F.sum(value), lit(0))
