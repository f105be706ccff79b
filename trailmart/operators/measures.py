"""Window functions that can be computed in chunks, for use with `Groups.with_sequence`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from trailmart.functions.text import ColumnOrName


@dataclass(frozen=True)
class WindowMeasure:
    """A window function over a sorted group that may be split into consecutive chunks.

    Attributes:
        digest: takes the sort key and returns a chunk's partial aggregate, used by other chunks.
        carry: takes the digests and a window over the group's chunks, and returns each chunk's
            carryover.
        value: takes a window over one chunk and its carryover (null if the group is not split),
            and returns the result for each row.
    """

    digest: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    value: Callable[[WindowSpec, Column], Column]


def row_position() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return WindowMeasure(
        digest=lambda _: count("*"),
        carry=_sum_preceding_chunks,
        value=lambda window, carryover: _add_carryover(
            row_number().over(window).cast("long"), carryover
        ),
    )


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the cumulative sum of `value` through the current row, treating nulls as 0."""
    amount = coalesce(value, lit(0))
    return WindowMeasure(
        digest=lambda _: F.sum(amount),
        carry=_sum_preceding_chunks,
        value=lambda window, carryover: _add_carryover(
            F.sum(amount).over(_cumulative_window(window, 0)), carryover
        ),
    )


def lag_value(value: ColumnOrName) -> WindowMeasure:
    """Return the previous row's value, or null for the group's first row."""
    return WindowMeasure(
        digest=lambda sort_key: max_by(value, sort_key),
        carry=lambda digest, pieces: lag(digest).over(pieces),
        value=lambda window, carryover: call_function(
            "lag", value, lit(1), carryover
        ).over(window),
    )


def lead_value(value: ColumnOrName) -> WindowMeasure:
    """Return the next row's value, or null for the group's last row."""
    return WindowMeasure(
        digest=lambda sort_key: min_by(value, sort_key),
        carry=lambda digest, pieces: lead(digest).over(pieces),
        value=lambda window, carryover: call_function(
            "lead", value, lit(1), carryover
        ).over(window),
    )


def last_non_null(value: ColumnOrName, include_row: bool = True) -> WindowMeasure:
    """Forward-fill the last non-null value, which can replace an as-of join."""
    frame_end = 0 if include_row else -1
    return WindowMeasure(
        digest=lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        carry=lambda digest, pieces: last(digest, True).over(
            _cumulative_window(pieces, -1)
        ),
        value=lambda window, carryover: coalesce(
            last(value, True).over(_cumulative_window(window, frame_end)), carryover
        ),
    )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _sum_preceding_chunks(digest: Column, pieces: WindowSpec) -> Column:
    return F.sum(digest).over(_cumulative_window(pieces, -1))


def _add_carryover(local_value: Column, carryover: Column) -> Column:
    return local_value + coalesce(carryover, lit(0))
