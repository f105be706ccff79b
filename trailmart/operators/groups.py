"""Skew-aware window functions.

Spark processes each window partition in a single task, which adaptive query execution (AQE) cannot
split. Clickstreams always have hot keys: null client IDs, an app's shared fallback ID, the home page.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    try_divide,
)

from trailmart.functions.text import ColumnOrName
from trailmart.operators.flatten import prevent_filter_pushdown
from trailmart.operators.joins import join_null_safe
from trailmart.operators.measures import WindowMeasure
from trailmart.operators.skew import HotKeys, find_hot_keys, get_shuffle_partitions
from trailmart.runtime import materialize

_CHUNK_COLUMN = "_piece"


@dataclass(frozen=True)
class Groups:
    """Rows grouped by `keys`, with hot keys processed separately.

    Non-skewed groups use standard windows, and consecutive operations share one shuffle. Hot groups
    are distributed across tasks and combined using a few partial aggregates. Both paths produce
    exactly the same result as a standard window. Null keys form their own group.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: "HotGroups | None" = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        *keys: str,
        sized_by: DataFrame | None = None,
        hot_keys: HotKeys | None = None,
    ) -> "Groups":
        """Group `df` by `keys`, running one job to detect skew unless `hot_keys` is provided.

        That job evaluates only the keys and filters of `df`. If those are expensive, either
        materialize `df` first, or pass as `sized_by` a cheaper DataFrame with the same keys whose
        groups are at least as large.
        """
        if hot_keys is None:
            hot_keys = find_hot_keys(df if sized_by is None else sized_by, *keys)
        if not hot_keys:
            return cls(keys, df)
        flagged = prevent_filter_pushdown(
            df.withColumn("_hot", hot_keys.contains()), "_hot"
        )
        non_hot_df = flagged.filter("NOT _hot").drop("_hot")
        # This filter is pushed down, so only the key columns are computed for non-hot rows.
        hot_df = df.filter(hot_keys.contains())
        num_chunks = min(
            get_shuffle_partitions(df.sparkSession), 4 * sum(hot_keys.parts.values())
        )
        return cls(keys, non_hot_df, HotGroups(keys, hot_df, num_chunks))

    def rows(self) -> DataFrame:
        """Return the union of hot and non-hot rows, including any added columns."""
        return self.ordinary.unionByName(self.hot.rows) if self.hot else self.ordinary

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Groups":
        """Apply a group-local transformation: a filter, a projection or an aggregation by key."""
        return Groups(
            self.keys, func(self.ordinary), self.hot and self.hot.transform(func)
        )

    def with_totals(self, **aggregates: Column) -> "Groups":
        """Add group-level aggregates to every row, replacing columns of the same name."""
        window = Window.partitionBy(*self.keys)
        columns = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        hot = self.hot and self.hot.with_totals(aggregates)
        return Groups(self.keys, self.ordinary.withColumns(columns), hot)

    def with_sequence(
        self, order_by: Sequence[ColumnOrName], **measures: WindowMeasure
    ) -> "Groups":
        """Add window measures over each group, sorted by `order_by` ascending with nulls first.

        Rows that tie on all of `order_by` must have equal values for the measures' inputs.
        """
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        columns = {
            name: measure.value(window, lit(None)) for name, measure in measures.items()
        }
        hot = self.hot and self.hot.with_sequence(order_by, measures)
        return Groups(self.keys, self.ordinary.withColumns(columns), hot)


@dataclass(frozen=True)
class HotGroups:
    """`Groups` operations for a few hot keys, without shuffling all of a key's rows to one task.

    Attributes:
        pieces: the number of chunks (tasks) to distribute the rows across.
        is_stored: whether `rows` streams from a materialized table, which makes it cheap to re-read
            in a deterministic order.
    """

    keys: tuple[str, ...]
    rows: DataFrame
    pieces: int
    is_stored: bool = False

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "HotGroups":
        return replace(self, rows=func(self.rows), is_stored=False)

    def with_totals(self, aggregates: Mapping[str, Column]) -> "HotGroups":
        df = self._stored()
        totals = materialize(df.groupBy(*self.keys).agg(*_alias_columns(aggregates)))
        # Safe to broadcast: one row per hot key, and there are fewer of those than shuffle partitions.
        joined = join_null_safe(df.drop(*aggregates), broadcast(totals), self.keys)
        return replace(self, rows=joined, is_stored=True)

    def with_sequence(
        self, order_by: Sequence[ColumnOrName], measures: Mapping[str, WindowMeasure]
    ) -> "HotGroups":
        """Range-partition the rows into chunks and compute measures with carryover between them."""
        chunked = self._cut(order_by)
        chunk_keys = [*self.keys, _CHUNK_COLUMN]
        carry_measures = {
            f"_carried_{name}": measure for name, measure in measures.items()
        }

        sort_key = struct(*order_by)
        partial_aggs = chunked.groupBy(chunk_keys).agg(
            *_alias_columns(
                {
                    name: measure.digest(sort_key)
                    for name, measure in carry_measures.items()
                }
            )
        )
        chunk_window = Window.partitionBy(*self.keys).orderBy(_CHUNK_COLUMN)
        carryovers = partial_aggs.withColumns(
            {
                name: measure.carry(col(name), chunk_window)
                for name, measure in carry_measures.items()
            }
        )

        # Chunks are sorted ranges, so the broadcast has at most one row per chunk and hot key.
        joined = join_null_safe(chunked, broadcast(carryovers), chunk_keys)
        row_window = Window.partitionBy(chunk_keys).orderBy(*order_by)
        columns = {
            name: m.value(row_window, col(f"_carried_{name}"))
            for name, m in measures.items()
        }
        # Repartition explicitly; otherwise AQE would coalesce chunks that compress well.
        result = joined.repartitionById(self.pieces, _CHUNK_COLUMN).withColumns(columns)
        return replace(
            self, rows=result.drop(_CHUNK_COLUMN, *carry_measures), is_stored=False
        )

    def _cut(self, order_by: Sequence[ColumnOrName]) -> DataFrame:
        # Break ties by row position in the materialized table, which splits even long runs of
        # duplicates and is stable across task retries. Materializing pins the sampled range bounds.
        df = self._stored().withColumn(_CHUNK_COLUMN, monotonically_increasing_id())
        df = df.repartitionByRange(self.pieces, *self.keys, *order_by, _CHUNK_COLUMN)
        return materialize(df.withColumn(_CHUNK_COLUMN, spark_partition_id()))

    def _stored(self) -> DataFrame:
        return self.rows if self.is_stored else materialize(self.rows)


def with_group_share(
    report: DataFrame, keys: Sequence[str], amount_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its group's total `amount_col` to an aggregated report."""
    totals = Groups.of(materialize(report), *keys).with_totals(
        **{output_col: F.sum(amount_col)}
    )
    return totals.rows().withColumn(output_col, try_divide(amount_col, output_col))


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
