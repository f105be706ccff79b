"""Exact sort-based quantiles. Avoids `percentile`, which buffers all of a group's values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnull, when

from trailmart.operators.groups import Groups
from trailmart.operators.measures import row_position


def with_ranks(groups: Groups, column: str) -> Groups:
    """Rank and count each group's non-null values, as required by `quantile(column, q)`."""
    ranked = groups.with_sequence(
        [isnull(column), column], **{f"_{column}_rank": row_position()}
    )
    return ranked.with_totals(**{f"_{column}_count": count(column)})


def quantile(column: str, q: float) -> Column:
    """Aggregate ranked rows to quantile `q` by linear interpolation; null if there are no values."""
    target_index = (col(f"_{column}_count") - 1) * q
    index = col(f"_{column}_rank") - 1
    lower = F.max(when(index == floor(target_index), col(column)))
    upper = F.max(when(index == ceil(target_index), col(column)))
    return lower + (upper - lower) * F.max(target_index - floor(target_index))
