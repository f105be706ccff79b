"""Change data capture between two user mart builds, for consumers that ingest only changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from trailmart.functions.times import SECOND
from trailmart.marts.user import GRAIN

_DELTA_COLUMNS = {
    "event_delta": "user_event_cnt",
    "session_delta": "user_session_cnt",
    "purchase_delta": "user_purchase_cnt",
}


def diff_user_marts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return deltas for rows that are new in `new_df` or whose counters or total time changed."""

    def select_signed_metrics(mart_df: DataFrame, sign: int) -> DataFrame:
        total_micros = F.round(col("user_total_session_time") * SECOND).cast("long")
        return mart_df.select(
            *GRAIN,
            lit(sign).alias("sign"),
            *(
                (col(counter) * sign).alias(name)
                for name, counter in _DELTA_COLUMNS.items()
            ),
            (total_micros * sign).alias("micros_delta"),
        )

    delta_cols = [*_DELTA_COLUMNS, "micros_delta"]
    signed_df = select_signed_metrics(old_df, -1).union(
        select_signed_metrics(new_df, 1)
    )
    # The signs sum to 1 for an inserted row, 0 for a matched row and -1 for a deleted row.
    deltas_df = signed_df.groupBy(*GRAIN).agg(
        *(F.sum(name).alias(name) for name in ("sign", *delta_cols))
    )
    has_changed = greatest(*(col(name) != 0 for name in delta_cols))
    change_type = when(col("sign") == 1, "insert").when(
        (col("sign") == 0) & has_changed, "update"
    )
    return deltas_df.select(
        *GRAIN,
        change_type.alias("change_type"),
        *_DELTA_COLUMNS,
        (col("micros_delta") / float(SECOND)).alias("seconds_delta"),
    ).filter("change_type IS NOT NULL")
