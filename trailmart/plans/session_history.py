"""Point-in-time snapshots of the session mart, partitioned by build date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from trailmart.marts import session_mart
from trailmart.marts.snapshots import BUILD_DATE_COLUMN, write_snapshot
from trailmart.rules import SiteRules
from trailmart.runtime import temporary_scratch
from trailmart.sources.events import has_valid_date_format

_SUM_COLUMNS = ("event_cnt", "pageview_cnt", "purchase_cnt")


def write_session_snapshot(
    events: DataFrame, rules: SiteRules, path: str, build_date: date
) -> DataFrame:
    """Build the session mart from shards before `build_date`, overwriting only that snapshot."""
    prior_events = events.filter(
        has_valid_date_format() & (col("event_date") < f"{build_date:%Y%m%d}")
    )
    with temporary_scratch(events.sparkSession):
        return write_snapshot(
            session_mart(prior_events, rules, build_date), path, build_date
        )


def summarize_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Return the row count, session count and main counter totals for each stored snapshot."""
    counter_fields = ", ".join(f"session_{name} bigint" for name in _SUM_COLUMNS)
    schema = f"session_key string, {counter_fields}, `{BUILD_DATE_COLUMN}` date"
    snapshots = spark.read.schema(schema).parquet(path)
    return snapshots.groupBy(col(BUILD_DATE_COLUMN).alias("build_date")).agg(
        count("*").alias("row_cnt"),
        count_distinct("session_key").alias("session_cnt"),
        *(F.sum(f"session_{name}").alias(name) for name in _SUM_COLUMNS),
    )
