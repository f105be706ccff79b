"""Backfill the daily funnel mart over a range of date shards."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from trailmart.marts import funnel
from trailmart.rules import SiteRules
from trailmart.sources.events import SHARD_COLUMN, day_range, read_daily_shards
from trailmart.sources.folders import Folder
from trailmart.sources.partitions import replace_partitions


@dataclass(frozen=True)
class FunnelBackfill:
    """Resumable backfill of `<target>/funnel_mart` that tracks completed days in `<target>/ledger`.

    A day is recorded in the ledger only after its partition is written. If a run fails between the
    two writes, the next run overwrites that partition, so no day is lost or duplicated.
    """

    spark: SparkSession
    shards: str
    target: str
    rules: SiteRules
    build_date: date | None = None

    def run(self, first_day: str, last_day: str, days_per_job: int = 31) -> list[str]:
        """Backfill the pending days in the range and return them.

        Days are batched into jobs to keep the cluster utilized; a failure loses at most one batch.
        """
        # Safe to collect: the ledger has one row per calendar day.
        completed_days = {row[SHARD_COLUMN] for row in self.ledger().collect()}
        pending_days = [
            day for day in day_range(first_day, last_day) if day not in completed_days
        ]
        for start in range(0, len(pending_days), days_per_job):
            self._build(pending_days[start : start + days_per_job])
        return pending_days

    def ledger(self) -> DataFrame:
        """Return the completed days with the event count of each day's shard."""
        folder = Folder(self.spark, f"{self.target}/ledger")
        folder.create()
        schema = f"{SHARD_COLUMN} string, event_cnt bigint"
        return self.spark.read.schema(schema).parquet(folder.path).drop("job")

    def report(self) -> DataFrame:
        """Return the event, funnel row, session and unparsed step counts for each completed day."""
        schema = f"session_key string, funnel_step string, {SHARD_COLUMN} string"
        mart = self.spark.read.schema(schema).parquet(f"{self.target}/funnel_mart")
        totals = mart.groupBy(SHARD_COLUMN).agg(
            count("*").alias("funnel_rows"),
            count_distinct("session_key").alias("session_cnt"),
            count_if(col("funnel_step") == "0").alias("unparsed_rows"),
        )
        return self.ledger().join(totals, SHARD_COLUMN, "left").fillna(0)

    def _build(self, days: Sequence[str]) -> None:
        events = read_daily_shards(self.spark, self.shards, days, funnel.SOURCE_COLUMNS)
        mart = funnel.funnel_mart(
            events, self.rules, self.build_date, keep=[SHARD_COLUMN]
        )
        replace_partitions({f"{self.target}/funnel_mart": mart}, SHARD_COLUMN, days)
        self._record(events, days)

    def _record(self, events: DataFrame, days: Sequence[str]) -> None:
        date_spine = self.spark.tvf.explode(lit(list(days))).toDF(SHARD_COLUMN)
        event_counts = events.groupBy(SHARD_COLUMN).agg(count("*").alias("event_cnt"))
        entries = date_spine.join(event_counts, SHARD_COLUMN, "left").fillna(0)
        job_entries = entries.withColumn("job", lit(days[0]))
        replace_partitions({f"{self.target}/ledger": job_entries}, "job")
