"""Incremental marts that upsert new and late-arriving events without a full rebuild."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from trailmart.functions.keys import likely_session_start
from trailmart.functions.times import SECOND
from trailmart.marts import event, page, session, user
from trailmart.marts.snapshots import with_build_date
from trailmart.operators.flatten import materialize_attributes
from trailmart.operators.joins import semi_join
from trailmart.plans.merge import FINGERPRINT_COLUMN, fingerprint, find_new_events
from trailmart.rules import SiteRules
from trailmart.runtime import materialize, run_concurrently, temporary_scratch
from trailmart.sources.revisions import (
    DEFAULT_BUCKETS,
    ROWS_PART,
    PartWriter,
    VersionedTable,
    bucket_label,
    week_label,
)

_FINGERPRINTS_TABLE = "fingerprints"
_SUMMARIES_TABLE = "summaries"


@dataclass(frozen=True)
class IncrementalSpec:
    """Two-stage mart definition whose intermediate rows can be unioned across event batches.

    Attributes:
        key: The upsert key. A new event affects only mart rows with the same value in this column.
        summarize: Transforms events into intermediate rows.
        describe: Transforms the complete intermediate rows for a set of keys into mart rows.
        merge: Optional step that combines the unioned intermediate rows before `describe`.
        stores_summaries: Whether intermediate rows are stored separately. False if the mart
            already contains all of their columns.
        covers: Filter for the events that can affect the mart. Others need no fingerprint.
        attributes: All attributes that `summarize` reads. Set this to extract them in the same
            pass that computes the fingerprints.
    """

    key: str
    summarize: Callable[[DataFrame, SiteRules], DataFrame]
    describe: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame] | None = None
    stores_summaries: bool = False
    covers: Callable[[SiteRules], Column] | None = None
    attributes: tuple[str, ...] = ()


INCREMENTAL_SPECS = {
    "event_mart": IncrementalSpec(
        "session_key",
        event.reported_events,
        event.number_events,
        covers=SiteRules.is_reported,
        attributes=event.ATTRIBUTES,
    ),
    "page_mart": IncrementalSpec("session_key", page.page_views, page.describe_views),
    "session_mart": IncrementalSpec(
        "session_key",
        session.summarize_sessions,
        session.describe_sessions,
        merge=session.merge_session_summaries,
        stores_summaries=True,
    ),
    "user_mart": IncrementalSpec(
        "user_key", user.summarize_users, user.describe_users, stores_summaries=True
    ),
}


class IncrementalMart:
    """A mart from `INCREMENTAL_SPECS`, stored at `path` with the fingerprints of its events.

    An upsert never rescans the event history and writes only the rows for affected keys. Rows and
    fingerprints are committed atomically, so upserts are idempotent: each event is applied exactly
    once, even after a retry or an accidental rerun.

    Sessions are partitioned by start week, and users are hash-partitioned by key into `buckets`
    partitions. An upsert reads only the partitions that contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        rules: SiteRules,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self._spark = spark
        self._recipe = INCREMENTAL_SPECS[name]
        self._rules = rules
        key = self._recipe.key
        partition_by_week = key == "session_key"
        partition_expr = (
            week_label(likely_session_start())
            if partition_by_week
            else bucket_label(buckets, key)
        )
        self.table = VersionedTable(spark, path, [key], partition_expr)

    def create(self, events: DataFrame, build_date: date | None = None) -> None:
        """Build and store the initial mart from `events`, without deduplicating them."""
        events = self._covered(events).withColumn(FINGERPRINT_COLUMN, fingerprint())
        with temporary_scratch(self._spark), self.table.revision(0) as write:
            if self._recipe.attributes:
                events = self._decoded(events)

            def write_rows() -> None:
                mart_df = self._recipe.describe(self._summarize(events, write))
                write(ROWS_PART, with_build_date(mart_df, build_date))

            fingerprints = events.select(FINGERPRINT_COLUMN, _event_week())
            run_concurrently(
                self._spark,
                [write_rows, partial(write, _FINGERPRINTS_TABLE, fingerprints)],
            )

    def upsert(self, feed: DataFrame, build_date: date | None = None) -> None:
        """Apply the feed's new events and set `build_date` on the rows for affected keys."""
        feed = self._covered(feed)
        stored_fingerprints = self.table.accumulated(
            _FINGERPRINTS_TABLE, near=feed.select(_event_week())
        )
        next_revision = self.table.revisions()[-1] + 1
        with temporary_scratch(self._spark), self.table.revision(
            next_revision
        ) as write:
            new_events = find_new_events(feed, stored_fingerprints)
            new_events = (
                self._decoded(new_events)
                if self._recipe.attributes
                else materialize(new_events)
            )

            def write_rows() -> None:
                mart_df = self._recipe.describe(
                    self._with_stored(self._summarize(new_events, write))
                )
                write(ROWS_PART, with_build_date(mart_df, build_date))

            new_fingerprints = new_events.select(FINGERPRINT_COLUMN, _event_week())
            run_concurrently(
                self._spark,
                [write_rows, partial(write, _FINGERPRINTS_TABLE, new_fingerprints)],
            )

    def read(self) -> DataFrame:
        """Return the full mart as of the last committed upsert."""
        return self.table.read()

    def _covered(self, events: DataFrame) -> DataFrame:
        event_filter = self._recipe.covers
        return events.filter(event_filter(self._rules)) if event_filter else events

    def _decoded(self, events: DataFrame) -> DataFrame:
        columns = (FINGERPRINT_COLUMN, "event_timestamp", *self._recipe.attributes)
        return materialize_attributes(events, columns, self._rules.strict_keys)

    def _summarize(self, events: DataFrame, write: PartWriter) -> DataFrame:
        summaries = self._recipe.summarize(events, self._rules)
        return (
            write(_SUMMARIES_TABLE, summaries)
            if self._recipe.stores_summaries
            else summaries
        )

    def _with_stored(self, new_df: DataFrame) -> DataFrame:
        """Combine `new_df` with the stored intermediate rows for the same keys."""
        spec = self._recipe
        if spec.stores_summaries:
            stored_df = self.table.accumulated(_SUMMARIES_TABLE, near=new_df)
        else:
            stored_df = self.table.read(near=new_df)
        affected_df = semi_join(stored_df.select(new_df.columns), new_df, [spec.key])
        combined_df = materialize(affected_df.union(new_df))
        return spec.merge(combined_df) if spec.merge else combined_df


def _event_week() -> Column:
    return week_label(col("event_timestamp") / SECOND)
