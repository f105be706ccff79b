"""Streaming traffic counts by time window and by visitor type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    timestamp_micros,
    try_multiply,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from trailmart.functions.aggregates import any_true
from trailmart.functions.times import HOUR, utc_date, floor_to_units
from trailmart.operators.flatten import flatten
from trailmart.operators.joins import semi_join
from trailmart.rules import SiteRules
from trailmart.runtime import materialize, new_scratch_path
from trailmart.sources.revisions import (
    DEFAULT_BUCKETS,
    ROWS_PART,
    PartWriter,
    VersionedTable,
    bucket_label,
    week_label,
)
from trailmart.streaming.live_table import UpsertTable


class HourlyConversions(UpsertTable):
    """Event counts per platform in one-hour event-time windows that slide every 15 minutes.

    A window is dropped only if its start would underflow a 64-bit timestamp.
    """

    keys = ("window_start", "platform")

    def _label(self) -> Column:
        return week_label(unix_seconds("window_start"))

    def _updates(self, stream_df: DataFrame) -> DataFrame:
        events_df = flatten(
            stream_df,
            "received_at",
            "event_timestamp",
            "platform",
            "event_name",
            "page_title",
        )
        slide_index = floor_to_units("event_timestamp", HOUR // 4)
        starts = array(
            *(try_multiply(slide_index - n, lit(HOUR // 4)) for n in range(4))
        )
        windowed_df = events_df.withColumn("start", explode(starts)).filter(
            "start IS NOT NULL"
        )
        counter_names = (
            "event_cnt",
            "pageview_cnt",
            "calc_cnt",
            "counsel_cnt",
            "purchase_cnt",
        )
        is_late = unix_micros("received_at") - HOUR > col("event_timestamp")
        counts_df = windowed_df.groupBy("start", "platform").agg(
            *self.rules.counters(*counter_names), count_if(is_late).alias("late_cnt")
        )
        window_start = timestamp_micros("start").alias("window_start")
        return counts_df.select(window_start, "platform", *counter_names, "late_cnt")


class VisitorTypeCounts(UpsertTable):
    """Counts of deliveries, exact distinct clients and sign-ups by received date and visitor type.

    A client is a 'customer' if it has a sign-up in `history`, 'returning' if it has only other
    events there, and 'new' otherwise. Deliveries with a null `client_id` are 'anonymous'. The
    client lookup table built from `history` is hash-partitioned into `buckets` directories.
    """

    keys = ("received_date",)

    _CLIENTS = "clients"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: SiteRules,
        history: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, path, rules)
        visitor_type = when(any_true(rules.is_signup()), "customer").otherwise(
            "returning"
        )
        by_client = flatten(history, "client_id", "event_name", "page_title").groupBy(
            "client_id"
        )
        bucket = bucket_label(buckets, "client_id")
        self._known = VersionedTable(
            spark, new_scratch_path(spark, "clients"), ["client_id"], bucket
        )
        with self._known.revision(0) as write:
            write(ROWS_PART, by_client.agg(visitor_type.alias("known_as")))

    def with_visitor_types(self, activity_df: DataFrame) -> DataFrame:
        """Add `visitor_type`, joining only the lookup rows for clients in `activity_df`."""
        lookup_df = semi_join(
            self._known.read(near=activity_df), activity_df, ["client_id"]
        )
        default_type = when(isnull("client_id"), "anonymous").otherwise("new")
        return activity_df.join(lookup_df, "client_id", "left").select(
            *activity_df.columns,
            coalesce("known_as", default_type).alias("visitor_type"),
        )

    def _updates(self, stream_df: DataFrame) -> DataFrame:
        received_date = utc_date(unix_micros("received_at")).alias("received_date")
        return flatten(
            stream_df, received_date, "client_id", "event_name", "page_title"
        )

    def _label(self) -> Column:
        return week_label(unix_date("received_date") * 86_400.0)

    def _revise(self, batch_df: DataFrame, write: PartWriter) -> None:
        # Pre-aggregate to one row per client per day so hot keys don't skew the lookup join.
        activity_df = batch_df.groupBy("received_date", "client_id").agg(
            *self.rules.counters("event_cnt", "purchase_cnt")
        )
        clients_df = write(
            self._CLIENTS, self.with_visitor_types(materialize(activity_df))
        )
        if self.table.revisions():
            existing_df = self.table.accumulated(self._CLIENTS, near=clients_df)
            clients_df = semi_join(existing_df, clients_df, self.keys).union(clients_df)
        counts_df = clients_df.groupBy("received_date", "visitor_type").agg(
            F.sum("event_cnt").alias("event_cnt"),
            count_distinct("client_id").alias("client_cnt"),
            F.sum("purchase_cnt").alias("purchase_cnt"),
        )
        write(ROWS_PART, counts_df)
