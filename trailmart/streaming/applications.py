"""Streaming tables for the sign-up funnel."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    try_subtract,
    when,
)

from trailmart.functions.aggregates import any_true, timestamped_value, time_span
from trailmart.functions.times import HOUR, MINUTE, seconds_between, floor_to_units
from trailmart.marts import funnel_mart
from trailmart.operators.flatten import (
    CLIENT_PRODUCT_KEYS,
    SESSION_KEYS,
    select_product_events,
)
from trailmart.rules import SiteRules
from trailmart.runtime import materialize
from trailmart.sources.revisions import (
    DEFAULT_BUCKETS,
    ROWS_PART,
    PartWriter,
    bucket_label,
)
from trailmart.streaming.live_table import AppendOnlyTable, UpsertTable


class LiveFunnelMart(AppendOnlyTable):
    """The funnel mart with one row per delivery and `delivery_id` as the first column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: SiteRules,
        build_date: date | None = None,
    ) -> None:
        super().__init__(spark, path, rules)
        self.build_date = build_date

    def _new_rows(self, stream: DataFrame) -> DataFrame:
        return funnel_mart(stream, self.rules, self.build_date, keep=["delivery_id"])


class QuoteSignupPairs(AppendOnlyTable):
    """Quotes joined to every sign-up for the same session and product within the next hour."""

    reach = HOUR

    def _new_rows(self, stream: DataFrame) -> DataFrame:
        join_keys = (*SESSION_KEYS, "insurance_name")
        events = select_product_events(stream, "session_id", "delivery_id")
        # Adding a time bucket to the join key spreads a long session's state across partitions and
        # limits comparisons to deliveries that are close in time.
        time_bucket = floor_to_units("event_timestamp", self.reach)
        quotes = events.filter(self.rules.is_quote()).select(
            *join_keys,
            explode(array(time_bucket, time_bucket + 1)).alias("period"),
            col("delivery_id").alias("quote_delivery_id"),
            col("event_timestamp").alias("quoted"),
        )
        signups = events.filter(self.rules.is_signup()).select(
            *join_keys,
            time_bucket.alias("period"),
            col("delivery_id").alias("signup_delivery_id"),
            col("event_timestamp").alias("signed"),
        )
        pairs = quotes.join(signups, [*join_keys, "period"])
        return pairs.filter(
            (col("signed") - col("quoted")).between(0, self.reach)
        ).select(
            "quote_delivery_id",
            "signup_delivery_id",
            *join_keys,
            seconds_between("quoted", "signed").alias("seconds_between"),
        )


class StalledApplications(UpsertTable):
    """Application attempts that timed out (over 30 minutes of inactivity) without a sign-up.

    Completed attempts are also stored, since a late event can merge adjacent attempts. Rows are
    hash-partitioned by client into `buckets` partitions.
    """

    keys = CLIENT_PRODUCT_KEYS
    timeout = 30 * MINUTE

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: SiteRules,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, path, rules)
        self.buckets = buckets

    def read(self, now: int | None = None) -> DataFrame:
        """Return stalled attempts. Pass `now` (epoch microseconds) to exclude those still open."""
        stalled = self.table.read().filter("NOT signed_up")
        if now is not None:
            stalled = stalled.filter(col("last_timestamp") < now - self.timeout)
        with_title = stalled.withColumn("last_title", col("last_page.value"))
        return with_title.drop("last_page", "signed_up")

    def _updates(self, stream: DataFrame) -> DataFrame:
        return select_product_events(stream).filter(self.rules.on_application_page())

    def _label(self) -> Column:
        return bucket_label(self.buckets, "client_id")

    def _revise(self, batch: DataFrame, write: PartWriter) -> None:
        # Events in the same timeout-sized time bucket always belong to one attempt. Pre-aggregating
        # limits the window's input to one row per bucket, even for a heavily skewed client.
        time_bucket = floor_to_units("event_timestamp", self.timeout).alias("period")
        partial_attempts = batch.groupBy(*self.keys, time_bucket).agg(
            *time_span(),
            count("*").alias("event_cnt"),
            F.max(timestamped_value("page_title")).alias("last_page"),
            any_true(self.rules.is_signup()).alias("signed_up"),
        )
        partial_attempts = materialize(partial_attempts.drop("period"))
        write(ROWS_PART, self._joined(self._with_stored(partial_attempts, self.keys)))

    def _joined(self, partial_attempts: DataFrame) -> DataFrame:
        """Merge partial attempts that overlap or are within the timeout of each other."""
        window = Window.partitionBy(*self.keys).orderBy("first_timestamp")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        gap = try_subtract(
            "first_timestamp", F.max("last_timestamp").over(preceding_window)
        )
        flagged = partial_attempts.withColumn(
            "starts", when(gap <= self.timeout, 0).otherwise(1)
        )
        attempts = flagged.withColumn("attempt", F.sum("starts").over(window))
        return (
            attempts.groupBy(*self.keys, "attempt")
            .agg(
                F.min("first_timestamp").alias("first_timestamp"),
                F.max("last_timestamp").alias("last_timestamp"),
                F.sum("event_cnt").alias("event_cnt"),
                F.max("last_page").alias("last_page"),
                bool_or("signed_up").alias("signed_up"),
            )
            .drop("attempt")
        )
