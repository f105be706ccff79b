"""Streaming tables for session metrics and time on page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from trailmart.functions.aggregates import any_true
from trailmart.functions.keys import is_logged_in
from trailmart.functions.text import yes_no_flag
from trailmart.functions.times import seconds_between
from trailmart.functions.urls import has_path, strip_url_query
from trailmart.marts.page import PATH_SORT_COLUMNS, with_page_sequence_columns
from trailmart.operators.flatten import SESSION_KEYS, session_events
from trailmart.operators.groups import Groups
from trailmart.rules import is_page_view
from trailmart.runtime import materialize
from trailmart.sources.revisions import ROWS_PART, PartWriter, week_label
from trailmart.streaming.live_table import UpsertTable


class LiveSessions(UpsertTable):
    """One row per session with its event counts, duration, landing page and last page.

    The state size per session is constant, regardless of the number of events.
    """

    keys = SESSION_KEYS
    columns = (
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "user_id",
        "event_params",
    )

    def _label(self) -> Column:
        return week_label(col("session_id"))

    def _updates(self, stream_df: DataFrame) -> DataFrame:
        page_view = when(is_page_view() & has_path(), struct(*PATH_SORT_COLUMNS))
        duration = seconds_between(F.min("event_timestamp"), F.max("event_timestamp"))
        return (
            session_events(stream_df, "user_id", "page_location")
            .groupBy(*SESSION_KEYS)
            .agg(
                *self.rules.counters(
                    "event_cnt", "pageview_cnt", "calc_cnt", "purchase_cnt"
                ),
                duration.alias("session_seconds"),
                strip_url_query(F.min(page_view)["page_location"]).alias(
                    "landing_page_path"
                ),
                strip_url_query(F.max(page_view)["page_location"]).alias(
                    "last_page_path"
                ),
                yes_no_flag(any_true(is_logged_in())).alias("is_login_yn"),
            )
        )


class LivePageStay(UpsertTable):
    """One row per delivered page view with its position in the session and time on page.

    Each micro-batch recomputes the page order of affected sessions and upserts only new or
    changed rows.
    """

    keys = ("delivery_id",)

    _VIEW = ("delivery_id", *SESSION_KEYS, *PATH_SORT_COLUMNS)
    _DERIVED = ("page_order", "page_stay_seconds", "is_last_page")

    def _updates(self, stream_df: DataFrame) -> DataFrame:
        views_df = session_events(
            stream_df.filter(is_page_view()), "delivery_id", "page_location"
        )
        return views_df.select(*self._VIEW)

    def _label(self) -> Column:
        return week_label(col("session_id"))

    def _revise(self, batch_df: DataFrame, write: PartWriter) -> None:
        placeholders = {
            "page_order": lit(None).cast("long"),
            "page_stay_seconds": lit(0.0),
        }
        views_df = materialize(
            self._with_stored(batch_df.withColumns(placeholders), SESSION_KEYS)
        )
        metrics = struct(*placeholders)
        sessions = Groups.of(
            views_df.select(*self._VIEW, metrics.alias("stored")), *SESSION_KEYS
        )
        sequenced_df = with_page_sequence_columns(
            sessions, [*PATH_SORT_COLUMNS, "delivery_id"]
        )
        changed_df = sequenced_df.filter(metrics != col("stored"))
        write(ROWS_PART, changed_df.select(*self._VIEW, *self._DERIVED))
