"""Join keys for the marts.

Keys are concatenated without a separator because downstream consumers join on that format. A null
user id or session id is treated as ''; any other null component makes the key null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, right

from trailmart.functions.text import ColumnOrName, as_column, yes_no_flag


def user_key(
    client_id: ColumnOrName = "client_id", user_id: ColumnOrName = "user_id"
) -> Column:
    return concat(client_id, coalesce(user_id, lit("")))


def session_key(
    client_id: ColumnOrName = "client_id", session_id: ColumnOrName = "session_id"
) -> Column:
    return concat(client_id, coalesce(_cast_to_string(session_id), lit("")))


def likely_session_start() -> Column:
    """Extract the trailing epoch seconds from `session_key`, assuming a 10-digit session id."""
    return right("session_key", lit(10)).try_cast("long")


def event_key() -> Column:
    return concat("event_name", "session_key", _cast_to_string("event_timestamp"))


def page_key(
    title: ColumnOrName = "page_title", timestamp: ColumnOrName = "event_timestamp"
) -> Column:
    return concat(title, "session_key", _cast_to_string(timestamp))


def funnel_key() -> Column:
    return concat(_cast_to_string("event_timestamp"), "session_key")


def is_logged_in(user_id: ColumnOrName = "user_id") -> Column:
    """Return whether the user id is set. Trackers send null or '' for logged-out visitors."""
    return coalesce(user_id, lit("")) != ""


def login_flag(user_id: ColumnOrName = "user_id") -> Column:
    return yes_no_flag(is_logged_in(user_id))


def _cast_to_string(value: ColumnOrName) -> Column:
    return as_column(value).cast("string")
