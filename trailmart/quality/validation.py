"""Validate events and quarantine invalid records before a mart build."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    col,
    count,
    count_if,
    isnull,
    regexp_replace,
    when,
)

from trailmart.functions.bags import has_repeated_key
from trailmart.functions.text import null_if_empty
from trailmart.operators.flatten import get_attribute
from trailmart.runtime import write_and_reload
from trailmart.schema import EVENT_SCHEMA, validate_schema
from trailmart.sources.events import has_valid_date_format

VALIDATION_ERRORS = (
    "bad_date",
    "no_timestamp",
    "no_name",
    "no_client",
    "no_session",
    "repeated_key",
)


def get_validation_errors() -> Column:
    """Return an array of the `VALIDATION_ERRORS` that apply to an event, empty if it is valid."""
    error_conditions = {
        "bad_date": isnull(_parse_event_date()),
        "no_timestamp": isnull("event_timestamp"),
        "no_name": isnull(null_if_empty("event_name")),
        "no_client": isnull(null_if_empty("user_pseudo_id")),
        "no_session": isnull(get_attribute("session_id")),
        "repeated_key": _has_duplicate_bag_key(),
    }
    return array_compact(
        array(*(when(error_conditions[error], error) for error in VALIDATION_ERRORS))
    )


def validate(
    events: DataFrame, valid_path: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Write valid and invalid events to separate paths and return error counts per `event_date`.

    If `strict`, a duplicate bag key raises a ValueError before anything is written.
    """
    validate_schema(events.schema, EVENT_SCHEMA)
    if strict and not events.filter(_has_duplicate_bag_key()).isEmpty():
        raise ValueError("an event repeats a bag key")
    flagged_events = events.withColumn("faults", get_validation_errors())
    is_valid = array_size("faults") == 0
    # Write sequentially: both query plans share lambda expressions, which are not thread-safe.
    valid_events = write_and_reload(
        flagged_events.filter(is_valid).drop("faults"), valid_path
    )
    quarantined_events = write_and_reload(
        flagged_events.filter(~is_valid), quarantine_path
    )
    return (
        valid_events.unionByName(quarantined_events, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            count("*").alias("event_cnt"),
            *(
                count_if(array_contains("faults", error)).alias(f"{error}_cnt")
                for error in VALIDATION_ERRORS
            ),
            count_if(isnull("faults")).alias("valid_cnt"),
            count("faults").alias("quarantined_cnt"),
        )
    )


def _parse_event_date() -> Column:
    iso_date = regexp_replace("event_date", "^(....)(..)", "$1-$2-")
    return when(
        has_valid_date_format() & (col("event_date") >= "00010101"),
        iso_date.try_cast("date"),
    )


def _has_duplicate_bag_key() -> Column:
    return has_repeated_key("event_params") | has_repeated_key("user_properties")
