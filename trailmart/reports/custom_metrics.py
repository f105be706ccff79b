"""Custom session metrics that analysts define in a table of LIKE patterns."""

from collections.abc import Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit, when

from trailmart.functions.text import like
from trailmart.operators.flatten import flatten


def session_pattern_counts(
    events: DataFrame, patterns: DataFrame, metrics_per_scan: int = 200
) -> DataFrame:
    """Count the events per session that match each `metric`'s `name_pattern` and `title_pattern`.

    The patterns are inlined as query literals, so each is compiled once and no join is needed.
    They are processed in batches of `metrics_per_scan` rows to keep the generated code small.
    """
    flat_events = flatten(
        events, "session_key", "event_timestamp", "event_name", "page_title"
    )
    definitions = patterns.toLocalIterator()
    batch_matches = [_matches(flat_events, list(islice(definitions, metrics_per_scan)))]
    while batch := list(islice(definitions, metrics_per_scan)):
        batch_matches.append(_matches(flat_events, batch))
    return (
        reduce(DataFrame.union, batch_matches)
        .groupBy("session_key", "metric")
        .agg(
            count("*").alias("event_cnt"),
            F.min("event_timestamp").alias("first_timestamp"),
        )
    )


def _matches(flat_events: DataFrame, definitions: Sequence[Row]) -> DataFrame:
    matched_metrics = array(
        *(when(_build_match_condition(row), row.metric) for row in definitions)
    )
    metric = explode(matched_metrics.cast("array<string>")).alias("metric")
    return flat_events.select("session_key", "event_timestamp", metric).filter(
        "metric IS NOT NULL"
    )


def _build_match_condition(definition: Row) -> Column:
    condition = lit(True)
    if definition.name_pattern is not None:
        condition &= like("event_name", definition.name_pattern)
    if definition.title_pattern is not None:
        condition &= like("page_title", definition.title_pattern)
    return condition
