"""Reconcile mart totals against the source events."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from trailmart.functions.aggregates import total
from trailmart.operators.flatten import flatten
from trailmart.plans.build import MARTS, BuildSettings, read_stored_marts
from trailmart.rules import COUNTER_COLUMNS, SiteRules, is_page_view


def reconcile_build(spark: SparkSession, settings: BuildSettings) -> DataFrame:
    """Reconcile a build's stored marts, except the single-day mart, against its current source."""
    stored_marts = read_stored_marts(spark, settings)
    full_history_marts = {
        name: df for name, df in stored_marts.items() if not MARTS[name].single_day
    }
    return reconcile(settings.source.read(spark), full_history_marts, settings.rules)


def reconcile(
    events: DataFrame, marts: Mapping[str, DataFrame], rules: SiteRules
) -> DataFrame:
    """Compare each mart's totals with the same totals computed from the events.

    A nonzero difference means a stored mart has missed or double-counted events, for example after
    a lost upsert. Each table is scanned once.
    """
    flat_events = flatten(events, "event_name", "page_title", "in_session")
    counter_conditions = {name: rules.counted(name) for name in COUNTER_COLUMNS}
    conditions = {
        "event_mart": {"rows": rules.is_reported()},
        "page_mart": {"rows": is_page_view()},
        "funnel_a_mart": {"rows": rules.on_application_page()},
        "session_mart": {
            f"session_{name}": cond for name, cond in counter_conditions.items()
        },
        "user_mart": {
            f"user_{name}": cond & col("in_session")
            for name, cond in counter_conditions.items()
        },
    }
    expected_aggs = {
        (mart, measure): count_if(condition)
        for mart in marts
        for measure, condition in conditions[mart].items()
    }
    actual_totals = (
        _aggregate_totals(
            df, {(mart, m): _mart_total_expr(m) for m in conditions[mart]}, "in_mart"
        )
        for mart, df in marts.items()
    )
    return (
        _aggregate_totals(flat_events, expected_aggs, "in_events")
        .join(reduce(DataFrame.union, actual_totals), ["mart", "measure"])
        .withColumn("difference", col("in_mart") - col("in_events"))
    )


def _mart_total_expr(measure: str) -> Column:
    return count("*") if measure == "rows" else total(measure)


def _aggregate_totals(
    df: DataFrame, aggregates: Mapping[tuple[str, str], Column], output_col: str
) -> DataFrame:
    measure_structs = (
        struct(
            lit(mart).alias("mart"),
            lit(measure).alias("measure"),
            aggregate.alias(output_col),
        )
        for (mart, measure), aggregate in aggregates.items()
    )
    return df.agg(array(*measure_structs).alias("totals")).select(inline("totals"))
