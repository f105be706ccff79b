"""Application funnel reports: step conversion, step transitions and error impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    min_by,
    struct,
    try_divide,
    when,
)

from trailmart.functions.aggregates import any_true
from trailmart.functions.text import like
from trailmart.functions.times import seconds_between
from trailmart.functions.titles import funnel_step, funnel_step_detail
from trailmart.operators.flatten import (
    SESSION_KEYS,
    filter_product_pages,
    session_events,
)
from trailmart.operators.groups import Groups
from trailmart.operators.measures import lead_value, lag_value
from trailmart.operators.quantiles import quantile, with_ranks
from trailmart.rules import SiteRules, is_page_view
from trailmart.runtime import materialize

_STEP_KEYS = ("step", "step_detail")
_MAX_STEP_DIGITS = 9


def select_step_views(funnel_mart: DataFrame) -> DataFrame:
    """Return the page views of numbered steps, with `step` and `step_detail` cast to integers."""
    step, step_detail = (
        when(length(name) <= _MAX_STEP_DIGITS, col(name).try_cast("int"))
        for name in ("funnel_step", "funnel_step_detail")
    )
    views = funnel_mart.filter(is_page_view()).select(
        "session_key",
        "insurance_name",
        "event_timestamp",
        step.alias("step"),
        step_detail.alias("step_detail"),
    )
    return views.dropna().filter("step != 0")


def funnel_step_conversion(funnel_mart: DataFrame) -> DataFrame:
    """Count sessions per step, with conversion rates from the previous step and the first step.

    Rates can exceed 1, since applicants skip steps and resume in later sessions.
    """
    step_counts = (
        select_step_views(funnel_mart)
        .groupBy("insurance_name", *_STEP_KEYS)
        .agg(
            count("*").alias("view_cnt"),
            count_distinct("session_key").alias("session_cnt"),
        )
    )
    with_denominators = (
        Groups.of(materialize(step_counts), "insurance_name")
        .with_sequence(_STEP_KEYS, at_previous=lag_value("session_cnt"))
        .with_totals(at_first=min_by("session_cnt", struct(*_STEP_KEYS)))
    )
    return with_denominators.rows().select(
        *step_counts.columns,
        try_divide("session_cnt", "at_previous").alias("rate_from_previous"),
        try_divide("session_cnt", "at_first").alias("rate_from_first"),
    )


def funnel_step_moves(funnel_mart: DataFrame) -> DataFrame:
    """Count forward, backward and same-step (reload) transitions, with exact duration quantiles."""
    sort_keys = ("event_timestamp", *_STEP_KEYS)
    current_view = struct(*sort_keys)
    attempts = Groups.of(
        materialize(select_step_views(funnel_mart)), "session_key", "insurance_name"
    )
    transitions = (
        attempts.with_sequence(sort_keys, there=lead_value(current_view))
        .rows()
        .filter(col("there") != current_view)
        .select(
            "insurance_name",
            col("step").alias("from_step"),
            col("step_detail").alias("from_detail"),
            col("there.step").alias("to_step"),
            col("there.step_detail").alias("to_detail"),
            seconds_between("event_timestamp", "there.event_timestamp").alias(
                "seconds"
            ),
        )
    )
    transition_keys = transitions.columns[:-1]
    from_step = array("from_step", "from_detail")
    to_step = array("to_step", "to_detail")
    direction = (
        when(to_step > from_step, "forward")
        .when(to_step < from_step, "back")
        .otherwise("same")
    )
    return (
        with_ranks(Groups.of(materialize(transitions), *transition_keys), "seconds")
        .rows()
        .groupBy(*transition_keys)
        .agg(
            direction.alias("direction"),
            count("*").alias("move_cnt"),
            quantile("seconds", 0.5).alias("median_seconds"),
            quantile("seconds", 0.9).alias("p90_seconds"),
        )
    )


def application_error_impact(
    events: DataFrame, rules: SiteRules, error_event: str = "%error"
) -> DataFrame:
    """Compare the completion rates of attempts with and without an error at each step.

    An attempt is a session's application for one product. `signups_at_stake` estimates the
    additional sign-ups if attempts with an error completed at the error-free rate, which shows the
    steps to fix first.
    """
    attempt_keys = (*SESSION_KEYS, "insurance_name")
    step_columns = {
        "funnel_step": funnel_step(),
        "funnel_step_detail": funnel_step_detail(),
    }
    attempt_steps = (
        filter_product_pages(session_events(events))
        .filter(rules.on_application_page())
        .withColumns(step_columns)
        .groupBy(*attempt_keys, *step_columns)
        .agg(
            F.min("event_timestamp").alias("reached"),
            F.max(when(rules.is_signup(), col("event_timestamp"))).alias("signed"),
            any_true(like("event_name", error_event)).alias("failed"),
        )
    )
    attempts = Groups.of(materialize(attempt_steps), *attempt_keys).with_totals(
        signed=F.max("signed")
    )
    has_error = col("failed")
    completed = expr("if(signed >= reached, 1, 0)")
    rate_with_error = avg(when(has_error, completed))
    rate_without_error = avg(when(~has_error, completed))
    return (
        attempts.rows()
        .groupBy(*step_columns)
        .agg(
            count("*").alias("attempt_cnt"),
            count_if(has_error).alias("error_attempt_cnt"),
            rate_with_error.alias("rate_with_error"),
            rate_without_error.alias("rate_without_error"),
            (count_if(has_error) * (rate_without_error - rate_with_error)).alias(
                "signups_at_stake"
            ),
        )
    )
