"""Cross-session conversion reports, from a client's first product interaction to sign-up."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    translate,
    try_subtract,
    when,
)

from trailmart.functions.aggregates import any_true, first_timestamp_where, latest_value
from trailmart.functions.keys import is_logged_in
from trailmart.functions.times import HOUR, to_micros, seconds_between, utc_date
from trailmart.functions.titles import funnel_steps
from trailmart.operators.flatten import (
    CLIENT_PRODUCT_KEYS,
    client_events,
    select_product_events,
)
from trailmart.operators.groups import Groups
from trailmart.operators.measures import last_non_null
from trailmart.rules import SiteRules
from trailmart.runtime import materialize


def funnel_ordered_progress(
    events: DataFrame,
    rules: SiteRules,
    conversion_window: timedelta = timedelta(days=14),
) -> DataFrame:
    """Count the clients per product that view, quote, apply and sign up, in that order.

    This is a closed funnel: a stage counts only if it occurs at or after the previous stage and
    within `conversion_window` of the first view.
    """
    stages = {
        "viewed": rules.is_detail_view(),
        "quoted": rules.is_quote(),
        "applied": rules.is_application_view(),
        "signed": rules.is_signup(),
    }
    flagged_events = select_product_events(events).select(
        *CLIENT_PRODUCT_KEYS,
        "event_timestamp",
        *(flag.alias(name) for name, flag in stages.items()),
    )
    journeys = Groups.of(
        materialize(flagged_events.filter(" OR ".join(stages))), *CLIENT_PRODUCT_KEYS
    )
    event_time = col("event_timestamp")
    eligible = lit(True)
    for name in stages:
        journeys = journeys.with_totals(
            **{f"{name}_at": first_timestamp_where(col(name) & eligible)}
        )
        in_window = try_subtract(event_time, "viewed_at") <= to_micros(
            conversion_window
        )
        eligible = (event_time >= col(f"{name}_at")) & in_window
    stage_times = journeys.rows().select(
        *CLIENT_PRODUCT_KEYS, *(f"{name}_at" for name in stages)
    )
    return (
        stage_times.filter("viewed_at IS NOT NULL")
        .distinct()
        .groupBy("insurance_name")
        .agg(*(count(f"{name}_at").alias(f"{name}_cnt") for name in stages))
    )


def abandoned_applications(
    events: DataFrame, rules: SiteRules, cutoff: datetime
) -> DataFrame:
    """Return applications whose last view precedes `cutoff` and is not a sign-up, with that step."""
    event_time = col("event_timestamp")
    applications = (
        select_product_events(events, "user_id", "session_id")
        .filter(rules.is_application_view())
        .groupBy(*CLIENT_PRODUCT_KEYS)
        .agg(
            F.max(event_time).alias("last_timestamp"),
            F.max(when(rules.is_signup(), event_time)).alias("last_signup"),
            latest_value("page_title").alias("page_title"),
            latest_value(when(is_logged_in(), col("user_id"))).alias("user_id"),
            count_distinct("session_id").alias("session_cnt"),
        )
    )
    last_time = col("last_timestamp")
    abandoned = applications.filter(
        (last_time < to_micros(cutoff)) & ~last_time.eqNullSafe(col("last_signup"))
    )
    return abandoned.select(
        *CLIENT_PRODUCT_KEYS, last_time, *funnel_steps(), "user_id", "session_cnt"
    )


def time_to_signup(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Measure the time, sessions and quotes from a client's first product event to first sign-up."""
    flagged_events = select_product_events(events, "session_id").select(
        *CLIENT_PRODUCT_KEYS,
        "event_timestamp",
        "session_id",
        rules.is_quote().alias("is_quote"),
        rules.is_signup().alias("is_signup"),
    )
    first_seen = F.min("event_timestamp")
    return (
        Groups.of(materialize(flagged_events), *CLIENT_PRODUCT_KEYS)
        .with_totals(signup_timestamp=first_timestamp_where(col("is_signup")))
        .rows()
        .filter("event_timestamp <= signup_timestamp")
        .groupBy(*CLIENT_PRODUCT_KEYS, "signup_timestamp")
        .agg(
            first_seen.alias("first_seen_timestamp"),
            seconds_between(first_seen, "signup_timestamp").alias("seconds_to_signup"),
            count_distinct("session_id").alias("session_cnt"),
            count_if("is_quote").alias("calc_cnt"),
        )
    )


def quote_before_signup(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Return each sign-up with the client's latest quote for that product as of then, if any."""
    plan_columns = ("insu_cvrg_combine", "insu_period", "insu_grt_amount")
    quote = struct(col("event_timestamp").alias("quote_timestamp"), *plan_columns)
    conversions = select_product_events(events, *plan_columns).filter(
        rules.is_quote() | rules.is_signup()
    )
    per_timestamp = conversions.groupBy(*CLIENT_PRODUCT_KEYS, "event_timestamp").agg(
        F.max(when(rules.is_quote(), quote)).alias("quote"),
        any_true(rules.is_signup()).alias("is_signup"),
    )
    with_last_quote = Groups.of(
        materialize(per_timestamp), *CLIENT_PRODUCT_KEYS
    ).with_sequence(["event_timestamp"], last_quote=last_non_null("quote"))
    digits = translate("last_quote.insu_grt_amount", ",", "")
    amount = when(digits.rlike(r"^[0-9]{1,18}\z"), digits.try_cast("long"))
    return (
        with_last_quote.rows()
        .filter("is_signup")
        .select(
            *CLIENT_PRODUCT_KEYS,
            col("event_timestamp").alias("signup_timestamp"),
            "last_quote.*",
            amount.alias("coverage_amount"),
        )
    )


def counsel_assisted_signups(
    events: DataFrame,
    rules: SiteRules,
    conversion_window: timedelta = timedelta(days=7),
) -> DataFrame:
    """Compute the daily conversion rate and average time from consultation request to sign-up.

    A request converts if the same client signs up after it, within `conversion_window`.
    """
    conversions = client_events(events).filter(
        rules.is_counsel_request() | rules.is_signup()
    )
    per_timestamp = conversions.groupBy("client_id", "event_timestamp").agg(
        any_true(rules.is_counsel_request()).alias("is_request"),
        first_timestamp_where(rules.is_signup()).alias("signup"),
    )
    timestamp_desc = bitwise_not("event_timestamp")
    with_next_signup = Groups.of(materialize(per_timestamp), "client_id").with_sequence(
        [timestamp_desc], next_signup=last_non_null("signup", include_row=False)
    )
    delay = try_subtract("next_signup", "event_timestamp")
    hours_to_signup = when(delay <= to_micros(conversion_window), delay / HOUR)
    requests = with_next_signup.rows().filter("is_request")
    return requests.groupBy(utc_date().alias("request_date")).agg(
        count("*").alias("request_cnt"),
        count(hours_to_signup).alias("converted_cnt"),
        (count(hours_to_signup) / count("*")).alias("conversion_rate"),
        avg(hours_to_signup).alias("avg_hours_to_signup"),
    )
