"""Named queries that compute one report from a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trailmart.marts import funnel_mart
from trailmart.marts.event import reported_events
from trailmart.marts.page import page_views
from trailmart.marts.session import build_session_rows
from trailmart.presets import COMPARISON_CUTOFF, FOLLOW_UP_CUTOFF, SHOP_RULES
from trailmart.reports import (
    application_steps,
    attribution,
    audience,
    custom_metrics,
    navigation,
    pages,
    products,
    rate_drivers,
    signups,
    traffic,
)
from trailmart.sources.dataset import metric_patterns, tracked_events


def daily_site_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, visitors, engagement and conversions per day."""
    return traffic.daily_site_kpis(
        build_session_rows(tracked_events(spark, data_dir), SHOP_RULES)
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and their quote, consultation and sign-up conversions by last-click campaign."""
    return traffic.campaign_performance(tracked_events(spark, data_dir), SHOP_RULES)


def acquisition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients that return, log in and sign up per first-touch channel."""
    return traffic.acquisition_report(tracked_events(spark, data_dir), SHOP_RULES)


def landing_referrer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per referrer host and compare UTM tags with the recorded source."""
    return traffic.landing_referrer_report(_load_page_views(spark, data_dir))


def signup_rate_drivers(
    spark: SparkSession, data_dir: str, cutoff: datetime = COMPARISON_CUTOFF
) -> DataFrame:
    """Decompose the sign-up rate change at the cutoff into mix and rate effects per segment."""
    return rate_drivers.signup_rate_drivers(
        tracked_events(spark, data_dir), SHOP_RULES, cutoff
    )


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour."""
    return traffic.concurrent_sessions(tracked_events(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sign-ups to traffic sources using first-touch, last-touch and linear models."""
    return attribution.multi_touch_attribution(
        tracked_events(spark, data_dir), SHOP_RULES
    )


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients and conversions by age, gender and channel, including all subtotals."""
    return audience.audience_cube(tracked_events(spark, data_dir), SHOP_RULES)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly client retention, with cohorts defined by first-seen week."""
    return audience.cohort_retention(tracked_events(spark, data_dir))


def rolling_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and four-week active client counts for each day."""
    return audience.rolling_active_clients(tracked_events(spark, data_dir))


def user_property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each client's user properties as validity intervals."""
    return audience.user_property_history(tracked_events(spark, data_dir))


def page_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every viewed page with its title and URL segments."""
    return pages.page_catalog(_load_page_views(spark, data_dir))


def landing_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, bounces and subsequent sign-ups per landing page."""
    return pages.landing_page_report(_load_page_views(spark, data_dir), SHOP_RULES)


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, entrances, exits and actual dwell time per page."""
    return pages.page_engagement(_load_page_views(spark, data_dir))


def title_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views, sessions and users at each of the four title hierarchy levels."""
    return pages.title_hierarchy_rollup(_load_page_views(spark, data_dir))


def url_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the traffic at and below each node of the site's URL hierarchy."""
    return pages.url_hierarchy_rollup(_load_page_views(spark, data_dir))


def session_page_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's full list of page paths in chronological order."""
    return navigation.session_page_sequence(tracked_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions, including entrances and exits."""
    return navigation.page_transitions(tracked_events(spark, data_dir))


def site_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report site search terms and how often visitors then search again or exit."""
    return navigation.site_search_terms(tracked_events(spark, data_dir))


def top_journeys(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each day's most common combinations of landing, second and last page."""
    sessions = build_session_rows(tracked_events(spark, data_dir), SHOP_RULES)
    return navigation.top_journeys(sessions, top_n)


def event_page_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each interaction event with the page view on which it occurred."""
    return navigation.event_page_context(tracked_events(spark, data_dir), SHOP_RULES)


def detail_button_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate of each button on each product's detail pages."""
    return products.detail_button_rates(tracked_events(spark, data_dir), SHOP_RULES)


def product_co_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs viewed by the same visitors and compute their lift."""
    viewed_products = products.collect_viewed_products(
        tracked_events(spark, data_dir), SHOP_RULES
    )
    return products.product_co_views(viewed_products)


def plan_design_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the coverage, period and discount options chosen in the calculator per product."""
    events = reported_events(tracked_events(spark, data_dir), SHOP_RULES)
    return products.plan_design_mix(events, SHOP_RULES)


def product_finder_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products opened after using the finder, by the age and gender entered."""
    return products.product_finder_outcomes(tracked_events(spark, data_dir), SHOP_RULES)


def funnel_step_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each application step, with step-to-step conversion rates."""
    funnel = funnel_mart(tracked_events(spark, data_dir), SHOP_RULES)
    return application_steps.funnel_step_conversion(funnel)


def funnel_step_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward, reload and backward step transitions and their durations."""
    funnel = funnel_mart(tracked_events(spark, data_dir), SHOP_RULES)
    return application_steps.funnel_step_moves(funnel)


def application_error_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the application steps whose errors are associated with the most lost sign-ups."""
    return application_steps.application_error_impact(
        tracked_events(spark, data_dir), SHOP_RULES
    )


def funnel_ordered_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients that view a product, then quote, apply and sign up within 14 days."""
    return signups.funnel_ordered_progress(tracked_events(spark, data_dir), SHOP_RULES)


def abandoned_applications(
    spark: SparkSession, data_dir: str, cutoff: datetime = FOLLOW_UP_CUTOFF
) -> DataFrame:
    """List abandoned applications with their drop-off step, for follow-up."""
    return signups.abandoned_applications(
        tracked_events(spark, data_dir), SHOP_RULES, cutoff
    )


def time_to_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time, sessions and quotes from a client's first product event to sign-up."""
    return signups.time_to_signup(tracked_events(spark, data_dir), SHOP_RULES)


def quote_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sign-up with the client's most recent quote for that product."""
    return signups.quote_before_signup(tracked_events(spark, data_dir), SHOP_RULES)


def counsel_assisted_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate and average time from consultation request to sign-up."""
    return signups.counsel_assisted_signups(tracked_events(spark, data_dir), SHOP_RULES)


def session_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per session that match each manually maintained metric pattern."""
    patterns = metric_patterns(spark, data_dir)
    return custom_metrics.session_pattern_counts(
        tracked_events(spark, data_dir), patterns
    )


def _load_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_views(tracked_events(spark, data_dir), SHOP_RULES)
