"""Named queries that each extract a single attribute or metric.

Most select from a mart that is never materialized. Spark then prunes the plan, so an extract reads
and computes only what its own columns need.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from trailmart import marts
from trailmart.extracts import durations
from trailmart.functions import bags, keys, times, titles, urls
from trailmart.functions.aggregates import earliest_value
from trailmart.functions.text import ColumnOrName
from trailmart.marts import event, page, session, snapshots, user
from trailmart.operators import flatten as flat
from trailmart.operators.groups import Groups
from trailmart.presets import BUILD_DATE, SHOP_RULES
from trailmart.sources.dataset import tracked_events

_EVENT_COLUMNS = ("client_id", "event_timestamp", "event_name")
_VIEW = ("session_key", "event_timestamp")


def event_param_string(
    spark: SparkSession, data_dir: str, key: str = "page_title"
) -> DataFrame:
    """Return the string value of one event parameter for each event."""
    return _events(spark, data_dir, bags.event_param_string(key).alias("value"))


def event_param_int(
    spark: SparkSession, data_dir: str, key: str = "ga_session_id"
) -> DataFrame:
    """Return the integer value of one event parameter for each event."""
    return _events(spark, data_dir, bags.event_param_int(key).alias("value"))


def user_property(spark: SparkSession, data_dir: str, key: str = "up_mid") -> DataFrame:
    """Return the string value of one user property for each event."""
    return _events(spark, data_dir, bags.user_property(key).alias("value"))


def widen_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its finder answers and plan options as columns."""
    properties = {**flat.FINDER_PROPERTIES, **flat.PLAN_OPTIONS}
    mapping = {
        name: ("user_properties", key, "string_value")
        for name, key in properties.items()
    }
    wide_df = flat.with_attribute_columns(
        _events(spark, data_dir, "user_properties"), mapping
    )
    return wide_df.drop("user_properties")


def unnest_event_params(
    spark: SparkSession, data_dir: str, key: str = "ga_session_id"
) -> DataFrame:
    """Return one row per entry of an event parameter, including duplicate entries."""
    columns = ("user_pseudo_id", "event_timestamp", "event_name")
    return flat.unnest_event_params(tracked_events(spark, data_dir), key, *columns)


def device_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's operating system and platform."""
    return _events(spark, data_dir, "operating_system", "platform")


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-touch source, medium and campaign of each event's client."""
    return _events(spark, data_dir, *flat.FIRST_TOUCH_FIELDS)


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last-click source, medium, campaign, term and content of each event's session."""
    return _events(spark, data_dir, *flat.LAST_CLICK_FIELDS)


def login_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each event's visitor was logged in."""
    return _events(spark, data_dir, "user_id", keys.login_flag().alias("is_login_yn"))


def stamp_build_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the date of the build that covers it."""
    return snapshots.with_build_date(_events(spark, data_dir), BUILD_DATE)


def user_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's join key to the user mart."""
    return _events(spark, data_dir, "user_key")


def session_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's join key to the session mart."""
    return _events(spark, data_dir, "session_key")


def event_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's key in the event mart format."""
    return session_key(spark, data_dir).withColumn("event_key", keys.event_key())


def page_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's key in the page mart format, or null if it has no title."""
    events_df = _events(spark, data_dir, "session_key", "page_title")
    return events_df.withColumn("page_key", keys.page_key())


def funnel_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's key in the funnel mart format."""
    return session_key(spark, data_dir).withColumn("funnel_key", keys.funnel_key())


def event_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's name up to the first slash."""
    return _events(spark, data_dir, titles.event_category().alias("event_name_1depth"))


def session_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC start date and time of each event's session."""
    return _events(spark, data_dir, "session_id").withColumns(times.session_start())


def attach_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the duration of its session."""
    return durations.attach_session_duration(session_key(spark, data_dir))


def exclude_auto_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the events that the tracker collects automatically."""
    reported_df = event.reported_events(tracked_events(spark, data_dir), SHOP_RULES)
    return reported_df.select(*_VIEW, "event_name")


def event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported event's position in its session."""
    mart_df = event.number_events(
        event.reported_events(tracked_events(spark, data_dir), SHOP_RULES)
    )
    return mart_df.select(*_VIEW, "event_name", "event_order")


def filter_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view with its title and URL."""
    return _select_page_views(spark, data_dir, "page_title", "page_location")


def strip_url_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view's URL without the query string and fragment."""
    return _select_page_views(
        spark, data_dir, urls.strip_url_query().alias("page_path")
    )


def clean_url_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view's path without the scheme and host."""
    return strip_url_query(spark, data_dir).withColumn(
        "clean_path", urls.clean_url_path()
    )


def url_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments of each page view's path."""
    paths_df = clean_url_path(spark, data_dir)
    return paths_df.withColumn("url_segments", urls.url_segments("clean_path"))


def url_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view's path at four hierarchy levels."""
    paths_df = clean_url_path(spark, data_dir)
    return paths_df.withColumns(urls.url_hierarchy("clean_path")).drop("clean_path")


def title_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untrimmed segments of each page view's title."""
    return _select_page_views(
        spark, data_dir, titles.title_segments().alias("title_segments")
    )


def title_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view's title at four hierarchy levels."""
    return _select_page_views(spark, data_dir, "page_title").withColumns(
        titles.title_hierarchy()
    )


def session_page_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view with the number of views in its session."""
    session_groups = Groups.of(_select_page_views(spark, data_dir), "session_key")
    return session_groups.with_totals(session_page_total=count("*")).rows()


def page_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view's position in its session."""
    return _select_page_timeline(spark, data_dir, "page_location")


def next_page_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view with the timestamp of the next view in its session."""
    return _select_page_timeline(spark, data_dir, "next_timestamp")


def page_stay_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view's dwell time in seconds: 0 if its session's only view, -1 if last."""
    return _select_page_timeline(spark, data_dir, "page_stay_seconds")


def landing_page_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each page view is the first in its session."""
    return _select_page_timeline(spark, data_dir, "is_landing_page")


def last_page_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each page view is the last in a session with multiple views."""
    return _select_page_timeline(spark, data_dir, "is_last_page")


def filter_funnel_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events on application pages."""
    return _select_applications(spark, data_dir, "event_name")


def funnel_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application event's product."""
    return _select_applications(spark, data_dir, "insurance_name")


def funnel_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application event's step number."""
    return _select_applications(spark, data_dir, "funnel_step")


def funnel_step_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application event's sub-step number."""
    return _select_applications(spark, data_dir, "funnel_step_detail")


def funnel_step_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application event's step name."""
    return _select_applications(spark, data_dir, "funnel_step_name")


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds between each session's first and last event, across login states."""
    return durations.compute_durations(tracked_events(spark, data_dir), "session_key")


def representative_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest non-null device and campaign attributes per session and login state."""
    columns = ("platform", "operating_system", *flat.LAST_CLICK_FIELDS)
    flat_df = flat.flatten(
        tracked_events(spark, data_dir), *session.GRAIN, "event_timestamp", *columns
    )
    return flat_df.groupBy(*session.GRAIN).agg(
        *(earliest_value(name).alias(name) for name in columns)
    )


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per session and login state."""
    return _aggregate_session_counter(spark, data_dir, "event_cnt")


def pageview_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per session and login state."""
    return _aggregate_session_counter(spark, data_dir, "pageview_cnt")


def calculator_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count premium quotes per session and login state."""
    return _aggregate_session_counter(spark, data_dir, "calc_cnt")


def purchase_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-up confirmation views per session and login state."""
    return _aggregate_session_counter(spark, data_dir, "purchase_cnt")


def detail_button_click_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count button clicks on detail pages per session and login state."""
    return _aggregate_session_counter(spark, data_dir, "detail_btn_click_cnt")


def detail_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail page views per session and login state."""
    return _aggregate_session_counter(spark, data_dir, "detail_view_cnt")


def counsel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consultation requests per session and login state."""
    return _aggregate_session_counter(spark, data_dir, "counsel_cnt")


def first_visit_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each session is its client's first."""
    return _select_sessions(spark, data_dir, "is_first_visit_session")


def engaged_session_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the tracker marked each session as engaged."""
    return _select_sessions(spark, data_dir, "is_engaged_session")


def landing_page_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page path per session and login state."""
    return _select_sessions(spark, data_dir, "landing_page_path")


def second_page_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page path per session and login state."""
    return _select_sessions(spark, data_dir, "second_page_path")


def last_page_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last page path per session and login state."""
    return _select_sessions(spark, data_dir, "last_page_path")


def user_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration per user and session. A mid-session login splits the session."""
    return durations.compute_durations(
        tracked_events(spark, data_dir), "user_key", "session_id"
    )


def user_total_session_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total session time per user key."""
    lifetimes_df = user.compute_user_lifetimes(user_session_duration(spark, data_dir))
    return lifetimes_df.select("user_key", "user_total_session_time")


def user_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest event timestamp per user key."""
    lifetimes_df = user.compute_user_lifetimes(user_session_duration(spark, data_dir))
    return lifetimes_df.select("user_key", "user_first_touch_timestamp")


def attach_user_session_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user row with the total session time for its key, defaulting to 0."""
    return _select_users(spark, data_dir, "user_total_session_time")


def attach_user_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user row with the earliest event timestamp for its key."""
    return _select_users(spark, data_dir, "user_first_touch_timestamp")


def user_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per user row."""
    return _select_users(spark, data_dir, "user_session_cnt")


def active_user_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the tracker ever marked each user as active; null if never reported."""
    return _select_users(spark, data_dir, "is_active_user")


def _events(spark: SparkSession, data_dir: str, *columns: ColumnOrName) -> DataFrame:
    return flat.flatten(tracked_events(spark, data_dir), *_EVENT_COLUMNS, *columns)


def _select_page_views(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    return page.page_views(tracked_events(spark, data_dir), SHOP_RULES).select(
        *_VIEW, *columns
    )


def _select_page_timeline(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    session_groups = Groups.of(
        _select_page_views(spark, data_dir, "page_location"), "session_key"
    )
    return page.with_page_sequence_columns(
        session_groups, page.PATH_SORT_COLUMNS
    ).select(*_VIEW, "page_order", column)


def _select_applications(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    mart_df = marts.funnel_mart(tracked_events(spark, data_dir), SHOP_RULES)
    return mart_df.select(*_VIEW, "page_title", column)


def _aggregate_session_counter(
    spark: SparkSession, data_dir: str, counter: str
) -> DataFrame:
    flat_df = flat.flatten(
        tracked_events(spark, data_dir), *session.GRAIN, "event_name", "page_title"
    )
    return flat_df.groupBy(*session.GRAIN).agg(*SHOP_RULES.counters(counter))


def _select_sessions(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    mart_df = session.build_session_rows(tracked_events(spark, data_dir), SHOP_RULES)
    return mart_df.select(*session.GRAIN, column)


def _select_users(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return marts.user_mart(tracked_events(spark, data_dir), SHOP_RULES).select(
        *user.GRAIN, column
    )
