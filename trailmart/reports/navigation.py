"""Navigation reports: page sequences, transitions, site search and user journeys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from trailmart.functions.keys import page_key
from trailmart.functions.text import ColumnOrName
from trailmart.functions.times import seconds_between
from trailmart.functions.urls import search_term, strip_url_query
from trailmart.marts.page import PATH_SORT_COLUMNS
from trailmart.operators.flatten import (
    SESSION_KEYS,
    flatten,
    select_path_views,
    session_events,
)
from trailmart.operators.groups import Groups, with_group_share
from trailmart.operators.measures import (
    lead_value,
    last_non_null,
    row_position,
    running_sum,
)
from trailmart.rules import SiteRules, is_page_view


def group_views_by_session(events: DataFrame, *columns: ColumnOrName) -> Groups:
    """Group `select_path_views` rows by session, keeping timestamp, URL and any extra `columns`."""
    views = select_path_views(events).select(
        *SESSION_KEYS, *PATH_SORT_COLUMNS, *columns
    )
    return Groups.of(
        views, *SESSION_KEYS, sized_by=session_events(events.filter(is_page_view()))
    )


def build_page_transitions(events: DataFrame) -> DataFrame:
    """Return each page view that has a path, with its `path_position` and the session's next view.

    The next view is given as `next_path` and `next_timestamp`, both null at the session's end.
    """
    ordered_views = group_views_by_session(events).with_sequence(
        PATH_SORT_COLUMNS,
        path_position=row_position(),
        next_view=lead_value(struct(*PATH_SORT_COLUMNS)),
    )
    return ordered_views.rows().select(
        *SESSION_KEYS,
        "path_position",
        "event_timestamp",
        strip_url_query().alias("page_path"),
        strip_url_query("next_view.page_location").alias("next_path"),
        col("next_view.event_timestamp").alias("next_timestamp"),
    )


def session_page_sequence(events: DataFrame) -> DataFrame:
    """Collect each session's page paths into an array ordered by time.

    The array must fit in a single row. Use `build_page_transitions` for sessions of any length.
    """
    sorted_views = sort_array(collect_list(struct(*PATH_SORT_COLUMNS, "page_path")))
    sessions = (
        select_path_views(events)
        .groupBy(*SESSION_KEYS)
        .agg(sorted_views["page_path"].alias("paths"))
    )
    return sessions.select(
        "*",
        array_size("paths").cast("long").alias("path_cnt"),
        array_size(array_distinct("paths")).cast("long").alias("distinct_path_cnt"),
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Count page-to-page transitions. A null `from_path` is an entrance, a null `to_path` an exit."""
    outgoing = struct(
        col("page_path").alias("from_path"), col("next_path").alias("to_path")
    )
    entrance = struct(lit(None).alias("from_path"), col("page_path").alias("to_path"))
    is_first = col("path_position") == 1
    transitions = when(is_first, array(entrance, outgoing)).otherwise(array(outgoing))
    transition_counts = (
        build_page_transitions(events)
        .select(*SESSION_KEYS, inline(transitions))
        .groupBy("from_path", "to_path")
        .agg(
            count("*").alias("move_cnt"),
            count_distinct(*SESSION_KEYS).alias("session_cnt"),
        )
    )
    return with_group_share(transition_counts, ["from_path"], "move_cnt", "move_share")


def site_search_terms(events: DataFrame, query_param: str = "q") -> DataFrame:
    """Count searches, refinements and exits for each site search term.

    Consecutive views with the same term count as one search. A search is successful if a
    non-search page follows it.
    """
    views = group_views_by_session(
        events, search_term("page_location", query_param).alias("search_term")
    )
    ordered_views = views.with_sequence(
        PATH_SORT_COLUMNS, after=lead_value(struct("search_term"))
    )
    refinement_count = count("after.search_term")
    exit_count = count_if(isnull("after"))
    return (
        ordered_views.rows()
        .filter("search_term IS NOT NULL AND NOT after.search_term <=> search_term")
        .groupBy("search_term")
        .agg(
            count("*").alias("search_cnt"),
            count_distinct(*SESSION_KEYS).alias("session_cnt"),
            refinement_count.alias("refined_cnt"),
            exit_count.alias("exit_cnt"),
            (1 - (refinement_count + exit_count) / count("*")).alias("success_rate"),
        )
    )


def top_journeys(session_mart: DataFrame, per_day: int = 10) -> DataFrame:
    """Return each day's most common combinations of landing, second and last page."""
    journey_keys = ("landing_page_path", "second_page_path", "last_page_path")
    journey_counts = (
        session_mart.dropna(
            subset=["session_key", "session_start_date", "landing_page_path"]
        )
        .groupBy("session_start_date", *journey_keys)
        .agg(
            count("*").alias("journey_cnt"),
            F.sum("session_purchase_cnt").alias("purchase_cnt"),
        )
    )
    # Spark also applies the rank limit before the shuffle, so a high-volume day does not cause skew.
    rank_window = Window.partitionBy("session_start_date").orderBy(
        desc("journey_cnt"), *journey_keys
    )
    return journey_counts.select(
        "session_start_date",
        row_number().over(rank_window).alias("journey_rank"),
        *journey_keys,
        "journey_cnt",
        "purchase_cnt",
    ).filter(col("journey_rank") <= per_day)


def event_page_context(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Enrich each interaction with its session's latest page view as of the event timestamp.

    `event_order` and `page_order` match those of the event and page marts.
    """
    view_columns = (*PATH_SORT_COLUMNS, "page_title")
    is_view = is_page_view()
    flat_events = flatten(
        events.filter(rules.is_reported() | is_view),
        "session_key",
        "event_name",
        *view_columns,
    )
    timeline = flat_events.filter("session_key IS NOT NULL").select(
        "session_key",
        "event_name",
        "event_timestamp",
        when(is_view, struct(*view_columns)).alias("view"),
    )
    enriched_events = (
        Groups.of(timeline, "session_key")
        .with_sequence(
            ["event_timestamp", "event_name"],
            event_order=running_sum(rules.is_reported().cast("int")),
        )
        .with_sequence(
            ["event_timestamp", ~is_view, "view"],
            views_so_far=running_sum(is_view.cast("int")),
            page=last_non_null(when(isnotnull("event_timestamp"), col("view"))),
        )
    )
    interactions = enriched_events.rows().filter(
        ~is_view & isnotnull("event_timestamp")
    )
    return interactions.select(
        "session_key",
        "event_order",
        "event_name",
        "event_timestamp",
        when(isnotnull("page"), col("views_so_far")).alias("page_order"),
        page_key("page.page_title", "page.event_timestamp").alias("page_key"),
        strip_url_query("page.page_location").alias("page_path"),
        seconds_between("page.event_timestamp", "event_timestamp").alias(
            "seconds_since_view"
        ),
    )
