"""Page-level reports. `views` is the page mart, or its unordered rows from `page_views`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from trailmart.functions.aggregates import any_true, time_span
from trailmart.functions.text import like
from trailmart.functions.titles import title_hierarchy, title_segments
from trailmart.functions.urls import (
    clean_url_path,
    strip_url_query,
    url_folder,
    url_segments,
)
from trailmart.marts.page import PATH_SORT_COLUMNS, with_page_sequence_columns
from trailmart.operators.groups import Groups
from trailmart.operators.quantiles import quantile, with_ranks
from trailmart.rules import SiteRules
from trailmart.runtime import materialize


def page_catalog(views: DataFrame) -> DataFrame:
    """Build a page dimension with one row per title and path, including segments and view stats."""
    pages = views.groupBy("page_title", strip_url_query().alias("page_path")).agg(
        count("*").alias("view_cnt"), *time_span()
    )
    return pages.select(
        "page_title",
        "page_path",
        title_segments().alias("title_segments"),
        clean_url_path().alias("clean_path"),
        url_segments(clean_url_path()).alias("url_segments"),
        "view_cnt",
        "first_timestamp",
        "last_timestamp",
    )


def landing_page_report(views: DataFrame, rules: SiteRules) -> DataFrame:
    """Count sessions, bounces and sessions with a sign-up per landing page."""
    sessions = (
        views.filter("session_key IS NOT NULL")
        .groupBy("session_key")
        .agg(
            F.min(struct(*PATH_SORT_COLUMNS)).alias("landing"),
            count("*").alias("views"),
            any_true(like("page_title", rules.purchase_page)).alias("signed_up"),
        )
    )
    bounce_count = count_if(col("views") == 1)
    return sessions.groupBy(
        strip_url_query("landing.page_location").alias("page_path")
    ).agg(
        count("*").alias("session_cnt"),
        bounce_count.alias("bounce_cnt"),
        count_if("signed_up").alias("signup_session_cnt"),
        (bounce_count / count("*")).alias("bounce_rate"),
        avg("views").alias("avg_pageviews"),
    )


def page_engagement(views: DataFrame) -> DataFrame:
    """Compute views, entrances, exits and dwell time per page.

    Exits have no dwell time, so their sentinel values are excluded from the dwell time statistics.
    """
    session_views = views.filter("session_key IS NOT NULL").select(
        "session_key", *PATH_SORT_COLUMNS
    )
    ordered_views = with_page_sequence_columns(
        Groups.of(session_views, "session_key"), PATH_SORT_COLUMNS
    )
    dwell_times = ordered_views.filter("event_timestamp IS NOT NULL").select(
        strip_url_query().alias("page_path"),
        "session_key",
        (col("page_order") == 1).alias("is_entrance"),
        "is_exit",
        when(~col("is_exit"), col("page_stay_seconds")).alias("stay"),
    )
    page_groups = Groups.of(materialize(dwell_times), "page_path")
    return (
        with_ranks(page_groups, "stay")
        .rows()
        .groupBy("page_path")
        .agg(
            count("*").alias("view_cnt"),
            count_distinct("session_key").alias("session_cnt"),
            count_if("is_entrance").alias("entrance_cnt"),
            count_if("is_exit").alias("exit_cnt"),
            (count_if("is_exit") / count("*")).alias("exit_rate"),
            avg("stay").alias("avg_stay_seconds"),
            quantile("stay", 0.5).alias("median_stay_seconds"),
        )
    )


def title_hierarchy_rollup(views: DataFrame) -> DataFrame:
    """Roll up views, sessions and users at all four title depths, with the share of parent views."""
    levels = title_hierarchy()
    exploded_views = views.withColumns(levels).select(
        "session_key", "user_key", posexplode(array(*levels)).alias("offset", "node")
    )
    nodes = materialize(
        exploded_views.filter("node IS NOT NULL")
        .groupBy((col("offset") + 1).alias("depth"), "node")
        .agg(
            count("*").alias("view_cnt"),
            count_distinct("session_key").alias("session_cnt"),
            count_distinct("user_key").alias("user_cnt"),
        )
    )
    parents = nodes.selectExpr(
        "depth + 1 AS depth", "node AS parent", "view_cnt AS parent_views"
    )
    top_level_view_count = nodes.filter("depth = 1").agg(F.sum("view_cnt")).scalar()
    parent_share = col("view_cnt") / coalesce("parent_views", top_level_view_count)
    parent = expr("if(depth > 1, substring_index(node, '>', depth - 1), NULL)")
    return (
        nodes.withColumn("parent", parent)
        .join(parents, ["depth", "parent"], "left")
        .select(
            "depth",
            "node",
            "parent",
            *nodes.columns[2:],
            parent_share.alias("parent_share")
        )
    )


def url_hierarchy_rollup(views: DataFrame) -> DataFrame:
    """Roll up the traffic at and below each folder of the URL hierarchy, to any depth."""
    segments = url_segments(clean_url_path(strip_url_query()))
    folders = (
        views.select("session_key", segments.alias("segments"))
        .withColumn("depth", explode(sequence(lit(0), array_size("segments"))))
        .select(
            url_folder("segments", col("depth")).alias("node"),
            "depth",
            get("segments", "depth").alias("child"),
            "session_key",
        )
    )
    return folders.groupBy("node", "depth").agg(
        count("*").alias("view_cnt"),
        count_if(isnull("child")).alias("own_view_cnt"),
        count_distinct("child").alias("child_cnt"),
        count_distinct("session_key").alias("session_cnt"),
    )
