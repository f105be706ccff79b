"""Product reports: button click rates, co-views, quoted plan options and product finder outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from trailmart.functions.aggregates import earliest_value, any_true
from trailmart.functions.text import null_if_empty
from trailmart.functions.titles import funnel_product
from trailmart.operators.flatten import (
    PLAN_OPTIONS,
    SESSION_KEYS,
    flatten,
    filter_product_pages,
    session_events,
)
from trailmart.operators.groups import Groups, with_group_share
from trailmart.rules import SiteRules
from trailmart.runtime import materialize


def detail_button_rates(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Compute clicks per detail page view for each product and button."""
    button_keys = ("event_label", "event_button_text")
    product_events = filter_product_pages(
        flatten(events, *button_keys, "client_id", "event_name", "page_title")
    )
    click_counts = (
        product_events.filter(rules.is_detail_click())
        .groupBy("insurance_name", *button_keys)
        .agg(
            count("*").alias("click_cnt"),
            count_distinct("client_id").alias("client_cnt"),
        )
    )
    view_counts = (
        product_events.filter(rules.is_detail_view())
        .groupBy("insurance_name")
        .agg(count("*").alias("detail_view_cnt"))
    )
    button_stats = click_counts.join(view_counts, "insurance_name", "left").fillna(0)
    return button_stats.withColumn(
        "click_rate", try_divide("click_cnt", "detail_view_cnt")
    )


def collect_viewed_products(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Collect each client's viewed `products` into a sorted array, bounded by the catalog size."""
    return (
        filter_product_pages(flatten(events, "client_id", "event_name", "page_title"))
        .filter(rules.is_detail_view() & isnotnull("client_id"))
        .groupBy("client_id")
        .agg(sort_array(collect_set("insurance_name")).alias("products"))
    )


def count_product_sets(viewed_products: DataFrame) -> DataFrame:
    """Count the `clients` for each distinct `products` array from `collect_viewed_products`."""
    return materialize(
        viewed_products.groupBy("products").agg(count("*").alias("clients"))
    )


def count_product_pairs(product_sets: DataFrame) -> DataFrame:
    """Count the clients that viewed both products of each pair.

    Pairs are generated once per distinct product set rather than once per client.
    """
    exploded_products = product_sets.select(
        "*", posexplode("products").alias("offset", "product_a")
    )
    remaining_products = F.slice("products", col("offset") + 2, array_size("products"))
    return (
        exploded_products.select(
            "product_a", explode(remaining_products).alias("product_b"), "clients"
        )
        .groupBy("product_a", "product_b")
        .agg(F.sum("clients").alias("both_cnt"))
    )


def product_co_views(viewed_products: DataFrame) -> DataFrame:
    """Compute co-view counts and lift for each product pair from `collect_viewed_products`."""
    product_sets = count_product_sets(viewed_products)
    product_client_counts = (
        product_sets.select(explode("products").alias("product_a"), "clients")
        .groupBy("product_a")
        .agg(F.sum("clients").alias("a_cnt"))
    )
    total_clients = product_sets.agg(F.sum("clients")).scalar()
    lift = (col("both_cnt") / col("a_cnt")) * (total_clients / col("b_cnt"))
    return (
        count_product_pairs(product_sets)
        .join(product_client_counts, "product_a")
        .join(product_client_counts.toDF("product_b", "b_cnt"), "product_b")
        .select(
            "product_a", "product_b", "both_cnt", "a_cnt", "b_cnt", lift.alias("lift")
        )
    )


def plan_design_mix(reported_events: DataFrame, rules: SiteRules) -> DataFrame:
    """Compute the distribution of plan options chosen in quotes, per product.

    `reported_events` has the event mart's columns.
    """
    selected_options = (
        filter_product_pages(reported_events.filter(rules.is_quote()))
        .unpivot(
            ["insurance_name", "user_key"],
            list(PLAN_OPTIONS),
            "option_name",
            "option_value",
        )
        .filter("option_value IS NOT NULL")
    )
    option_counts = selected_options.groupBy(
        "insurance_name", "option_name", "option_value"
    ).agg(count("*").alias("quote_cnt"), count_distinct("user_key").alias("user_cnt"))
    return with_group_share(
        option_counts, ["insurance_name", "option_name"], "quote_cnt", "option_share"
    )


def product_finder_outcomes(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Count sessions and sign-ups by the age and gender entered in the finder and next product viewed."""
    finder_columns = ("findprod_age", "findprod_gender")
    tagged_events = session_events(events, *finder_columns).select(
        *SESSION_KEYS,
        "event_timestamp",
        when(
            isnotnull("findprod_age"), struct("event_timestamp", *finder_columns)
        ).alias("use"),
        when(rules.is_detail_view(), null_if_empty(funnel_product())).alias("opened"),
        rules.is_signup().alias("is_signup"),
    )
    relevant_events = tagged_events.filter(
        "use IS NOT NULL OR opened IS NOT NULL OR is_signup"
    )
    sessions = (
        Groups.of(materialize(relevant_events), *SESSION_KEYS)
        .with_totals(first_use=F.min("use"))
        .rows()
        .filter("event_timestamp >= first_use.event_timestamp")
        .groupBy(
            *SESSION_KEYS,
            *(col(f"first_use.{name}").alias(name) for name in finder_columns),
        )
        .agg(
            earliest_value("opened").alias("insurance_name"),
            any_true("is_signup").alias("signed_up"),
        )
    )
    return sessions.groupBy(*finder_columns, "insurance_name").agg(
        count("*").alias("session_cnt"),
        count_if("signed_up").alias("signup_session_cnt"),
    )
