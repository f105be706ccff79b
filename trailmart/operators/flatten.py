"""Flatten nested events into named attribute columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, posexplode

from trailmart.functions import bags, keys
from trailmart.functions.text import ColumnOrName
from trailmart.functions.titles import funnel_product
from trailmart.functions.urls import has_path, strip_url_query
from trailmart.rules import is_page_view
from trailmart.runtime import materialize

# Attribute name -> event parameter or user property key sent by the site.
INTEGER_PARAMS = {
    "session_id": "ga_session_id",
    "session_number": "ga_session_number",
}
STRING_PARAMS = {
    "page_title": "page_title",
    "page_location": "page_location",
    "page_referrer": "page_referrer",
    "session_engaged": "session_engaged",
    "event_label": "ep_event_Label",
    "event_button_text": "ep_button_Text",
}
PROFILE_PROPERTIES = {
    "mid": "up_mid",
    "platform_channel": "up_platform_Channel",
    "age": "up_age",
    "gender": "up_gender",
}
FINDER_PROPERTIES = {
    "tab_status": "ep_tab_Status",
    "findprod_age": "ep_findprod_Age",
    "findprod_gender": "ep_findprod_Gender",
    "findprod_persInfo_yn": "ep_findprod_PersInfoYN",
}
PLAN_OPTIONS = {
    "insu_cvrg_combine": "ep_insu_CvrgCombine",
    "insu_grt_amount": "ep_insu_GrtAmount",
    "insu_period": "ep_insu_Period",
    "insu_pay_period": "ep_insu_PayPeriod",
    "insu_smoke_yn": "ep_insu_SmokeYN",
    "insu_health_cust_dscnt": "ep_insu_HealthCustDscnt",
    "insu_maturity_amount": "ep_insu_MaturityAmount",
    "insu_discnt_apply": "ep_insu_DiscountApply",
    "insu_prod_type": "ep_insu_prodType",
}
_USER_PROPERTIES = {**PROFILE_PROPERTIES, **FINDER_PROPERTIES, **PLAN_OPTIONS}

# Attribute name -> field path in the export schema.
FIRST_TOUCH_FIELDS = {
    "first_source": "traffic_source.source",
    "first_medium": "traffic_source.medium",
    "first_campaign": "traffic_source.name",
}
LAST_CLICK_FIELDS = {
    "session_source": "session_traffic_source_last_click.manual_campaign.source",
    "session_medium": "session_traffic_source_last_click.manual_campaign.medium",
    "session_campaign": "session_traffic_source_last_click.manual_campaign.campaign_name",
    "session_term": "session_traffic_source_last_click.manual_campaign.term",
    "session_content": "session_traffic_source_last_click.manual_campaign.content",
}
_FIELD_PATHS = {
    "client_id": "user_pseudo_id",
    "operating_system": "device.operating_system",
    **FIRST_TOUCH_FIELDS,
    **LAST_CLICK_FIELDS,
}

SESSION_KEYS = ("client_id", "session_id")
CLIENT_PRODUCT_KEYS = ("client_id", "insurance_name")

# Marker column for a DataFrame whose attributes are already flattened.
_DECODED_MARKER = "_decoded"


def get_attribute(name: str, strict: bool = False) -> Column:
    """Return the expression for a named event attribute. Unknown names resolve to plain columns."""
    if name in INTEGER_PARAMS:
        return bags.event_param_int(INTEGER_PARAMS[name], strict)
    if name in STRING_PARAMS:
        return bags.event_param_string(STRING_PARAMS[name], strict)
    if name in _USER_PROPERTIES:
        return bags.user_property(_USER_PROPERTIES[name], strict)
    match name:
        case "user_key":
            return keys.user_key("user_pseudo_id")
        case "session_key":
            return keys.session_key(
                "user_pseudo_id", get_attribute("session_id", strict)
            )
        case "in_session":
            # True whenever the session ID key is present, even if its value is null.
            return bags.has_entry("event_params", INTEGER_PARAMS["session_id"])
    return col(_FIELD_PATHS.get(name, name))


def flatten(
    events: DataFrame, *columns: ColumnOrName, strict: bool = False
) -> DataFrame:
    """Select the named attributes, one row per event. Column arguments pass through unchanged."""
    if _DECODED_MARKER in events.columns:
        return events.select(*columns)
    return events.select(
        [
            get_attribute(c, strict).alias(c) if isinstance(c, str) else c
            for c in columns
        ]
    )


def materialize_attributes(
    events: DataFrame, names: Iterable[str], strict: bool = False
) -> DataFrame:
    """Materialize the named attributes as a flat table that `flatten` accepts in place of events.

    Callers that read the attributes repeatedly then scan the nested source only once, and can count
    keys from a single narrow column. Events that are already decoded are returned unchanged.
    """
    if _DECODED_MARKER in events.columns:
        return events
    flattened = materialize(_flatten_by_bag(events, list(dict.fromkeys(names)), strict))
    return flattened.withColumn(_DECODED_MARKER, lit(True))


def prevent_filter_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Add a pushdown barrier so that downstream filters do not re-evaluate a computed column.

    Spark inlines a column's expression into every filter that references it. For a key-value
    lookup, that multiplies the scan cost and can make the generated code too large for the JVM to
    compile. Filters on a generator's output are not pushed down, even for a single-element explode.
    """
    return df.withColumn(column, explode(array(column)))


def client_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the flattened events that have a non-null client ID and timestamp.

    The result contains client_id, event_timestamp, event_name and page_title, plus `columns`.
    """
    flattened = flatten(
        events, "client_id", "event_timestamp", "event_name", "page_title", *columns
    )
    return flattened.filter("client_id IS NOT NULL AND event_timestamp IS NOT NULL")


def session_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the client events that have a non-null `session_id`."""
    flattened = prevent_filter_pushdown(
        client_events(events, "session_id", *columns), "session_id"
    )
    return flattened.filter("session_id IS NOT NULL")


def select_product_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the client events on product pages, adding the product as `insurance_name`."""
    return filter_product_pages(client_events(events, *columns))


def filter_product_pages(df: DataFrame) -> DataFrame:
    """Keep flattened rows whose `page_title` contains a product, and add it as `insurance_name`."""
    with_product = prevent_filter_pushdown(df, "page_title").withColumn(
        "insurance_name", funnel_product()
    )
    return prevent_filter_pushdown(with_product, "insurance_name").filter(
        "insurance_name != ''"
    )


def select_path_views(events: DataFrame) -> DataFrame:
    """Return the session page views whose `page_location` has a path, adding `page_path`."""
    views = session_events(events.filter(is_page_view()), "page_location")
    views_with_path = prevent_filter_pushdown(views, "page_location").filter(has_path())
    return views_with_path.withColumn("page_path", strip_url_query())


def with_attribute_columns(
    events: DataFrame, mapping: Mapping[str, tuple[str, str, str]], strict: bool = False
) -> DataFrame:
    """Add a column per `name: (bag, key, value_field)` entry, in one projection with no shuffle."""
    return events.withColumns(
        {name: bags.bag_value(*lookup, strict) for name, lookup in mapping.items()}
    )


def unnest_event_params(events: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per parameter matching `key`, with `columns`, its position and its values."""
    entries = events.filter(bags.has_entry("event_params", key)).select(
        *columns, posexplode("event_params").alias("offset", "entry")
    )
    return entries.filter(col("entry.key") == key).select(
        *columns,
        (col("offset") + 1).alias("entry_position"),
        "entry.value.string_value",
        "entry.value.int_value",
    )


def _flatten_by_bag(events: DataFrame, names: Sequence[str], strict: bool) -> DataFrame:
    # Looking up event parameters and user properties in one projection generates a method too large
    # for the JVM to compile. `prevent_filter_pushdown` starts a second method within the same scan.
    properties = {
        name: get_attribute(name, strict) for name in names if name in _USER_PROPERTIES
    }
    if properties:
        events = prevent_filter_pushdown(
            events.withColumns(properties), next(iter(properties))
        )
    return flatten(
        events, *(col(n) if n in properties else n for n in names), strict=strict
    )
