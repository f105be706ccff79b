"""Tests for named queries on small inputs with hand-computed results.

Each example returns the input tables and the expected rows. Time 0 is Wednesday, 1 October 2025.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from tests.builders import (
    ABSENT,
    APPLY,
    DETAIL,
    SIGNED,
    START,
    make_deliveries,
    event,
    event_timestamp_at,
    write_data_folder,
)
from tests.comparison import to_sorted_rows
from trailmart.catalog import named_queries

DAY = 86_400
TODAY = date(2025, 10, 1)
MONDAY = date(2025, 9, 29)
PRODUCT = "암보험"

EXAMPLES = {}


def example(function):
    """Register a function as the example for the query of the same name.

    The function must return the input (events or a dict of tables) and the expected rows.
    """
    EXAMPLES[function.__name__] = function
    return function


def step(number):
    return f"홈>{PRODUCT}>청약진행>{number}x"


def quote(client="a", at=0, **properties):
    return event(client, at, "calc/run", title=DETAIL, properties=properties)


@example
def daily_site_kpis():
    """A session with a login has two mart rows, but it and its duration are counted once."""
    events = [event("a", 0), event("a", 10, login="m", title=SIGNED), quote("b")]
    return [*events, event("c", session=ABSENT)], [(TODAY, 2, 2, 1, 0, 2, 1, 0, 1, 5.0)]


@example
def campaign_performance():
    """The whole session is attributed to its earliest non-null source."""
    events = [
        quote("a"),
        event("a", 1, source="mail"),
        event("a", 2, source="ads", title=SIGNED),
    ]
    events += [
        event("a", session=START + 1, source="mail"),
        event("b", name="counsel/call"),
    ]
    return events, [
        (None, None, None, 1, 1, 0, 1, 0, 0.0),
        ("mail", None, None, 2, 1, 1, 0, 1, 0.5),
    ]


@example
def acquisition_report():
    """An empty login ID is not a login, and a single-session client is not returning."""
    ad_traffic = {"traffic_source": {"source": "ads", "medium": "cpc"}}
    events = [
        event("a", 0, login=""),
        event("a", 9 * DAY, session=1, title=SIGNED, **ad_traffic),
    ]
    events += [event("b", 0, login="m", **ad_traffic), event("b", 1, session=None)]
    return events, [(MONDAY, "ads", "cpc", None, 2, 1, 1, 1)]


@example
def landing_referrer_report():
    """The referrer's port and UTM parameters in the URL fragment are ignored."""
    referral = {
        "params": [("page_referrer", "https://Search.EXAMPLE:8/x")],
        "source": "ads",
    }
    events = [
        event("a", url="/?utm_source=ads", **referral),
        event("a", 1, url="/?utm_source=x"),
    ]
    events.append(event("b", url="/#?utm_source=ads"))
    return events, [(None, None, 1, 0, 1), ("search.example", "ads", 1, 1, 0)]


@example
def audience_cube():
    """The latest age is used, and subtotal rows are distinct from null dimension values."""
    events = [
        quote("a", 0, up_age="30"),
        event("a", 1, properties={"up_age": "20"}),
        event("b"),
    ]
    by_age = [(None, None, None, 1, 0, 0, 1), ("20", None, None, 1, 1, 0, 1)]
    rows = [(level, *row) for level in (0, 1, 2, 3) for row in by_age]
    return events, rows + [
        (level, None, None, None, 2, 1, 0, 2) for level in (4, 5, 6, 7)
    ]


@example
def cohort_retention():
    """Cohort weeks run from Monday through Sunday."""
    events = [event("a"), event("a", 5 * DAY - 1), event("b"), event("b", 5 * DAY)]
    return events, [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 1, 1, 2, 0.5)]


@example
def rolling_active_clients():
    """A client drops out of the rolling windows after 7 and 28 days."""
    events = [
        event("a", is_active_user=True),
        *(event("b", n * DAY) for n in (6, 7, 28)),
    ]
    return events, [
        (TODAY, 1, 1, 1, 1.0),
        (date(2025, 10, 7), 0, 1, 1, 0.0),
        (date(2025, 10, 8), 0, 0, 1, 0.0),
        (date(2025, 10, 29), 0, 0, 0, None),
    ]


@example
def user_property_history():
    """Timestamp ties use the greatest value, and reverting to an old value adds a new version."""
    ages = [(0, "20"), (1, "20"), (2, "25"), (2, "30"), (3, None), (4, "20")]
    return [event(at=at, properties={"up_age": age}) for at, age in ages], [
        ("a", "up_age", 1, "20", event_timestamp_at(0), event_timestamp_at(2)),
        ("a", "up_age", 2, "30", event_timestamp_at(2), event_timestamp_at(4)),
        ("a", "up_age", 3, "20", event_timestamp_at(4), None),
    ]


@example
def page_catalog():
    """Empty segments are kept in titles but dropped from paths."""
    events = [event(at=at, title="a >>", url=f"https://h/x//y?{at}") for at in (1, 2)]
    return [*events, event(at=None)], [
        (None, None, None, "/", [], 1, None, None),
        (
            "a >>",
            "https://h/x//y",
            ["a ", "", ""],
            "/x//y",
            ["x", "y"],
            2,
            event_timestamp_at(1),
            event_timestamp_at(2),
        ),
    ]


@example
def landing_page_report():
    """A session with one page view is a bounce even if it has interaction events."""
    events = [
        event("a", url="/"),
        quote("a", 1),
        event("b", url="/"),
        event("b", 1, title=SIGNED),
    ]
    return events, [("/", 2, 1, 1, 0.5, 1.5)]


@example
def page_engagement():
    """A measured dwell time of zero is included, but the sentinel values 0 and -1 are not."""
    events = [event("a", 0, url="/x"), event("a", 0, url="/x"), event("a", 8, url="/y")]
    return [*events, event("b", url="/x")], [
        ("/x", 3, 2, 2, 1, 1 / 3, 4.0, 4.0),
        ("/y", 1, 1, 0, 1, 1.0, None, None),
    ]


@example
def title_hierarchy_rollup():
    """The fourth level holds all remaining title segments."""
    return [event("a", title="a > b>c>d>e"), event(None, title="a"), event("b")], [
        (1, "a", None, 2, 1, 1, 1.0),
        (2, "a>b", "a", 1, 1, 1, 0.5),
        (3, "a>b>c", "a>b", 1, 1, 1, 1.0),
        (4, "a>b>c>d>e", "a>b>c", 1, 1, 1, 1.0),
    ]


@example
def url_hierarchy_rollup():
    """Hosts and extra slashes are ignored, and a view without a URL maps to the root."""
    events = [event("a", url="https://h/x//y/"), event("a", url="/x"), event("b")]
    return events, [
        ("/", 0, 3, 1, 1, 2),
        ("/x", 1, 2, 1, 1, 1),
        ("/x/y", 2, 1, 1, 0, 1),
    ]


@example
def top_journeys():
    """Ties are broken by path, and only the top ten journeys are returned."""
    events = [event(path, url=f"/{path}") for path in "abcdefghijk"]
    tied_rows = [
        (TODAY, n, f"/{p}", None, f"/{p}", 1, 0) for n, p in enumerate("abcdefghi", 2)
    ]
    top_row = (TODAY, 1, "/k", None, "/k", 2, 1)
    return [*events, event("z", url="/k", title=SIGNED)], [top_row, *tied_rows]


@example
def detail_button_rates():
    """The click rate can exceed 1 and is null when there are no views."""
    click = {"name": "detail/button", "params": [("ep_button_Text", " Go")]}
    events = [
        event(title=DETAIL),
        event(title=DETAIL, **click),
        event(None, title=DETAIL, **click),
    ]
    return [*events, event(title="홈> x >상세", **click)], [
        ("x", None, " Go", 1, 1, 0, None),
        (PRODUCT, None, " Go", 2, 1, 1, 2.0),
    ]


@example
def product_co_views():
    """Repeated views of a product by the same client are counted once."""
    views = zip("aaabcd", "xxyxzz")
    return [event(c, title=f"홈>{p}>상세") for c, p in views], [
        ("x", "y", 1, 2, 1, 2.0)
    ]


@example
def plan_design_mix():
    """An empty string is a value, and quotes without the option are excluded from its shares."""
    events = [
        quote(c, ep_insu_Period=p)
        for c, p in zip("aabcd", ["10", "10", "10", "", None])
    ]
    return events, [
        (PRODUCT, "insu_period", "", 1, 1, 0.25),
        (PRODUCT, "insu_period", "10", 3, 2, 0.75),
    ]


@example
def product_finder_outcomes():
    """Only events at or after the first use of the product finder are counted."""
    events = [
        event("a", 0, title="홈>x>상세"),
        event("a", 1, title=DETAIL),
        event("b", title=SIGNED),
    ]
    events += [quote(client, 1, ep_findprod_Age="30") for client in "ab"]
    events += [event("a", 2, title=SIGNED, properties={"ep_findprod_Age": "20"})]
    return events, [("30", None, None, 1, 0), ("30", None, PRODUCT, 1, 1)]


@example
def funnel_step_conversion():
    """Steps are compared numerically: 01 equals 1, and 10 sorts after 2."""
    views = zip("abaabcd", ["1.1", "01.1", "2.1", "10.1", "10.1", "10.1", "0.1"])
    return [event(client, title=step(number)) for client, number in views], [
        (PRODUCT, 1, 1, 2, 2, None, 1.0),
        (PRODUCT, 2, 1, 1, 1, 0.5, 0.5),
        (PRODUCT, 10, 1, 3, 3, 3.0, 1.5),
    ]


@example
def funnel_step_moves():
    """A duplicate row is not counted as a page reload."""
    views = [(0, "1.1"), (0, "1.1"), (10, "2.1"), (11, "1.1"), (13, "1.1"), (33, "2.1")]
    return [event(at=at, title=step(number)) for at, number in views], [
        (PRODUCT, 1, 1, 1, 1, "same", 1, 2.0, 2.0),
        (PRODUCT, 1, 1, 2, 1, "forward", 2, 15.0, 19.0),
        (PRODUCT, 2, 1, 1, 1, "back", 1, 1.0, 1.0),
    ]


@example
def application_error_impact():
    """Two attempts with errors complete at half the error-free rate, costing one sign-up."""
    events = [
        event("a", title=APPLY),
        *(event(c, name="form/error", title=APPLY) for c in "bc"),
    ]
    events += [event(client, 9, title=SIGNED) for client in "ab"]
    return events, [("1", "1", 3, 2, 0.5, 1.0, 1.0), ("5", "1", 2, 0, None, 1.0, None)]


@example
def site_search_terms():
    """Paginating through results counts as a single search."""
    urls = ["/s?q=x", "/s?q=x&page=2", "/s?q=y", "/found"]
    events = [
        *(event("a", at, url=url) for at, url in enumerate(urls)),
        event("b", url="/s?q=y"),
    ]
    return events, [("x", 1, 1, 1, 0, 0.0), ("y", 2, 2, 0, 1, 0.5)]


@example
def abandoned_applications():
    """An earlier sign-up does not complete an application; one viewed at the cutoff is active."""
    events = [
        event("a", 0, title=SIGNED, login="m"),
        event("a", 5, title=APPLY, session=1),
    ]
    events += [
        event("b", title=APPLY),
        event("b", title=SIGNED),
        event("c", 25 * DAY, title=APPLY),
    ]
    return events, [("a", PRODUCT, event_timestamp_at(5), "1", "1", "약관", "m", 2)]


@example
def time_to_signup():
    """Only events at or before the first sign-up are counted."""
    events = [event(at=1, title=DETAIL, session=1), quote(at=9), quote(at=10)]
    events += [event(at=at, title=SIGNED) for at in (9, 20)]
    return events, [
        ("a", PRODUCT, event_timestamp_at(9), event_timestamp_at(1), 8.0, 2, 1)
    ]


@example
def quote_before_signup():
    """All options come from the latest quote; nulls are not filled from earlier quotes."""
    events = [
        quote(at=1, ep_insu_Period="10"),
        quote(at=2, ep_insu_GrtAmount="5,000"),
        quote(at=3),
    ]
    return [*events, *(event(at=at, title=SIGNED) for at in (0, 2, 2))], [
        ("a", PRODUCT, event_timestamp_at(0), None, None, None, None, None),
        (
            "a",
            PRODUCT,
            event_timestamp_at(2),
            event_timestamp_at(2),
            None,
            None,
            "5,000",
            5000,
        ),
    ]


@example
def signup_rate_drivers():
    """The sign-up rate rises from 1/2 to 3/4, so each dimension's effects sum to 1/4."""
    period_boundary = 12 * DAY
    events = [
        event("a", period_boundary - 1, source="x"),
        event("a", period_boundary, title=SIGNED),
    ]
    events += [event("b", source="x"), event("c", period_boundary, source="y")]
    events += [
        event(c, period_boundary, source=s, title=SIGNED) for c, s in zip("def", "xxy")
    ]
    null_dimensions = ("campaign_name", "medium", "operating_system", "platform")
    return events, [
        *((dimension, None, 2, 4, 1, 3, 0.0, 0.25) for dimension in null_dimensions),
        ("source", "x", 2, 2, 1, 2, -0.375, 0.375),
        ("source", "y", 0, 2, 0, 1, 0.25, 0.0),
    ]


@example
def session_pattern_counts():
    """An escaped underscore matches literally, and a null string never matches a pattern."""
    patterns = [
        {"metric": "all"},
        {"metric": "literal", "name_pattern": r"a\_b"},
        {"metric": "titled", "name_pattern": "a_b", "title_pattern": "%"},
    ]
    events = [
        event(None, 1, "a_b"),
        event(None, 2, "a\nb", title=""),
        event(None, None, None),
    ]
    return {"tracked_events": events, "metric_patterns": patterns}, [
        (None, "all", 3, event_timestamp_at(1)),
        (None, "literal", 1, event_timestamp_at(1)),
        (None, "titled", 1, event_timestamp_at(2)),
    ]


def planned(key):
    return {
        "attribute_name": key,
        "bag": "event_params",
        "bag_key": key,
        "slot": "string_value",
    }


@example
def attribute_coverage():
    """Only the first entry for each key in an event is evaluated."""
    param_lists = [[("k", "")], [("k", 7), ("k", "late")], [("k", None)], [("K", "x")]]
    tables = {
        "tracked_events": [event(params=params) for params in param_lists],
        "attribute_plan": [planned("k"), planned("never")],
    }
    return tables, [("k", 3, 1, 1, 1, 1, 0.25), ("never", 0, 0, 0, 0, 0, 0.0)]


@example
def bag_key_profile():
    """All entries are counted, and the tracking plan is matched on both bag and key."""
    row = event(
        session=ABSENT, params=[("k", "한😀"), ("k", 1)], properties={"k": None}
    )
    return {"tracked_events": [row], "attribute_plan": [planned("k")]}, [
        ("page_view", "event_params", "k", 2, 1, 1, 2, True),
        ("page_view", "user_properties", "k", 1, 0, 0, None, False),
    ]


@example
def mart_link_audit():
    """A login causes fan-out in session joins, and a funnel click has no matching page row."""
    events = [
        event("a", 0, title=APPLY),
        event("a", 1, "form/next", title=APPLY, login="m"),
    ]
    return [*events, event("b", session=ABSENT), event(None)], [
        ("event_to_session", 4, 1, 0, 2, 5),
        ("funnel_to_page", 2, 0, 1, 0, 1),
        ("funnel_to_user", 2, 0, 0, 0, 2),
        ("page_to_session", 3, 1, 0, 1, 3),
        ("session_to_user", 4, 1, 1, 0, 2),
    ]


@example
def daily_event_anomalies():
    """The baseline requires seven days of history and skips days with no events."""
    counts = {0: 1, 1: 1, 2: 1, 3: 2, 4: 3, 5: 3, 6: 3}
    events = [
        event(at=n * DAY)
        for n, count in (counts | {20: 5}).items()
        for _ in range(count)
    ]
    rows = [
        ("page_view", TODAY + timedelta(n), c, None, None, None)
        for n, c in counts.items()
    ]
    return events, [*rows, ("page_view", date(2025, 10, 21), 5, 2.0, 1.0, 3.0)]


@example
def page_signup_probability():
    """If reload and sign-up are equally likely, only 15 consecutive reloads fail to convert."""
    events = [event(at=at, url="/x") for at in (0, 1)]
    events += [event(at=2, url="/done", title=SIGNED), event(at=3, url="/after")]
    return [*events, event("b", url="/y")], [("/x", 2, 1 - 0.5**15), ("/y", 1, 0.0)]


@example
def plan_option_itemsets():
    """An itemset needs two quotes, and the support denominator includes quotes without options."""
    two_option_quote = quote(ep_insu_Period="10", ep_insu_SmokeYN="N")
    return [
        two_option_quote,
        two_option_quote,
        quote(ep_insu_Period="10", ep_insu_SmokeYN="Y"),
        quote(),
    ], [
        (["insu_period=10", "insu_smoke_yn=N"], 2, 0.5),
        (["insu_period=10"], 3, 0.75),
        (["insu_smoke_yn=N"], 2, 0.5),
    ]


@example
def user_mart_changes():
    """Duplicate deliveries are ignored, and an empty login ID gets its own row."""
    existing_events = [event("a"), event("b")]
    feed = make_deliveries(
        [event("b"), *[event("a", 2.5, title=SIGNED)] * 2, event("c", login="")]
    )
    return {"tracked_events": existing_events, "event_feed": feed}, [
        ("a", None, None, "update", 1, 0, 1, 2.5),
        ("c", "", None, "insert", 1, 1, 0, 0.0),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected example, keyed by query name.

    The queries run concurrently because a single small job leaves most cores idle.
    """

    def run_example(name, data_dir):
        inputs, _ = EXAMPLES[name]()
        tables = inputs if isinstance(inputs, dict) else {"tracked_events": inputs}
        return to_sorted_rows(
            named_queries()[name](spark, write_data_folder(data_dir, **tables))
        )

    items = (item for item in request.session.items if item.module is request.module)
    names = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    _, expected = EXAMPLES[name]()
    assert results[name].result() == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
