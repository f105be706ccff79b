"""Test report boundary cases against hand-computed results."""

import pytest

from tests.builders import (
    APPLY,
    DETAIL,
    SIGNED,
    START,
    event,
    make_df,
    event_timestamp_at,
)
from tests.comparison import assert_same_rows, to_sorted_rows
from trailmart.presets import SHOP_RULES as RULES
from trailmart.reports import attribution, custom_metrics, navigation, signups, traffic
from trailmart.sources.dataset import metric_patterns, tracked_events

DAY = 86_400


def test_attribution_lookback_window_is_exactly_thirty_days(spark):
    events = [
        event(session=START - 30 * DAY - 1, source="too early"),
        event(session=START - 30 * DAY, source="mail"),
        event(session=START, source="ads", title=SIGNED),
        event(session=START + 1, title=SIGNED),
        event(session=START + 2, source="too late"),
    ]
    assert to_sorted_rows(
        attribution.multi_touch_attribution(make_df(spark, events), RULES)
    ) == [
        ("(not set)", 1, 0, 1, 0.5),
        ("ads", 2, 1, 1, 1.0),
        ("mail", 1, 1, 0, 0.5),
    ]


def test_closed_funnel_requires_ordered_steps_within_fourteen_days(spark):
    def make_funnel_events(client, quote_at, signup_at):
        return [
            event(client, 0, title=DETAIL),
            event(client, quote_at, "calc/run", title=DETAIL),
            event(client, 10, title=APPLY),
            event(client, signup_at, title=SIGNED),
        ]

    events = [
        *make_funnel_events("a", 0, 14 * DAY),
        *make_funnel_events("b", 10, 14 * DAY + 1),
        *make_funnel_events("c", -1, 20),
    ]
    progress = signups.funnel_ordered_progress(make_df(spark, events), RULES)
    assert to_sorted_rows(progress) == [("암보험", 3, 2, 2, 1)]


def test_counsel_conversion_requires_later_signup_within_seven_days(spark):
    requests = [event(at=at, name="counsel/chat") for at in (-1, 0, 0, 7 * DAY)]
    events = make_df(spark, [*requests, event(at=7 * DAY, title=SIGNED)])
    assert [
        row[1:]
        for row in to_sorted_rows(signups.counsel_assisted_signups(events, RULES))
    ] == [
        (1, 0, 0.0, None),
        (1, 1, 1.0, 168.0),
        (1, 0, 0.0, None),
    ]


def test_concurrent_sessions_treats_session_end_as_inclusive(spark):
    events = [
        event(client, at) for client, at in zip("aabcd", (10, 7300, 7300, 7301, 7301))
    ]
    peaks = traffic.concurrent_sessions(make_df(spark, events))
    assert [row[1:] for row in to_sorted_rows(peaks)] == [
        (1, 1, event_timestamp_at(10)),
        (3, 2, event_timestamp_at(7300)),
    ]


def test_interaction_matches_page_view_with_same_timestamp(spark):
    events = [
        event(at=0, name="calc/run"),
        event(at=5, name="calc/run"),
        event(at=5, url="/a"),
    ]
    context = navigation.event_page_context(
        make_df(spark, [*events, event(at=None)]), RULES
    )
    assert to_sorted_rows(context.select("event_order", "page_order", "page_path")) == [
        (2, None, None),
        (3, 2, "/a"),
    ]


@pytest.mark.parametrize("metrics_per_scan", [2, 7])
def test_pattern_counts_are_independent_of_metrics_per_scan(
    spark, odd_dir, metrics_per_scan
):
    tables = (tracked_events(spark, odd_dir), metric_patterns(spark, odd_dir))
    assert_same_rows(
        custom_metrics.session_pattern_counts(*tables, metrics_per_scan),
        custom_metrics.session_pattern_counts(*tables),
    )
