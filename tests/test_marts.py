"""Test mart output against hand-computed rows and check the physical query plans."""

import re
from dataclasses import replace
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import unix_micros

from tests.builders import (
    ABSENT,
    APPLY,
    DETAIL,
    SIGNED,
    START,
    event,
    make_df,
    event_timestamp_at,
)
from tests.comparison import assert_same_rows, to_sorted_rows
from trailmart import (
    SiteRules,
    event_mart,
    funnel_mart,
    page_mart,
    session_mart,
    user_mart,
)
from trailmart.presets import BUILD_DATE
from trailmart.presets import SHOP_RULES as RULES
from trailmart.sources.dataset import tracked_events

# Client a logs in mid-session, b has events with and without a session id, c has only the latter.
VISITS = [
    event("a", 0, "session_start"),
    event("a", 1, url="/one"),
    event("a", 11.5, login="m", url="/two"),
    event("a", 20, login="m", url="/three?x"),
    event("a", 30, "calc/run", login="m"),
    event("b", 40, "scroll", session=ABSENT),
    event("b", 45, "scroll", session=ABSENT),
    event("b", 50, url="/only"),
    event("c", 60, "scroll", session=ABSENT),
    event(None, 70, "scroll"),
]


def build(mart, spark, events, *columns, rules=RULES):
    return to_sorted_rows(mart(make_df(spark, events), rules).select(*columns))


def test_event_mart_numbers_events_after_filtering(spark):
    events = [
        *VISITS,
        event("b", 51, "click/cta"),
        event("b", 52, "click"),
        event("b", 53, None),
    ]
    assert build(
        event_mart, spark, events, "user_key", "event_order", "event_name_1depth"
    ) == [
        ("a", 1, "page_view"),
        ("am", 2, "page_view"),
        ("am", 3, "page_view"),
        ("am", 4, "calc"),
        ("b", 1, "page_view"),
        ("b", 2, "click"),
    ]


def test_page_mart_flags_single_and_last_views(spark):
    columns = (
        "page_order",
        "page_path",
        "page_stay_seconds",
        "is_landing_page",
        "is_last_page",
    )
    assert build(page_mart, spark, VISITS, *columns) == [
        (1, "/one", 10.5, "Y", "N"),
        (1, "/only", 0.0, "Y", "N"),
        (2, "/two", 8.5, "N", "N"),
        (3, "/three", -1.0, "N", "Y"),
    ]


def test_page_mart_sorts_null_timestamps_first_and_breaks_ties_by_url(spark):
    events = [event(at=5, url="/b"), event(at=5, url="/a"), event(at=None, url="/z")]
    assert build(
        page_mart, spark, events, "page_order", "page_path", "page_stay_seconds"
    ) == [
        (1, "/z", None),
        (2, "/a", 0.0),
        (3, "/b", -1.0),
    ]


def test_session_mart_splits_on_login_but_keeps_full_duration(spark):
    page_columns = ("landing_page_path", "second_page_path", "last_page_path")
    columns = (
        "session_key",
        "user_key",
        "session_event_cnt",
        "session_session_time",
        *page_columns,
    )
    assert build(session_mart, spark, VISITS, *columns, "session_start_time") == [
        (None, None, 1, None, None, None, None, "00:00:00"),
        (f"a{START}", "a", 2, 30.0, "/one", None, "/one", "00:00:00"),
        (f"a{START}", "am", 3, 30.0, "/two", "/three", "/three", "00:00:00"),
        ("b", "b", 2, 5.0, None, None, None, None),
        (f"b{START}", "b", 1, 0.0, "/only", None, "/only", "00:00:00"),
        ("c", "c", 1, 0.0, None, None, None, None),
    ]


def test_session_mart_counters_and_flags(spark):
    events = [
        event(
            at=0,
            title=DETAIL,
            params=[("ga_session_number", 1), ("session_engaged", "1")],
        ),
        event(at=1, name="detail/button/more", title=DETAIL, source="first"),
        event(at=2, name="detail/button/more", title=APPLY, source="a later one"),
        event(
            at=3,
            name="counsel/chat",
            title=SIGNED,
            params=[("session_engaged", "true")],
        ),
        event(at=4, title=SIGNED),
        event(at=4, title=SIGNED),
    ]
    row = session_mart(make_df(spark, events), RULES).first()
    assert (row.session_detail_view_cnt, row.session_detail_btn_click_cnt) == (1, 1)
    assert (
        row.session_calc_cnt,
        row.session_counsel_cnt,
        row.session_purchase_cnt,
    ) == (0, 1, 2)
    assert (row.is_first_visit_session, row.is_engaged_session, row.is_login_yn) == (
        "Y",
        "N",
        "N",
    )
    assert (row.traffic_source, row.landing_page_path) == ("first", None)


def test_user_mart_counts_session_events_but_uses_all_events_for_timing(spark):
    first_touch = unix_micros("user_first_touch_timestamp")
    columns = (
        "user_key",
        "user_event_cnt",
        "user_session_cnt",
        "user_total_session_time",
    )
    assert build(user_mart, spark, VISITS, *columns, first_touch, "is_login_yn") == [
        (None, 1, 1, 0.0, None, "N"),
        ("a", 2, 1, 1.0, event_timestamp_at(0), "N"),
        ("am", 3, 1, 18.5, event_timestamp_at(11.5), "Y"),
        ("b", 1, 1, 5.0, event_timestamp_at(40), "N"),
    ]


def test_user_mart_separates_colliding_keys_and_includes_null_session_ids(spark):
    events = [
        event("1", 0, login="23"),
        event("12", 4, login="3"),
        event("x", session=None),
    ]
    columns = ("user_key", "client_id", "user_session_cnt", "user_total_session_time")
    assert build(user_mart, spark, events, *columns) == [
        ("123", "1", 1, 4.0),
        ("123", "12", 1, 4.0),
        ("x", "x", 0, 0.0),
    ]


def test_funnel_mart_keys(spark):
    events = [
        event(name="scroll", title=APPLY),
        event(None, title=SIGNED),
        event(title=DETAIL),
    ]
    assert build(
        funnel_mart, spark, events, "funnel_key", "page_key", "insurance_name"
    ) == [
        (None, None, "암보험"),
        (
            f"{event_timestamp_at(0)}a{START}",
            f"{APPLY}a{START}{event_timestamp_at(0)}",
            "암보험",
        ),
    ]


def test_marts_apply_custom_site_rules(spark):
    rules = SiteRules(
        "quote", "Thanks", "cta", "Item%", "chat", "%Checkout%", excluded_events=[]
    )
    events = [
        event(title="Thanks"),
        event(name="scroll", title="Shop>Hat>Checkout>2.1Pay"),
    ]
    assert build(session_mart, spark, events, "session_purchase_cnt", rules=rules) == [
        (1,)
    ]
    assert build(funnel_mart, spark, events, "funnel_step_name", rules=rules) == [
        ("Pay",)
    ]
    assert build(event_mart, spark, events, "event_order", rules=rules) == [(1,), (2,)]


def test_conversion_patterns_are_required():
    with pytest.raises(TypeError, match="counsel_event"):
        SiteRules("a", "b", "c", "d")
    with pytest.raises(ValueError, match="detail_page"):
        replace(RULES, detail_page="")


def test_strict_keys_rejects_duplicate_param_key(spark):
    events = make_df(spark, [event(params=[("ga_session_id", 5)])])
    assert session_mart(events, RULES).first().session_key == f"a{START}"
    with pytest.raises(SparkRuntimeException, match="ga_session_id"):
        session_mart(events, replace(RULES, strict_keys=True)).collect()


def test_build_date_defaults_to_current_utc_date(spark):
    events = make_df(spark, [event(title=APPLY)])
    before = datetime.now(timezone.utc).date()
    assert (
        before
        <= funnel_mart(events, RULES).first()[-1]
        <= datetime.now(timezone.utc).date()
    )
    assert funnel_mart(events, RULES, date(2020, 2, 29)).first()[-1] == date(
        2020, 2, 29
    )


@pytest.mark.parametrize("mart", [event_mart, page_mart, session_mart, user_mart])
def test_output_is_independent_of_input_partitioning(spark, odd_dir, mart):
    events = tracked_events(spark, odd_dir)
    repartitioned = events.repartition(5, "platform", "event_date")
    assert_same_rows(
        mart(repartitioned, RULES, BUILD_DATE), mart(events, RULES, BUILD_DATE)
    )


@pytest.mark.parametrize(
    ("mart", "shuffles"),
    [(funnel_mart, 0), (event_mart, 1), (page_mart, 1), (session_mart, 1)],
)
def test_mart_plan_has_one_scan_and_at_most_one_shuffle(
    spark, sample_dir, capsys, mart, shuffles
):
    mart(tracked_events(spark, sample_dir), RULES).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == len(re.findall(r"\bSort \[", plan)) == shuffles
    assert "Python" not in plan


def test_user_mart_plan_has_two_scans_and_no_window(spark, sample_dir, capsys):
    user_mart(tracked_events(spark, sample_dir), RULES).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 2
    assert "Window" not in plan and "Python" not in plan


def test_page_mart_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, capsys, monkeypatch
):
    # Disable materialization so the source scan appears in the mart's plan.
    monkeypatch.setattr("trailmart.operators.flatten.materialize", lambda df: df)
    page_mart(tracked_events(spark, sample_dir), RULES).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(event_name,page_view)" in plan
    assert "operating_system" not in plan
