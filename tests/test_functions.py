"""Test column functions against hand-computed expected values."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import length

from tests.builders import entry, make_df
from trailmart.functions import bags, text, times, titles, urls


def evaluate(spark, inputs, *columns, kind="string"):
    """Evaluate `columns` with the inputs as column `x` and map each input to its result tuple."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {kind}").coalesce(1)
    return {row[0]: tuple(row[1:]) for row in df.select("x", *columns).collect()}


def test_funnel_steps(spark):
    steps = {
        "1.3본인인증": ("1", "3", "본인인증"),
        " 1.1약관": ("0", "0", None),
        "2.확인": ("2", "0", None),
        "3.2": ("3", "2", ""),
        "10.12\u3000결제 ": ("10", "12", "결제"),
        "1.2.3기타": ("1", "2", ".3기타"),
        "01.02a>b": ("01", "02", "a"),
        "4완료": ("0", "0", None),
        "1.2a\n": ("1", "2", None),
        "1.2a\rb": ("1", "2", "a\rb"),
        "１.１전각": ("0", "0", None),
    }
    expected = {f"홈>암>청약진행>{step}": parsed for step, parsed in steps.items()}
    expected |= {"홈>암>청약진행": ("0", "0", None), None: ("0", "0", None)}
    assert evaluate(spark, expected, *titles.funnel_steps("x")) == expected


def test_title_hierarchy(spark):
    expected = {
        "A > B": ("A", "A>B", None, None),
        "A> >C": ("A", "A>", "A>>C", None),
        "A > B > C > D > E": ("A", "A>B", "A>B>C", "A>B>C>D>E"),
        "\tA a\u3000": ("A a", None, None, None),
        "\u200bA\u00a0>": ("\u200bA", "\u200bA>", None, None),
        "": ("", None, None, None),
        None: (None, None, None, None),
    }
    assert evaluate(spark, expected, *titles.title_hierarchy("x").values()) == expected


def test_url_hierarchy(spark):
    null_levels = (None, None, None, None)
    expected = {
        "https://x.example": ("https://x.example", *null_levels),
        "https://x.example/a?q=/b": ("https://x.example/a", "/a", None, None, None),
        "http://x.example/a/b#top": ("http://x.example/a/b", "/a", "/a/b", None, None),
        "/a/b/c/": ("/a/b/c/", "/a", "/a/b", "/a/b/c", None),
        "/a//b/c/d/e/?q=1": ("/a//b/c/d/e/", "/a", "/a/b", "/a/b/c", "/a//b/c/d/e/"),
        "app://home/a": ("app://home/a", *null_levels),
        "HTTPS://X/A": ("HTTPS://X/A", *null_levels),
        "?q=1": (None, *null_levels),
        None: (None, *null_levels),
    }
    path = urls.strip_url_query("x")
    levels = urls.url_hierarchy(urls.clean_url_path(path)).values()
    assert evaluate(spark, expected, path, *levels) == expected


def test_url_host_parameter_and_page_template(spark):
    expected = {
        "https://M1.Example/p/7/x?a=1&tag=&tag=2": (
            "m1.example",
            "",
            "https://M1.Example/p/*/x",
        ),
        "app://ÄB:80#?tag=1": ("Äb", None, "app://ÄB:80"),
        "/a-1/b2?xtag=1&tag=a%20b#c": (None, "a%20b", "/*/*"),
        "://": (None, None, "://"),
    }
    template = urls.page_template(urls.strip_url_query("x"))
    columns = (urls.url_host("x"), urls.url_parameter("x", "tag"), template)
    assert evaluate(spark, expected, *columns) == expected


def test_session_start_is_utc_and_null_when_out_of_range(spark):
    expected = {
        1_704_067_199: (date(2023, 12, 31), "23:59:59"),
        -1: (date(1969, 12, 31), "23:59:59"),
        -62_135_596_800: (date(1, 1, 1), "00:00:00"),
        253_402_300_799: (date(9999, 12, 31), "23:59:59"),
        253_402_300_800: (None, None),
        -(2**63): (None, None),
        None: (None, None),
    }
    assert (
        evaluate(spark, expected, *times.session_start("x").values(), kind="long")
        == expected
    )


def test_like_treats_invalid_escape_as_literal_backslash(spark):
    expected = {
        "a\\b": (True, False, False),
        "a\\": (False, True, False),
        "a%": (False, False, True),
    }
    columns = [text.like("x", pattern) for pattern in ("a\\b", "a\\", "a\\%")]
    assert evaluate(spark, expected, *columns) == expected


def test_lookups_return_typed_value_of_first_matching_entry(spark):
    cases = [
        (None, (None, None, False, False)),
        ([], (None, None, False, False)),
        (
            [None, entry(None, "x"), entry(None, "y"), entry("K", "z")],
            (None, None, False, False),
        ),
        ([entry("k", "first"), entry("k", "second")], ("first", None, True, True)),
        ([entry("k", 1), entry("k", "second")], (None, 1, True, True)),
        ([None, {"key": "k", "value": None}], (None, None, True, False)),
    ]
    result_df = make_df(
        spark, [{"event_params": entries} for entries, _ in cases]
    ).select(
        bags.event_param_string("k"),
        bags.event_param_int("k"),
        bags.has_entry("event_params", "k"),
        bags.has_repeated_key("event_params"),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        expected for _, expected in cases
    ]


def test_strict_lookup_raises_only_for_duplicate_key(spark):
    entries = [entry("a", "1"), entry("b", "2"), entry("b", "2")]
    events_df = make_df(spark, [{"user_properties": entries}])
    assert events_df.select(bags.user_property("a", strict=True)).first()[0] == "1"
    with pytest.raises(SparkRuntimeException, match="repeats the key b"):
        events_df.select(length(bags.user_property("b", strict=True))).collect()
