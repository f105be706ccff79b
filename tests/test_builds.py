"""Test full builds from each source type, publishing to the catalog, and client erasure."""

import json
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    ABSENT,
    APPLY,
    SIGNED,
    START,
    make_arrow_table,
    with_read_counter,
    event,
    make_df,
)
from tests.comparison import assert_same_rows, to_sorted_rows
from trailmart.marts import event_mart, page_mart, session_mart
from trailmart.plans import erasure
from trailmart.plans.build import MARTS, BuildSettings, build_marts, read_stored_marts
from trailmart.plans.publish import build_data_dictionary, publish_marts
from trailmart.presets import BUILD_DATE
from trailmart.presets import SHOP_RULES as RULES
from trailmart.quality.reconciliation import reconcile_build
from trailmart.runtime import materialize
from trailmart.schema import SchemaError
from trailmart.sources.inputs import DailyFolders, NamedTable, ParquetTable

FIRST, SECOND = "20251001", "20251002"

# One session spans both days.
EVENTS = [
    event("a", 0, title=APPLY, url="/1"),
    event("a", 9, title=SIGNED, url="/2", event_date=SECOND),
    event("b", 5, "calc/run", event_date=SECOND),
]


def make_build_settings(source, target):
    return BuildSettings(source, str(target), RULES, SECOND, BUILD_DATE)


def build_from_events(spark, events, base_dir):
    make_df(spark, events).write.parquet(str(base_dir / "events"))
    settings = make_build_settings(
        ParquetTable(str(base_dir / "events")), base_dir / "marts"
    )
    build_marts(spark, settings)
    return settings


def assert_same_marts(spark, settings, expected_settings):
    for actual_df, expected_df in zip(
        *(read_stored_marts(spark, s).values() for s in (settings, expected_settings))
    ):
        assert_same_rows(actual_df, expected_df)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    return build_from_events(spark, EVENTS, tmp_path_factory.mktemp("built"))


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_daily_folders_build_matches_single_table_build(
    spark, built, tmp_path, file_format
):
    for day in (FIRST, SECOND, "20251003"):
        events = [row for row in EVENTS if row["event_date"] == day] or [
            event("out of range")
        ]
        path = tmp_path / "export" / f"events_{day}" / f"0.{file_format}"
        path.parent.mkdir(parents=True)
        if file_format == "json":
            path.write_text("\n".join(map(json.dumps, events)))
        else:
            pq.write_table(make_arrow_table(events), path)

    source = DailyFolders(str(tmp_path / "export"), "20250930", SECOND, file_format)
    settings = make_build_settings(source, tmp_path / "marts")
    build_marts(spark, settings)
    assert_same_marts(spark, settings, built)
    (input_file,) = source.read(spark, SECOND).inputFiles()
    assert f"events_{SECOND}" in input_file


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize("mart", [event_mart, page_mart, session_mart])
def test_mart_scans_source_once_with_skewed_sessions(spark, built, mart):
    events_df, read_count = with_read_counter(spark, EVENTS)
    assert_same_rows(
        mart(events_df, RULES, BUILD_DATE),
        read_stored_marts(spark, built)[mart.__name__],
    )
    assert read_count.value == len(EVENTS)


@pytest.mark.usefixtures("split_hot_keys")
def test_build_scans_view_once_plus_once_for_shard_day(spark, built, tmp_path):
    events_df, read_count = with_read_counter(spark, EVENTS)
    events_df.createOrReplaceTempView("counted_events")
    settings = make_build_settings(NamedTable("counted_events"), tmp_path)
    build_marts(spark, settings)
    assert read_count.value == 2 * len(EVENTS)
    assert_same_marts(spark, settings, built)


def test_flatten_codegen_stays_within_jit_method_size_limit(
    spark, built, tmp_path, capsys, monkeypatch
):
    def explain_and_materialize(df):
        df.explain("codegen")
        return materialize(df)

    monkeypatch.setattr(
        "trailmart.operators.flatten.materialize", explain_and_materialize
    )
    build_marts(spark, replace(built, target=str(tmp_path)))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # HotSpot does not JIT-compile methods larger than 8,000 bytes.
    assert 0 < max(map(int, method_sizes)) <= 8000


def test_republishing_overwrites_catalog_tables(spark, built):
    settings = make_build_settings(NamedTable("named_events"), "published")
    make_df(spark, EVENTS).drop("platform").createOrReplaceTempView("named_events")
    with pytest.raises(SchemaError):
        publish_marts(spark, settings)
    with pytest.raises(AnalysisException):
        publish_marts(spark, replace(settings, source=NamedTable("unknown")))
    assert not spark.catalog.databaseExists("published")

    for events in (EVENTS[:1], EVENTS):
        make_df(spark, events).selectExpr("*", "1 AS extra").createOrReplaceTempView(
            "named_events"
        )
        publish_marts(spark, settings)
        assert spark.table("published.event_mart").count() == len(events)
    for name, expected_df in read_stored_marts(spark, built).items():
        assert_same_rows(spark.table(f"published.{name}"), expected_df)
    data_dictionary = to_sorted_rows(build_data_dictionary(spark, "published"))
    assert len(data_dictionary) == 130
    assert ("event_mart", "page_title", "string", 3, 1) in data_dictionary


def test_reconciliation_detects_events_missing_from_stored_marts(spark, built):
    make_df(spark, [*EVENTS, event("c", name="scroll")]).createOrReplaceTempView(
        "grown_events"
    )
    report_df = reconcile_build(
        spark, replace(built, source=NamedTable("grown_events"))
    )
    assert to_sorted_rows(report_df.filter("difference != 0")) == [
        ("session_mart", "session_event_cnt", 4, 3, -1),
        ("user_mart", "user_event_cnt", 4, 3, -1),
    ]


def test_interrupted_erasure_resumes_and_corrects_rows_with_colliding_keys(
    spark, tmp_path, monkeypatch
):
    # Client "x1" shares its session key and its user key with client "x", logged in as "1".
    retained_events = [
        *EVENTS,
        event("x", 7, session=int(f"1{START}"), login="1"),
        event(None),
    ]
    erased_events = [event("x1", 0, title=APPLY, url="/private", event_date=SECOND)]
    original_build = build_from_events(
        spark, retained_events + erased_events, tmp_path / "before"
    )
    destination = tmp_path / "after"

    def erase(*client_ids):
        clients_df = spark.createDataFrame(
            [(client_id,) for client_id in client_ids], "user_pseudo_id string"
        )
        return erasure.erase_clients(original_build, clients_df, str(destination))

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setitem(MARTS, "user_mart", MARTS["user_mart"]._replace(build=None))
        erase("x1", None, "unknown")
    clean_build = erase("a")

    assert_same_rows(clean_build.source.read(spark), make_df(spark, retained_events))
    assert_same_marts(
        spark,
        clean_build,
        build_from_events(spark, retained_events, tmp_path / "expected"),
    )
    for table in ("events", "marts"):
        for path in (destination / table).rglob("*.parquet"):
            assert "/private" not in str(pq.read_table(path).to_pylist())


@pytest.mark.usefixtures("no_broadcasts")
def test_erasure_corrects_clients_colliding_on_only_one_key(spark, tmp_path):
    page_fields = {"title": APPLY, "url": "/1", "event_date": SECOND}
    erased_events = [
        event("x1", 0, session=5, **page_fields),
        event("y1", 0, session=5, **page_fields),
    ]
    # In the first session, only the second event has the same user key as "x1".
    same_user_events = [
        event("x", 3, **page_fields),
        event("x", 7, login="1", **page_fields),
    ]
    same_session_events = [
        event("y", 7, session=15, **page_fields),
        event("y", 9, session=15, **page_fields),
    ]
    other_events = [
        event(client, offset, session=8, **page_fields)
        for client in ("x", "y", None)
        for offset in (1, 4)
    ]
    retained_events = same_user_events + same_session_events + other_events
    original_build = build_from_events(
        spark, retained_events + erased_events, tmp_path / "before"
    )

    clients_df = make_df(spark, erased_events).select("user_pseudo_id")
    clean_build = erasure.erase_clients(
        original_build, clients_df, str(tmp_path / "after")
    )
    assert_same_rows(clean_build.source.read(spark), make_df(spark, retained_events))
    assert_same_marts(
        spark,
        clean_build,
        build_from_events(spark, retained_events, tmp_path / "expected"),
    )


def test_erasure_with_unchanged_events_reuses_keys_and_flattens_once(
    spark, tmp_path, monkeypatch
):
    page_fields = {"title": APPLY, "url": "/1", "event_date": SECOND}
    erased_events = [
        event("x1", session=5, **page_fields),
        event("x1", None, None, session=ABSENT, login=""),
    ] * 2
    colliding_events = [
        event("x", 3, **page_fields),
        event("x", 7, login="1", **page_fields),
        event("x", 9, session=15),
    ]
    edge_case_events = [
        event(None, **page_fields),
        event("", login="x1", session=None),
        event("x", 4, session=1),
    ]
    retained_events = (colliding_events + edge_case_events) * 2 + [
        event("x", 20, session=8)
    ]
    original_build = build_from_events(
        spark, retained_events + erased_events, tmp_path / "before"
    )
    expected_build = build_from_events(spark, retained_events, tmp_path / "expected")
    events_df, read_count = with_read_counter(spark, retained_events + erased_events)
    events_df.createOrReplaceTempView("events_to_erase")
    materialized_dfs = []

    def record_and_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(
        "trailmart.operators.flatten.materialize", record_and_materialize
    )
    instrumented_build = replace(original_build, source=NamedTable("events_to_erase"))
    clients_df = make_df(spark, [*erased_events, event(None)])
    clean_build = erasure.erase_clients(
        instrumented_build, clients_df, str(tmp_path / "after"), events_unchanged=True
    )
    # The source is scanned once for the copy and once for the shard day.
    assert read_count.value == 2 * len(retained_events + erased_events)
    assert len(materialized_dfs) == 1
    assert_same_rows(clean_build.source.read(spark), make_df(spark, retained_events))
    assert_same_marts(spark, clean_build, expected_build)
