"""Test crash recovery and idempotency of the jobs that write tables."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import (
    ABSENT,
    APPLY,
    SIGNED,
    START,
    with_read_counter,
    event,
    make_df,
)
from tests.comparison import assert_same_rows, to_sorted_rows
from trailmart.marts import event_mart
from trailmart.marts.snapshots import write_snapshot
from trailmart.plans import build
from trailmart.plans.backfill import FunnelBackfill
from trailmart.plans.incremental import INCREMENTAL_SPECS, IncrementalMart
from trailmart.plans.merge import merge_feed
from trailmart.plans.session_history import summarize_snapshots, write_session_snapshot
from trailmart.presets import BUILD_DATE, REFRESH_DATE, SALE_DAY
from trailmart.presets import SHOP_RULES as RULES
from trailmart.schema import SchemaError
from trailmart.sources.dataset import events_path
from trailmart.sources.events import append_daily_shards, read_daily_shards
from trailmart.sources.folders import Folder
from trailmart.sources.inputs import ParquetTable


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop(*_):
    raise SimulatedCrash


def list_parquet_files(directory):
    return sorted(directory.rglob("*.parquet"))


@pytest.fixture
def settings(odd_dir, tmp_path):
    source = ParquetTable(events_path(odd_dir))
    return build.BuildSettings(source, str(tmp_path), RULES, SALE_DAY, BUILD_DATE)


def test_build_validates_input_before_writing(spark, odd_dir, settings, tmp_path):
    source_path = settings.source.location
    for invalid_override in (
        {"shard_day": "2025-10-25"},
        {"build_date": "now"},
        {"target": source_path},
    ):
        with pytest.raises(ValueError):
            replace(settings, **invalid_override)
    wrong_schema_table = ParquetTable(f"{odd_dir}/shard_lines.parquet")
    with pytest.raises(SchemaError):
        build.build_marts(spark, replace(settings, source=wrong_schema_table))
    assert list(tmp_path.iterdir()) == []


def test_snapshot_rebuild_overwrites_only_its_partition(spark, tmp_path):
    events = make_df(
        spark, [event("a", event_date="20251001"), event("b", event_date="20251002")]
    )
    first_date = date(2025, 10, 2)
    second_date = date(2025, 10, 3)
    for build_date in (first_date, second_date):
        write_session_snapshot(events, RULES, str(tmp_path), build_date)
    files_before = list_parquet_files(tmp_path / f"current_date={second_date}")

    write_session_snapshot(events.union(events), RULES, str(tmp_path), first_date)
    totals = summarize_snapshots(spark, str(tmp_path)).select(
        "build_date", "row_cnt", "event_cnt"
    )
    assert to_sorted_rows(totals) == [(first_date, 1, 2), (second_date, 2, 2)]
    assert list_parquet_files(tmp_path / f"current_date={second_date}") == files_before


def test_next_run_recovers_snapshot_after_crash_between_renames(
    spark, tmp_path, monkeypatch
):
    def move_then_crash(folder, target, original_move=Folder.move_to):
        original_move(folder, target)
        raise SimulatedCrash

    first_date = date(2025, 10, 2)
    second_date = date(2025, 10, 3)
    write_snapshot(spark.range(1), str(tmp_path), first_date)
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(Folder, "move_to", move_then_crash)
        write_snapshot(spark.range(5, 6), str(tmp_path), first_date)
    assert not (tmp_path / f"current_date={first_date}").exists()

    write_snapshot(spark.range(7, 8), str(tmp_path), second_date)
    assert to_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (5, first_date),
        (7, second_date),
    ]


def test_interrupted_backfill_resumes_without_missing_or_duplicate_days(
    spark, tmp_path, monkeypatch
):
    events = [
        event(title=APPLY, event_date=day)
        for day in ("20251001", "20251003", "20251003")
    ]
    append_daily_shards(make_df(spark, [*events, event()]), str(tmp_path / "shards"))
    backfill = FunnelBackfill(
        spark, str(tmp_path / "shards"), str(tmp_path / "out"), RULES
    )

    assert backfill.run("20251001", "20251002", days_per_job=1) == [
        "20251001",
        "20251002",
    ]
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(FunnelBackfill, "_record", stop)
        backfill.run("20251001", "20251003")
    assert backfill.run("20251001", "20251003") == ["20251003"]
    assert backfill.run("20251001", "20251003") == []
    assert to_sorted_rows(backfill.report()) == [
        ("20251001", 2, 1, 1, 0),
        ("20251002", 0, 0, 0, 0),
        ("20251003", 2, 2, 1, 0),
    ]


def test_merge_inserts_each_event_once_and_preserves_other_partitions(spark, tmp_path):
    existing_event = event(params=[("x", 1), ("y", 2)])
    new_events = [
        {**existing_event, "event_date": "20251002", **overrides}
        for overrides in (
            {},
            {"event_params": existing_event["event_params"][::-1]},
            {"user_id": ""},
            {"device": {"operating_system": None}},
            {"user_properties": None},
            {"user_properties": [None]},
        )
    ]
    root = str(tmp_path)
    append_daily_shards(make_df(spark, [existing_event, existing_event]), root)
    files_before = list_parquet_files(tmp_path / "shard_day=20251001")

    assert (
        merge_feed(make_df(spark, [existing_event, *new_events[:2]]), root).count() == 2
    )
    assert (
        merge_feed(
            make_df(spark, [existing_event, *new_events, *new_events]), root
        ).count()
        == len(new_events) - 2
    )
    assert merge_feed(make_df(spark, new_events), root).count() == 0
    merged = read_daily_shards(spark, root).drop("shard_day")
    assert_same_rows(
        merged, make_df(spark, [existing_event, existing_event, *new_events])
    )
    assert list_parquet_files(tmp_path / "shard_day=20251001") == files_before


def test_merge_retry_completes_after_crash_between_partitions(
    spark, tmp_path, monkeypatch
):
    def move_then_crash(folder, target, original_move=Folder.move_to):
        original_move(folder, target)
        raise SimulatedCrash

    feed = make_df(spark, [event(event_date="20251001"), event(event_date="20251002")])
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(Folder, "move_to", move_then_crash)
        merge_feed(feed, str(tmp_path))
    assert merge_feed(feed, str(tmp_path)).count() == 1
    assert_same_rows(read_daily_shards(spark, str(tmp_path)).drop("shard_day"), feed)


def test_upsert_is_atomic_and_writes_only_affected_keys(spark, tmp_path, monkeypatch):
    def read_mart_rows():
        return to_sorted_rows(
            mart.read().select("client_id", "session_purchase_cnt", "current_date")
        )

    mart = IncrementalMart(spark, "session_mart", str(tmp_path), RULES)
    mart.create(make_df(spark, [event("a"), event("b")]), BUILD_DATE)
    feed = make_df(spark, [event("a", 5, title=SIGNED), event("b")])
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(Folder, "mark", stop)
        mart.upsert(feed, REFRESH_DATE)
    assert read_mart_rows() == [("a", 0, BUILD_DATE), ("b", 0, BUILD_DATE)]

    mart.upsert(feed, REFRESH_DATE)
    mart.upsert(feed, date(2030, 1, 1))
    assert read_mart_rows() == [("a", 1, REFRESH_DATE), ("b", 0, BUILD_DATE)]
    (commit_marker,) = tmp_path.glob("0000000001-*/_COMMITTED")
    assert spark.read.parquet(str(commit_marker.parent / "rows")).count() == 1


@pytest.mark.parametrize("name", INCREMENTAL_SPECS)
def test_single_key_upsert_reads_only_affected_partitions(spark, tmp_path, name):
    week_seconds = 7 * 86_400
    history = [
        event(f"c{n}", n * week_seconds, session=START + n * week_seconds)
        for n in range(8)
    ]
    late_events = make_df(spark, [event("c0", 5)])
    mart, single_key_mart = (
        IncrementalMart(spark, name, str(tmp_path / n), RULES) for n in ("all", "one")
    )
    mart.create(make_df(spark, history), BUILD_DATE)
    single_key_mart.create(late_events, BUILD_DATE)

    affected_partitions = {
        path.parts[-3:-1] for path in list_parquet_files(tmp_path / "one")
    }
    other_files = {
        p: p.read_bytes()
        for p in list_parquet_files(tmp_path / "all")
        if p.parts[-3:-1] not in affected_partitions
    }
    assert len(other_files) > 8
    # Deliberately corrupt these files so that any job that reads one of them fails.
    for path in other_files:
        path.write_text("not Parquet")
    mart.upsert(late_events, REFRESH_DATE)
    mart.table.compact()

    for path, content in other_files.items():
        path.write_bytes(content)
    build_dates = to_sorted_rows(
        mart.read().select(INCREMENTAL_SPECS[name].key, "current_date").distinct()
    )
    assert [build_date for _, build_date in build_dates] == [
        REFRESH_DATE,
        *[BUILD_DATE] * 7,
    ]


def test_event_mart_reads_history_once_and_fingerprints_only_included_events(
    spark, tmp_path
):
    included_events = [
        event("a", 5),
        event("a", 5),
        event("b"),
        event(None),
        event("c", None, session=ABSENT),
    ]
    history = [*included_events, event("a", 1, "scroll"), event("a", 2, None)]
    late_events = [
        event("a", 3),
        event(None, 4, ""),
        event("b", 1, "scroll"),
        event("b", 2, None),
    ]
    events, read_counter = with_read_counter(spark, history)
    mart = IncrementalMart(spark, "event_mart", str(tmp_path), RULES)
    mart.create(events, BUILD_DATE)
    assert read_counter.value == len(history)

    mart.upsert(make_df(spark, late_events[2:]), REFRESH_DATE)
    mart.upsert(make_df(spark, history + late_events + late_events), REFRESH_DATE)
    assert mart.table.accumulated("fingerprints").count() == len(included_events) + 2
    is_unchanged = col("user_key").isin("b", "c")
    expected_date = when(is_unchanged, lit(BUILD_DATE)).otherwise(lit(REFRESH_DATE))
    expected = event_mart(make_df(spark, history + late_events), RULES).withColumn(
        "current_date", expected_date
    )
    assert_same_rows(mart.read(), expected)
