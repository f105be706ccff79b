"""Tests that streaming tables handle late data and reprocess batches idempotently after a crash."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import unix_micros

from tests.builders import (
    APPLY,
    DETAIL,
    SIGNED,
    make_arrow_table,
    make_deliveries,
    event,
    make_df,
    event_timestamp_at,
)
from tests.comparison import to_sorted_rows, run_sql
from trailmart.catalog import sql_definition
from trailmart.presets import SHOP_RULES as RULES
from trailmart.quality.duplicates import HIT_KEY_COLUMNS
from trailmart.schema import FEED_SCHEMA
from trailmart.streaming import queries
from trailmart.streaming.applications import (
    LiveFunnelMart,
    QuoteSignupPairs,
    StalledApplications,
)
from trailmart.streaming.ingest import DeduplicatedDeliveries, IngestedEvents
from trailmart.streaming.replay import (
    read_export_stream,
    read_parquet_stream,
    replay_table,
)
from trailmart.streaming.sessions import LivePageStay, LiveSessions
from trailmart.streaming.traffic import HourlyConversions, VisitorTypeCounts


def drop_last_commit(job_dir):
    """Delete the last checkpoint commit so the next run reprocesses an already written batch."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for functions that run a job on one batch and then simulate a crash."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    sent_rows = []

    def make_batch_runner(job_cls, *columns, **job_kwargs):
        def run_batch(*events):
            rows = make_deliveries(events, first_id=len(sent_rows))
            pq.write_table(
                make_arrow_table(rows, FEED_SCHEMA),
                input_dir / f"{len(sent_rows)}.parquet",
            )
            sent_rows.extend(rows)
            table = job_cls(spark, str(tmp_path / "job"), RULES, **job_kwargs)
            result = table.catch_up(
                read_parquet_stream(spark, str(input_dir), FEED_SCHEMA, 1)
            )
            drop_last_commit(tmp_path / "job")
            return to_sorted_rows(result.select(*columns))

        return run_batch

    return make_batch_runner


def test_funnel_mart_appends_each_delivery_once(feed):
    run_batch = feed(LiveFunnelMart, "delivery_id", "funnel_step")
    assert run_batch(event(title=APPLY), event(title=DETAIL)) == [(0, "1")]
    duplicate = event(title=APPLY)
    null_timestamp_event = event(at=None, title=SIGNED)
    assert run_batch(duplicate, null_timestamp_event) == [(0, "1"), (2, "1"), (3, "5")]


def test_duplicates_are_dropped_regardless_of_lateness(feed):
    run_batch = feed(DeduplicatedDeliveries, "delivery_id", "user_pseudo_id")
    assert run_batch(event(None), event("b", 10**7)) == [(0, None), (1, "b")]
    retry = event(None, params=[("retry_count", 1)])
    assert run_batch(retry, event("")) == [(0, None), (1, "b"), (3, "")]


def test_late_page_view_updates_landing_page(feed):
    columns = (
        "event_cnt",
        "session_seconds",
        "landing_page_path",
        "last_page_path",
        "is_login_yn",
    )
    run_batch = feed(LiveSessions, *columns)
    assert run_batch(event(at=9, url="/b")) == [(1, 0.0, "/b", "/b", "N")]
    assert run_batch(event(at=2, url="/a", login="m")) == [(2, 7.0, "/a", "/b", "Y")]


def test_late_page_view_updates_adjacent_views(feed, monkeypatch):
    monkeypatch.setattr(LivePageStay, "compact_after", 1)
    run_batch = feed(
        LivePageStay, "delivery_id", "page_order", "page_stay_seconds", "is_last_page"
    )
    assert run_batch(event(at=0)) == [(0, 1, 0.0, "N")]
    assert run_batch(event(at=9)) == [(0, 1, 9.0, "N"), (1, 2, -1.0, "Y")]
    assert run_batch(event(at=4)) == [
        (0, 1, 4.0, "N"),
        (1, 3, -1.0, "Y"),
        (2, 2, 5.0, "N"),
    ]


def test_late_event_updates_past_windows(feed):
    run_batch = feed(HourlyConversions, "event_cnt")
    assert run_batch(event(at=0), event(at=10**6), event(at=None)) == [(1,)] * 8
    assert run_batch(event(at=900)) == [(1,)] * 6 + [(2,)] * 3


def test_keeps_all_windows_that_start_within_timestamp_range(feed):
    run_batch = feed(HourlyConversions, unix_micros("window_start"))
    slide_micros = 900_000_000
    max_start = (2**63 - 1) // slide_micros * slide_micros
    boundary_events = (
        event(event_timestamp=ts)
        for ts in (-(2**63), -max_start + slide_micros, 2**63 - 1)
    )
    starts = [
        -max_start,
        -max_start + slide_micros,
        *(max_start - n * slide_micros for n in (3, 2, 1, 0)),
    ]
    assert run_batch(*boundary_events) == [(start,) for start in starts]


def test_quotes_and_signups_join_in_either_arrival_order(feed):
    def make_quote(at, **kwargs):
        return event(at=at, name="calc/run", title=DETAIL, **kwargs)

    run_batch = feed(
        QuoteSignupPairs, "quote_delivery_id", "signup_delivery_id", "seconds_between"
    )
    assert run_batch(
        event(at=3700, title=SIGNED), make_quote(3700), make_quote(3701)
    ) == [(1, 0, 0.0)]
    late_events = (
        make_quote(100),
        make_quote(99.9),
        make_quote(3700, session=1),
        event(at=7301, title=SIGNED),
    )
    assert run_batch(*late_events) == [(1, 0, 0.0), (2, 6, 3600.0), (3, 0, 3600.0)]


def test_clients_are_counted_once_across_batches(spark, feed):
    history = make_df(spark, [event("old", title=SIGNED), event("seen")])
    run_batch = feed(
        VisitorTypeCounts, "visitor_type", "event_cnt", "client_cnt", history=history
    )
    assert run_batch(event("x", title=SIGNED), event(None)) == [
        ("anonymous", 1, 0),
        ("new", 1, 1),
    ]
    assert run_batch(event("x"), event("y"), event("old"), event("seen")) == [
        ("anonymous", 1, 0),
        ("customer", 1, 1),
        ("new", 3, 2),
        ("returning", 1, 1),
    ]


def test_small_batch_does_not_shuffle_client_history(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history = make_df(session, [event(f"c{n}") for n in range(500)])
    table = VisitorTypeCounts(session, str(tmp_path), RULES, history)
    classified_df = table.with_visitor_types(
        session.createDataFrame([("c7",)], "client_id string")
    )
    classified_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    scan_index = next(i for i, line in enumerate(plan_lines) if "FileScan" in line)
    scan_consumer = next(
        line
        for line in plan_lines[scan_index::-1]
        if "Join" in line or "Exchange" in line
    )
    assert "BroadcastHashJoin" in scan_consumer and "LeftSemi" in scan_consumer
    assert len(classified_df.inputFiles()) == 1
    assert to_sorted_rows(classified_df) == [("c7", "returning")]


def test_late_events_merge_and_complete_stalled_applications(spark, feed, tmp_path):
    run_batch = feed(
        StalledApplications, "first_timestamp", "last_timestamp", "event_cnt"
    )
    assert run_batch(event(at=0, title=APPLY), event(at=3600, title=APPLY)) == [
        (event_timestamp_at(0), event_timestamp_at(0), 1),
        (event_timestamp_at(3600), event_timestamp_at(3600), 1),
    ]
    assert (
        StalledApplications(spark, str(tmp_path / "job"), RULES)
        .read(event_timestamp_at(5400))
        .count()
        == 1
    )
    assert run_batch(event(at=1800, title=APPLY)) == [
        (event_timestamp_at(0), event_timestamp_at(3600), 3)
    ]
    assert run_batch(event(at=10, title=SIGNED), event(at=5400, title=APPLY)) == []


def test_ingest_writes_each_line_once_to_events_or_quarantine(spark, tmp_path):
    def ingest_shard(shard, text):
        (tmp_path / "inbox" / shard).mkdir(parents=True)
        (tmp_path / "inbox" / shard / "0.json").write_text(text)
        table = IngestedEvents(spark, str(tmp_path / "job"), RULES)
        result = table.catch_up(read_export_stream(spark, str(tmp_path / "inbox"), 1))
        drop_last_commit(tmp_path / "job")
        return to_sorted_rows(
            result.select("shard_name", "status", "event_timestamp", "json_line")
        )

    # The truncated line is synthetic test data.
    first_shard_rows = [("a", "loaded", 1, None), ("a", "malformed", None, '{"eve')]
    assert ingest_shard("a", '{"event_timestamp":1}\n{"eve\n') == first_shard_rows
    assert ingest_shard("b", '{"event_timestamp":2}') == [
        *first_shard_rows,
        ("b", "loaded", 2, None),
    ]


def test_running_query_processes_new_files_with_rocksdb_state_store(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    session.conf.set("spark.sql.shuffle.partitions", "2")
    (tmp_path / "inbox").mkdir()
    table = LiveSessions(session, str(tmp_path / "job"), RULES)
    stream = read_parquet_stream(session, str(tmp_path / "inbox"), FEED_SCHEMA, 10)
    query = table.start(stream, processingTime="100 milliseconds")
    try:
        for count in (1, 2):
            pq.write_table(
                make_arrow_table(make_deliveries([event()]), FEED_SCHEMA),
                tmp_path / "upload",
            )
            (tmp_path / "upload").rename(tmp_path / "inbox" / f"{count}.parquet")
            # The first call may return after a trigger that polled just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert table.read().first().event_cnt == count
    finally:
        query.stop()
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]"))) == 2


def test_replay_streams_all_rows_in_multiple_batches(spark, tmp_path):
    batch_sizes = []
    stream = replay_table(spark.range(10, numPartitions=1), str(tmp_path / "inbox"))
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert sorted(batch_sizes) == [2, 4, 4]


def test_dedupe_keeps_one_input_delivery_per_hit(spark, odd_dir):
    hits_sql = f"SELECT {', '.join(HIT_KEY_COLUMNS)}, list(delivery_id) FROM ({sql_definition('flat_events')})"
    deliveries_by_hit = run_sql(
        f"WITH tracked_events AS (FROM event_feed) {hits_sql} GROUP BY ALL", odd_dir
    )
    deduped_rows = to_sorted_rows(queries.stream_dedupe_events(spark, odd_dir))
    for (*hit_key, delivery_id), (*expected_key, candidate_ids) in zip(
        deduped_rows, to_sorted_rows(deliveries_by_hit), strict=True
    ):
        assert hit_key == expected_key and delivery_id in candidate_ids
