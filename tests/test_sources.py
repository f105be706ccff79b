"""Tests for reading event exports and writing tables."""

import json

import pytest
from pyspark.sql.functions import col, lit

from tests import odd_data
from tests.builders import event, make_df
from tests.comparison import assert_same_rows, to_sorted_rows
from trailmart.schema import EVENT_COLUMNS, EVENT_SCHEMA, LINE_SCHEMA, SchemaError
from trailmart.sources import json_export
from trailmart.sources.events import (
    append_daily_shards,
    day_range,
    read_catalog_events,
    read_daily_shards,
    read_events,
)
from trailmart.sources.partitions import replace_partitions
from trailmart.sources.revisions import (
    ROWS_PART,
    VersionedTable,
    bucket_label,
    week_label,
)


def make_lines_df(spark, lines, shard="events_20250101"):
    rows = [
        {"line_id": i, "shard_name": shard, "json_line": line}
        for i, line in enumerate(lines)
    ]
    return make_df(spark, rows, LINE_SCHEMA)


def test_extra_fields_are_ignored(spark, tmp_path):
    events = make_df(spark, [event(device={"operating_system": "iOS"})])
    device = col("device").withField("language", lit("ko"))
    extended_df = events.withColumns({"geo": lit(1), "device": device})
    extended_df.write.partitionBy("event_date").parquet(str(tmp_path / "events"))
    extended_df.createOrReplaceTempView("wider_events")
    assert_same_rows(read_events(spark, str(tmp_path / "events")), events)
    assert_same_rows(read_catalog_events(spark, "wider_events"), events)


def test_schema_validation_only_checks_requested_columns(spark, tmp_path):
    path = str(tmp_path / "events")
    changes = {
        "user_id": lit(7),
        "traffic_source": col("traffic_source").dropFields("name"),
    }
    make_df(spark, [event()]).drop("platform").withColumns(changes).write.parquet(path)
    with pytest.raises(
        SchemaError, match="user_id is int.*platform is missing.*source.name is"
    ):
        read_events(spark, path)
    assert to_sorted_rows(read_events(spark, path, ["event_name"])) == [("page_view",)]


def test_daily_shards_preserve_all_dates_and_prune_unrequested_days(spark, tmp_path):
    dates = ["20251001", "20251002", "2025-10-01", "", None]
    events = make_df(spark, [event(event_date=day) for day in dates])
    append_daily_shards(events, str(tmp_path))
    assert_same_rows(read_daily_shards(spark, str(tmp_path)).drop("shard_day"), events)

    (tmp_path / "shard_day=20251002" / "broken.parquet").write_text(
        "made up, and not Parquet"
    )
    (tmp_path / "shard_day=20251001").rename(tmp_path / "events_20251001")
    shard_df = read_daily_shards(spark, str(tmp_path), ["20251001", "20251003"])
    assert to_sorted_rows(shard_df.select("event_date", "shard_day")) == [
        ("20251001", "20251001")
    ]
    assert read_daily_shards(spark, str(tmp_path), ["20251003"]).isEmpty()


def test_day_range():
    assert day_range("20240228", "20240301") == ["20240228", "20240229", "20240301"]
    for first, last in [
        ("20240302", "20240301"),
        ("2024-03-01", "20240301"),
        ("20250229",) * 2,
    ]:
        with pytest.raises(ValueError):
            day_range(first, last)


def test_events_round_trip_through_json_lines(spark, tmp_path):
    events = odd_data.generate_tables(seed=1, size=200)["tracked_events"]
    events = [row for row in events if row["event_timestamp"] is not None]
    lines = [json.dumps(row, ensure_ascii=i % 2 == 0) for i, row in enumerate(events)]
    json_export.load_lines(
        make_lines_df(spark, lines), str(tmp_path / "ok"), str(tmp_path / "bad")
    )
    assert_same_rows(read_events(spark, str(tmp_path / "ok")), make_df(spark, events))


def test_parse_lines_assigns_statuses(spark):
    # The corrupt lines are synthetic test data.
    expected = {
        None: "blank",
        " \t\r": "blank",
        "\u3000": "malformed",
        "[]": "malformed",
        '{"event_timestamp":1': "malformed",
        '{"event_timestamp":1} {}': "malformed",
        '{"event_timestamp":1},2]': "malformed",
        '{"EVENT_TIMESTAMP":1}': "bad_timestamp",
        '{"event_timestamp":1.5}': "bad_timestamp",
        '{"event_timestamp":"9223372036854775808"}': "bad_timestamp",
        '{"event_timestamp":"9223372036854775807"}': "loaded",
        '{"event_params":"n/a","event_timestamp":-1}': "loaded",
    }
    parsed_df = json_export.parse_lines(make_lines_df(spark, expected))
    assert dict(to_sorted_rows(parsed_df.select("json_line", "status"))) == expected
    assert parsed_df.select("event.*").schema == EVENT_SCHEMA


@pytest.mark.parametrize("repeat", ["", ',"geo":{"a":1,"a":1}', ',"x":1,"x":[]'])
def test_type_mismatches_parse_as_null_with_or_without_duplicate_keys(spark, repeat):
    # The line with mismatched types is synthetic test data.
    params = ",".join(
        f'{{"value":{{"int_value":{v}}}}}' for v in ("true", "1.9", '"-7"', "[7]", 8)
    )
    line = (
        '{"event_timestamp":1,"user_pseudo_id":[1],"user_id":"[1]","platform":{},"event_name":5,'
        '"is_active_user":1,"device":[{"operating_system":"x"}],"user_properties":{},'
        f'"event_params":[3,{params}],"event_date":null,"EVENT_DATE":"x"{repeat}}}'
    )
    parsed_df = json_export.parse_lines(
        make_lines_df(spark, [line, line + "]", line + "{}"])
    )
    loaded, *malformed = parsed_df.orderBy("line_id").collect()
    assert [row.status for row in (loaded, *malformed)] == [
        "loaded",
        "malformed",
        "malformed",
    ]
    non_null = {
        name: value
        for name, value in loaded.event.asDict().items()
        if value is not None
    }
    entries = [(None, (None, int_value)) for int_value in (None, None, -7, None, 8)]
    expected = {"event_timestamp": 1, "event_name": "5", "user_id": "[1]"}
    assert non_null == {**expected, "event_params": [None, *entries]}


def test_duplicate_schema_fields_use_last_value(spark):
    line = '{"event_timestamp":1,"event_params":[{"key":"a","key":"b"}],"event_timestamp":"2"}'
    parsed_event = json_export.parse_lines(make_lines_df(spark, [line])).first().event
    assert (parsed_event.event_timestamp, parsed_event.event_params[0].key) == (2, "b")


def test_reloading_shard_overwrites_it_in_events_and_quarantine(spark, tmp_path):
    paths = (str(tmp_path / "events"), str(tmp_path / "quarantine"))
    json_export.load_lines(
        make_lines_df(spark, ['{"event_timestamp":1}', "?"], "first"), *paths
    )
    json_export.load_lines(
        make_lines_df(spark, ['{"event_timestamp":2}', "!"], "second"), *paths
    )
    json_export.load_lines(
        make_lines_df(spark, ['{"event_timestamp":3}'], "first"), *paths
    )
    result = json_export.read_load_results(spark, *paths)
    assert to_sorted_rows(
        result.select("shard_name", "status", "event_timestamp", "json_line")
    ) == [
        ("first", "loaded", 3, None),
        ("second", "loaded", 2, None),
        ("second", "malformed", None, "!"),
    ]


def test_intraday_shard_is_read_only_when_final_shard_is_missing(spark, tmp_path):
    shards = ["20250101", "20250102", "intraday_20250102", "intraday_20250103"]
    for i, shard in enumerate(shards):
        (tmp_path / f"events_{shard}").mkdir()
        (tmp_path / f"events_{shard}" / "0.json").write_text(
            f'{{"event_timestamp":{i}}}\r\n'
        )
    lines_df = json_export.read_shard_range(
        spark, str(tmp_path), "20250102", "20250109"
    )
    assert len(lines_df.inputFiles()) == 2
    days_df = lines_df.select("shard_day", "event_timestamp")
    assert to_sorted_rows(days_df) == [("20250102", 1), ("20250103", 3)]
    assert set(EVENT_COLUMNS) <= set(lines_df.columns)


def test_failed_write_leaves_partitions_unchanged(spark, tmp_path):
    path = str(tmp_path)
    replace_partitions({path: spark.range(4).withColumn("day", col("id") % 2)}, "day")
    failing_df = spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('stop')) AS id", "0 AS day"
    )
    with pytest.raises(Exception, match="stop"):
        replace_partitions({path: failing_df}, "day")
    assert to_sorted_rows(spark.read.parquet(path)) == [(0, 0), (1, 1), (2, 0), (3, 1)]

    replace_partitions({path: failing_df.limit(0)}, "day", ["1"])
    assert to_sorted_rows(spark.read.parquet(path)) == [(0, 0), (2, 0)]
    assert list(tmp_path.glob("_replaced/*/day=1/*.parquet"))


def test_revisions_replace_all_rows_per_key_and_survive_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])

    def write_revision(revision, *rows):
        with table.revision(revision) as write:
            write(
                ROWS_PART,
                spark.createDataFrame(rows, "key string, value int").coalesce(1),
            )
            write("log", spark.range(revision, revision + 1))

    write_revision(0, ("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5))
    write_revision(1, ("a", 6), (None, 7))
    with pytest.raises(KeyboardInterrupt), table.revision(2) as write:
        write(ROWS_PART, table.read().withColumn("value", lit(0)))
        raise KeyboardInterrupt
    write_revision(2, (None, 8), ("c", 9))
    expected = [(None, 8), ("", 5), ("a", 6), ("b", 3), ("c", 9)]
    assert to_sorted_rows(table.read()) == expected

    table.compact()
    assert table.revisions() == [2]
    assert to_sorted_rows(table.read()) == expected
    with pytest.raises(ValueError, match="already has revision 2"):
        write_revision(2, ("c", 0))
    write_revision(3, ("c", 10))
    assert to_sorted_rows(table.read()) == [*expected[:-1], ("c", 10)]
    assert to_sorted_rows(table.accumulated("log")) == [(0,), (1,), (2,), (3,)]


def test_reads_and_compaction_only_touch_relevant_week_partitions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), ["id"], week_label(col("id") * 7 * 86_400)
    )

    def write_revision(revision, weeks_df):
        with table.revision(revision) as write:
            write(ROWS_PART, weeks_df.withColumn("version", lit(revision)))

    write_revision(0, spark.range(4))
    write_revision(1, spark.range(1, 3))
    second_week_df = table.read(near=spark.range(1, 2))
    assert to_sorted_rows(second_week_df) == [(1, 1)]
    assert [path.split("/")[-2] for path in second_week_df.inputFiles()] == [
        "label=1"
    ] * 2

    table.compact()
    write_revision(2, spark.range(2, 3))
    table.compact()
    assert [path.name for path in tmp_path.glob("*2-full-*/rows/label=*")] == [
        "label=2"
    ]
    write_revision(3, spark.range(3, 4))
    assert to_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3)]


def test_versioned_table_rejects_mismatched_bucket_count(spark, tmp_path):
    table, mismatched_table = (
        VersionedTable(spark, str(tmp_path), ["id"], bucket_label(n, "id"))
        for n in (4, 5)
    )
    with table.revision(0) as write:
        write(ROWS_PART, spark.range(9))
    with pytest.raises(ValueError, match="4 buckets"):
        mismatched_table.read(near=spark.range(1))
