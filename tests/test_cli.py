"""Test the CLI end to end, from argument parsing to output tables."""

import json
from dataclasses import asdict

import pytest

from tests.builders import APPLY, make_deliveries, event, write_data_folder
from trailmart.catalog import named_queries
from trailmart.cli import main
from trailmart.presets import SHOP_RULES


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that replaces `{}` with the data directory and returns stdout."""
    events = [event(title=APPLY)]
    write_data_folder(
        tmp_path,
        tracked_events=events,
        event_feed=make_deliveries([*events, event("b")]),
    )
    (tmp_path / "rules.json").write_text(json.dumps(asdict(SHOP_RULES)))

    def run_command(command):
        main([arg.format(tmp_path) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_list_describes_every_query(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
    assert all(line.endswith(".") for line in lines)


def test_build_reconcile_and_erase(run, tmp_path):
    source_args = "--source {}/tracked_events.parquet --shard-day 20251001"
    command = f"build {source_args} --target {{}}/marts --rules {{}}/rules.json --date 2025-10-02"
    assert "Built: event_mart" in run(command)
    assert "Built: nothing" in run(command)
    assert (tmp_path / "marts" / "funnel_b_mart" / "current_date=2025-10-02").is_dir()
    assert "session_event_cnt" in run(command.replace("build", "reconcile"))
    erase_args = " --clients {}/event_feed.parquet --destination {}/clean"
    assert "|tracked_events|   0|" in run(
        command.replace("build", "erase") + erase_args
    )


def test_publish_from_daily_folders(run, spark):
    run("merge --source {}/event_feed.parquet --shards {}/shards")
    command = "publish --folders {}/shards --format parquet --shard-day 20251001 --target from_cli"
    with pytest.raises(SystemExit):
        run(command + " --rules {}/rules.json")
    run(command + " --rules {}/rules.json --days 20251001 20251002")
    assert spark.table("from_cli.session_mart").count() == 2


def test_merge_then_backfill(run):
    assert (
        run("merge --source {}/event_feed.parquet --shards {}/shards")
        == "Events inserted: 2\n"
    )
    date_range_args = "--first-day 20251001 --last-day 20251002"
    output = run(
        f"backfill --shards {{}}/shards --target {{}}/out --rules {{}}/rules.json {date_range_args}"
    )
    assert output == "Days built: 2\n"


def test_upsert(run):
    command = "upsert event_mart --target {}/mart --rules {}/rules.json --source {}/"
    assert run(command + "tracked_events.parquet") == "Revision: 0\n"
    assert run(command + "event_feed.parquet --compact") == "Revision: 1\n"


def test_query(run, spark, tmp_path):
    assert "암보험" in run("query funnel_product --data {}")
    run("query funnel_product --data {} --target {}/result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_incomplete_rules_raise_usage_error(run, tmp_path, capsys):
    (tmp_path / "rules.json").write_text('{"calc_event": "calc/%"}')
    with pytest.raises(SystemExit):
        run("upsert event_mart --target {}/mart --rules {}/rules.json --source {}")
    assert "purchase_page" in capsys.readouterr().err
