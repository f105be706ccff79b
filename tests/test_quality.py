"""Test the output and edge cases of the data quality jobs."""

import pytest

from tests.builders import ABSENT, START, event, make_df, event_timestamp_at
from tests.comparison import assert_same_rows, to_sorted_rows
from trailmart import page_mart, session_mart
from trailmart.presets import SHOP_RULES as RULES
from trailmart.quality.duplicates import deduplicate_events
from trailmart.quality.reconciliation import reconcile
from trailmart.quality.robots import detect_bot_clients
from trailmart.quality.session_repair import repair_session_ids
from trailmart.quality.validation import validate
from trailmart.schema import SchemaError
from trailmart.sources.dataset import tracked_events


def test_validation_writes_valid_events_unchanged_and_quarantines_invalid_with_reasons(
    spark, tmp_path
):
    valid_event = event(event_date="20240229")
    invalid_events = [
        event("", None, event_date="20250229"),
        event(name="", params=[("x", 1), ("x", 1)]),
    ]
    paths = (str(tmp_path / "valid"), str(tmp_path / "quarantine"))
    validate(make_df(spark, [valid_event, *invalid_events, event(session="5")]), *paths)
    assert_same_rows(spark.read.parquet(paths[0]), make_df(spark, [valid_event]))
    assert to_sorted_rows(spark.read.parquet(paths[1]).select("faults")) == [
        (["bad_date", "no_timestamp", "no_client"],),
        (["no_name", "repeated_key"],),
        (["no_session"],),
    ]


def test_validation_raises_before_writing(spark, tmp_path):
    events = make_df(spark, [event(params=[("x", 1), ("x", 1)])])
    paths = (str(tmp_path / "valid"), str(tmp_path / "quarantine"))
    with pytest.raises(ValueError, match="repeats a bag key"):
        validate(events, *paths, strict=True)
    with pytest.raises(SchemaError):
        validate(events.drop("device"), *paths)
    assert list(tmp_path.iterdir()) == []


def test_dedupe_keeps_original_rows_and_finds_no_duplicates_on_rerun(spark, odd_dir):
    events = tracked_events(spark, odd_dir)
    deduped = to_sorted_rows(deduplicate_events(events))
    originals = to_sorted_rows(events)
    assert sum(row[-1] for row in deduped) == len(originals) > len(deduped)
    assert all(row[:-1] in originals for row in deduped)
    assert [
        row[-1]
        for row in to_sorted_rows(deduplicate_events(deduplicate_events(events)))
    ] == [1] * len(deduped)


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_dedupe_shuffles_only_duplicated_events(spark):
    events = [event(at=at) for at in (*range(200), 0, 0, 1)]
    deduped = deduplicate_events(make_df(spark, events))
    assert sorted(row.copy_cnt for row in deduped.collect()) == [1] * 198 + [2, 3]
    assert 0 < count_shuffled_rows(deduped._jdf.queryExecution().executedPlan()) <= 5


def test_dedupe_is_exact_with_saturated_filter_and_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr("trailmart.quality.duplicates._FILTER_WORDS", 1)
    # Hashing skips nulls, so these two events have the same hash.
    colliding = [
        event("x", None, None, session=None),
        event(None, None, "x", session=None),
    ]
    distinct = [*(event(at=at) for at in range(200)), *colliding]
    deduped = deduplicate_events(make_df(spark, distinct + distinct[:100]))
    assert_same_rows(deduped.drop("copy_cnt"), make_df(spark, distinct))
    assert_same_rows(
        deduped.filter("copy_cnt = 2").drop("copy_cnt"), make_df(spark, distinct[:100])
    )


def test_repaired_events_do_not_extend_session(spark):
    sessionless_events = [
        event(at=at, session=ABSENT) for at in (0, 1800, 1800.5, 3600.5, 5401)
    ]
    repaired = repair_session_ids(
        make_df(spark, [event(session=7), event(session=9), *sessionless_events])
    )
    assert to_sorted_rows(
        repaired.select("event_timestamp", "session_id", "method")
    ) == [
        (event_timestamp_at(0), 9, "inherited"),
        (event_timestamp_at(1800), 9, "inherited"),
        (event_timestamp_at(1800.5), START + 1800, "gap"),
        (event_timestamp_at(3600.5), START + 1800, "gap"),
        (event_timestamp_at(5401), START + 5401, "gap"),
    ]


@pytest.mark.usefixtures("split_hot_keys")
def test_simultaneous_events_get_same_session_id(spark):
    start_offsets = [3600 * (n % 5) for n in range(400)]
    events = [
        event(at=at, name=str(n), session=ABSENT) for n, at in enumerate(start_offsets)
    ]
    repaired = repair_session_ids(make_df(spark, events).repartition(8, "event_name"))
    assert to_sorted_rows(repaired.select("session_id")) == sorted(
        (START + at,) for at in start_offsets
    )


def test_bot_detection_minute_window_is_end_exclusive(spark):
    views = [event("fast", at) for at in (0, 0, 1, 59.5)] + [
        event("slow", at) for at in (0, 1, 60)
    ]
    assert to_sorted_rows(
        detect_bot_clients(make_df(spark, [*views, event("once")]), views_per_minute=3)
    ) == [
        ("fast", 3, 3, 29.75, True),
        ("once", 1, 1, None, False),
        ("slow", 3, 2, 30.0, False),
    ]


def test_reconciliation_detects_missing_and_duplicate_events(spark):
    view, quote = event(), event(name="calc/run")
    marts = {
        "page_mart": page_mart(make_df(spark, [view, view, quote]), RULES),
        "session_mart": session_mart(make_df(spark, [view]), RULES),
    }
    report = reconcile(make_df(spark, [view, quote]), marts, RULES)
    assert to_sorted_rows(report.filter("difference != 0")) == [
        ("page_mart", "rows", 1, 2, 1),
        ("session_mart", "session_calc_cnt", 1, 0, -1),
        ("session_mart", "session_event_cnt", 2, 1, -1),
    ]
