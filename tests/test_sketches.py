"""Test that estimates stay within their error bounds of the exact results."""

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.builders import DETAIL, event, make_df
from tests.comparison import to_sorted_rows, run_sql
from trailmart.catalog import sql_definition
from trailmart.presets import SHOP_RULES as RULES
from trailmart.sketches import page_stats, queries, reach
from trailmart.sketches.sampling import sample_clients
from trailmart.sources.dataset import tracked_events


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_sql_definition(data_dir, definition, select_list, clauses):
    return to_sorted_rows(
        run_sql(
            f"SELECT {select_list} FROM ({sql_definition(definition)}) {clauses}",
            data_dir,
        )
    )


def make_detail_views(spark, first_id, last_id, source=None):
    """Create one detail page view per client id from first_id to last_id, inclusive."""
    view = make_df(spark, [event(title=DETAIL, source=source)])
    client_ids = explode(sequence(lit(first_id), lit(last_id)).cast("array<string>"))
    return view.withColumn("user_pseudo_id", client_ids)


def test_reach(spark, data_dir):
    expected = {
        (product, grain, start): counts
        for grain in ("day", "week", "month")
        for product, start, *counts in query_sql_definition(
            data_dir,
            "client_events",
            f"insurance_name, date_trunc('{grain}', utc_date)::DATE, "
            "count(*), count(DISTINCT client_id)",
            "WHERE (on_detail OR on_application) AND insurance_name != '' GROUP BY ALL",
        )
    }
    actual = {
        row[:3]: row[3:]
        for row in to_sorted_rows(queries.approx_reach_rollup(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for key, (event_count, client_count) in expected.items():
        assert actual[key] == (
            event_count,
            pytest.approx(client_count, rel=0.05, abs=2),
        )


def test_merging_duplicate_sketches_does_not_double_count_clients(spark):
    daily_sketches = reach.build_daily_reach_sketches(
        make_detail_views(spark, 1, 100_000), RULES
    )
    assert len(daily_sketches.first().clients) < 20_000
    for row in reach.roll_up_reach(daily_sketches.union(daily_sketches)).collect():
        assert row.approx_client_cnt == pytest.approx(100_000, rel=0.03)


def test_overlap(spark, data_dir):
    audiences = query_sql_definition(
        data_dir,
        "flat_events",
        "last_click.source, list(DISTINCT client_id)",
        "WHERE last_click.source IS NOT NULL AND client_id IS NOT NULL GROUP BY ALL",
    )
    assert to_sorted_rows(queries.approx_audience_overlap(spark, data_dir)) == [
        (a, b, len({*clients_a, *clients_b}), len({*clients_a} & {*clients_b}))
        for (a, clients_a), (b, clients_b) in combinations(audiences, 2)
    ]


def test_overlap_when_audiences_exceed_sketch_capacity(spark):
    events = make_detail_views(spark, 1, 60_000, "a").union(
        make_detail_views(spark, 40_001, 100_000, "b")
    )
    ((*_, union_size, intersection_size),) = to_sorted_rows(
        reach.estimate_audience_overlap(events)
    )
    assert (union_size, intersection_size) == pytest.approx(
        (100_000, 20_000), abs=3_000
    )


def test_stay_quantiles(spark, data_dir):
    groups = query_sql_definition(
        data_dir,
        "page_mart",
        "page_loc_1depth, platform_channel, list_sort(list(page_stay_seconds))",
        "WHERE session_key IS NOT NULL AND page_stay_seconds > 0 GROUP BY ALL",
    )
    actual = to_sorted_rows(queries.approx_stay_quantiles(spark, data_dir))
    for row, (*group_key, durations) in zip(actual, groups, strict=True):
        size = len(durations)
        assert row[:3] == (*group_key, size)
        for q, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((q - 0.005) * size), 1)
            max_rank = min(math.ceil((q + 0.005) * size) + 1, size)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


def assert_frequent(actual, exact_counts):
    total_views = sum(exact_counts.values())
    estimates = {url: estimate for url, estimate, _ in actual}
    assert {total for *_, total in actual} == {total_views}
    assert {
        url for url, count in exact_counts.items() if count >= 0.002 * total_views
    } <= estimates.keys()
    for url, estimate in estimates.items():
        assert (
            exact_counts[url]
            >= 0.001 * total_views
            >= abs(estimate - exact_counts[url])
        )


def test_frequent_pages(spark, data_dir):
    views = query_sql_definition(
        data_dir, "page_mart", "page_location", "WHERE page_location IS NOT NULL"
    )
    actual = to_sorted_rows(queries.approx_frequent_pages(spark, data_dir))
    assert_frequent(actual, Counter(url for (url,) in views))


def test_frequent_pages_with_far_more_urls_than_counters(spark):
    url_expr = (
        "string(if(id % 3 = 0, -floor(log(1.1, id % 5000 + 1)), id)) AS page_location"
    )
    views = spark.range(240_000, numPartitions=6).selectExpr(url_expr)
    assert_frequent(
        to_sorted_rows(page_stats.estimate_frequent_pages(views)),
        Counter(views.toPandas().iloc[:, 0]),
    )


def test_sample_approximates_rate_and_keeps_full_client_histories(spark, data_dir):
    clients = query_sql_definition(
        data_dir,
        "flat_events",
        "client_id, count(*), count(DISTINCT session_id)",
        "WHERE client_id IS NOT NULL GROUP BY ALL",
    )
    sampled = to_sorted_rows(queries.client_sample(spark, data_dir))
    assert set(sampled) <= set(clients)
    assert abs(len(sampled) - 0.1 * len(clients)) <= 1.5 * math.sqrt(len(clients)) + 1


def test_sampling_is_deterministic_per_client_and_seed(spark, sample_dir):
    def sample_ids(events, rate, seed=0):
        return set(
            to_sorted_rows(sample_clients(events, rate, seed).select("user_pseudo_id"))
        )

    events = tracked_events(spark, sample_dir)
    web_events = events.where("platform = 'WEB'").repartition(3)
    assert (
        sample_ids(events, 0.05)
        < sample_ids(events, 0.1)
        != sample_ids(events, 0.1, seed=1)
    )
    assert sample_ids(web_events, 0.1) == sample_ids(events, 0.1) & sample_ids(
        web_events, 1
    )
