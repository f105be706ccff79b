"""Test that pruning an oversized session preserves its sequential patterns."""

import random
from itertools import product

import pytest

from tests.builders import event, make_df
from tests.comparison import to_sorted_rows
from trailmart.mining.patterns import prune_redundant_views, frequent_page_sequences
from trailmart.operators.flatten import select_path_views

PATHS = ["/a", "/b", "/c", "/d"]


def find_patterns(paths, lengths):
    def is_subsequence(pattern):
        remaining = iter(paths)
        return all(path in remaining for path in pattern)

    return {
        p
        for length in lengths
        for p in product(PATHS, repeat=length)
        if is_subsequence(p)
    }


def make_visit(client, paths):
    return [event(client, at, url=path) for at, path in enumerate(paths)]


def test_pruning_reduces_views_and_preserves_patterns(spark):
    rng = random.Random(3)
    sessions = {f"c{n}": rng.choices(PATHS, [200, 20, 1, 1], k=400) for n in range(12)}
    events = make_df(
        spark, [row for session in sessions.items() for row in make_visit(*session)]
    )
    pruned_df = prune_redundant_views(select_path_views(events), max_length=4)
    pruned_rows = to_sorted_rows(
        pruned_df.select("client_id", "event_timestamp", "page_path")
    )
    for client, paths in sessions.items():
        pruned_paths = [
            path for client_id, _, path in pruned_rows if client_id == client
        ]
        assert len(pruned_paths) <= 70
        assert find_patterns(pruned_paths, range(5)) == find_patterns(paths, range(5))


@pytest.mark.usefixtures("split_hot_keys")
def test_oversized_session_supports_patterns_through_last_view(spark):
    long_paths = ["/d", *["/a", "/b", "/rare"] * 100, "/c"]
    short_paths = ["/d", "/b", "/b", "/c", "/a"]
    events = make_df(
        spark, make_visit("endless", long_paths) + make_visit("short", short_paths)
    )
    actual = to_sorted_rows(
        frequent_page_sequences(events, min_sessions=2, max_length=3)
    )
    shared = find_patterns(long_paths, (2, 3)) & find_patterns(short_paths, (2, 3))
    assert {(tuple(pattern), *rest) for pattern, *rest in actual} == {
        (p, 2, 1.0) for p in shared
    }


@pytest.mark.usefixtures("split_hot_keys")
def test_support_denominator_includes_oversized_session_without_frequent_paths(spark):
    human_events = [row for client in "abc" for row in make_visit(client, ["/a", "/b"])]
    events = make_df(spark, human_events + make_visit("robot", ["/rare"] * 100))
    assert to_sorted_rows(frequent_page_sequences(events)) == [(["/a", "/b"], 3, 0.75)]
    assert frequent_page_sequences(events, min_support=0.8).isEmpty()
