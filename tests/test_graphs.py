"""Test graph jobs against exact reference solutions."""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest

from tests.builders import SIGNED, event, make_df
from tests.comparison import to_sorted_rows, run_sql
from trailmart.catalog import sql_definition
from trailmart.graphs.identity import stitch_identities
from trailmart.graphs.removal_effects import markov_attribution
from trailmart.graphs.site_graph import click_depth, page_importance
from trailmart.presets import SHOP_RULES as RULES
from trailmart.sources.dataset import tracked_events


def test_identity_stitching_resolves_long_chains_and_separates_login_and_client_ids(
    spark,
):
    chain_events = [
        event(f"c{n:03}", login=f"l{n + offset}")
        for n in range(300)
        for offset in (0, 1)
    ]
    star_events = [event(f"s{n}", login="shared") for n in range(5)]
    identities_df = stitch_identities(
        make_df(spark, [*chain_events, *star_events, event("shared", login="")])
    )
    assert Counter(row[1:] for row in to_sorted_rows(identities_df)) == {
        ("c000", 300, 301): 300,
        ("s0", 5, 1): 5,
        ("shared", 1, 0): 1,
    }


def test_click_depth_has_no_limit(spark):
    click_path = ["/", *(f"/{n:02}" for n in range(1, 20))]
    events = [event(at=offset, url=url) for offset, url in enumerate(click_path)]
    events += [event("b", 0, url="/island"), event("b", 1, url="/05")]
    expected = [
        (url, depth, parent_url)
        for depth, (parent_url, url) in enumerate(pairwise([None, *click_path]))
    ]
    assert to_sorted_rows(click_depth(make_df(spark, events))) == [
        *expected,
        ("/island", None, None),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_page_importance_is_within_one_percent_of_exact_pagerank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    if data == "odd_dir":
        request.getfixturevalue("split_hot_keys")
    transitions = to_sorted_rows(run_sql(sql_definition("page_transitions"), data_dir))
    page_index = {
        page: n
        for n, page in enumerate(sorted({row[0] for row in transitions} - {None}))
    }
    weights = np.zeros((len(page_index), len(page_index)))
    for src, dst, count, *_ in transitions:
        if src in page_index and dst in page_index and src != dst:
            weights[page_index[src], page_index[dst]] = count
    in_degrees = (weights > 0).sum(axis=0)
    weights[weights.sum(axis=1) == 0] = 1
    damped_matrix = 0.85 * (weights / weights.sum(axis=1, keepdims=True)).T
    expected_ranks = np.linalg.solve(
        np.eye(len(page_index)) - damped_matrix,
        np.full(len(page_index), 0.15 / len(page_index)),
    )

    paths, importance, inlink_cnt = zip(
        *to_sorted_rows(page_importance(tracked_events(spark, data_dir)))
    )
    assert (paths, inlink_cnt) == (tuple(page_index), tuple(in_degrees))
    assert importance == pytest.approx(tuple(expected_ranks), rel=0.01)
    assert sum(importance) == pytest.approx(1)


def brute_force_removal_effects(data_dir):
    """Compute removal effects by solving the full Markov chain, then the chain without each source."""
    start_state, conversion_state, null_state = range(3)
    transition_counts = Counter()
    touchpoints = to_sorted_rows(run_sql(sql_definition("session_touches"), data_dir))
    for _, sessions in groupby(touchpoints, lambda row: row[0]):
        journey = [start_state]
        for *_, source, converted in sessions:
            journey.append(source)
            if converted:
                break
        transition_counts.update(
            pairwise([*journey, conversion_state if converted else null_state])
        )
    sources = sorted({state for state, _ in transition_counts} - {start_state})
    states = [start_state, conversion_state, null_state, *sources]

    def solve_conversion_probability(removed_source):
        coefficients = np.eye(len(states))
        for (state, target), count in transition_counts.items():
            if target != removed_source:
                outgoing_count = sum(
                    n for (origin, _), n in transition_counts.items() if origin == state
                )
                coefficients[states.index(state), states.index(target)] -= (
                    count / outgoing_count
                )
        return np.linalg.solve(coefficients, np.eye(len(states))[conversion_state])[
            start_state
        ]

    effects = np.array(
        [
            1
            - solve_conversion_probability(source) / solve_conversion_probability(None)
            for source in sources
        ]
    )
    conversions = sum(
        count
        for (_, target), count in transition_counts.items()
        if target == conversion_state
    )
    return sources, effects, conversions * effects / effects.sum()


@pytest.mark.parametrize(
    ("data", "sources_per_block"), [("sample_dir", 256), ("odd_dir", 3)]
)
def test_removal_effects_match_brute_force_solution(
    spark, request, data, sources_per_block
):
    data_dir = request.getfixturevalue(data)
    result_df = markov_attribution(
        tracked_events(spark, data_dir), RULES, sources_per_block
    )
    for actual, expected in zip(
        zip(*to_sorted_rows(result_df)), brute_force_removal_effects(data_dir)
    ):
        assert list(actual) == pytest.approx(list(expected), abs=1e-9)


def test_attribution_is_zero_without_conversions(spark):
    events_df = make_df(spark, [event("a", source="won"), event("b", source="start")])
    assert to_sorted_rows(markov_attribution(events_df, RULES)) == [
        ("start", 0, 0),
        ("won", 0, 0),
    ]


def test_attribution_raises_when_chain_does_not_converge(spark):
    alternating_events = [event(session=n, source="ab"[n % 2]) for n in range(200)]
    events_df = make_df(spark, [*alternating_events, event(session=200, title=SIGNED)])
    with pytest.raises(ArithmeticError, match="16 steps"):
        markov_attribution(events_df, RULES, max_steps=16)
