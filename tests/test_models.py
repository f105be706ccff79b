"""Test model accuracy on held-out data and check for leakage of future events."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import ABSENT, APPLY, DETAIL, SIGNED, event, make_df
from tests.comparison import to_sorted_rows, run_sql
from trailmart.catalog import sql_definition
from trailmart.functions.times import to_micros
from trailmart.models import completion, outliers, propensity, queries, segments
from trailmart.presets import SHOP_RULES as RULES
from trailmart.presets import TRAINING_CUTOFF
from trailmart.sources.dataset import tracked_events

CUTOFF = to_micros(TRAINING_CUTOFF)


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data(request):
    """Return a data directory and whether it is realistic enough to measure accuracy on."""
    return request.getfixturevalue(request.param), request.param != "odd_dir"


def query_sql_definition(data_dir, definition, select_list, clauses):
    return to_sorted_rows(
        run_sql(
            f"SELECT {select_list} FROM ({sql_definition(definition)}) {clauses}",
            data_dir,
        )
    )


def roc_auc(scored, label):
    num_positives = scored[label].sum()
    u_statistic = (
        scored["score"].rank()[scored[label]].sum()
        - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(scored) - num_positives))


def test_signup_propensity(spark, data):
    data_dir, is_realistic = data
    scored = queries.signup_propensity(spark, data_dir).toArrow()
    within_horizon = f"event_timestamp - {CUTOFF} BETWEEN 0 AND 14 * 86400000000 - 1"
    assert to_sorted_rows(scored.drop("score")) == query_sql_definition(
        data_dir,
        "client_events",
        f"client_id, bool_or(is_signup AND {within_horizon})",
        f"GROUP BY client_id HAVING min(event_timestamp) < {CUTOFF}",
    )
    assert scored.to_pandas()["score"].between(0, 1).all()
    assert not is_realistic or roc_auc(scored.to_pandas(), "signed_up_later") >= 0.75


def test_propensity_scores_ignore_events_at_or_after_cutoff(
    spark, sample_dir, tmp_path
):
    def train_and_score(events, model_name):
        propensity.train_propensity(
            events, RULES, TRAINING_CUTOFF, str(tmp_path / model_name)
        )
        scored = propensity.score_propensity(
            events, RULES, TRAINING_CUTOFF, str(tmp_path / model_name)
        )
        return dict(to_sorted_rows(scored.select("client_id", "score")))

    events = tracked_events(spark, sample_dir)
    past_events = events.where(col("event_timestamp") < CUTOFF)
    assert train_and_score(events, "all") == pytest.approx(
        train_and_score(past_events, "past"), abs=1e-7
    )


def test_application_completion(spark, data):
    data_dir, is_realistic = data
    scored = queries.application_completion_model(spark, data_dir).toArrow()
    assert to_sorted_rows(scored.drop("score")) == query_sql_definition(
        data_dir,
        "session_events",
        "client_id, session_id, "
        "min(event_timestamp) FILTER (is_view AND on_application AND NOT is_signup) AS opened, "
        "coalesce(max(event_timestamp) FILTER (is_signup) > opened, false)",
        f"GROUP BY client_id, session_id HAVING opened >= {CUTOFF}",
    )
    assert scored.to_pandas()["score"].between(0, 1).all()
    assert not is_realistic or roc_auc(scored.to_pandas(), "completed") >= 0.57


def test_completion_features_ignore_events_after_application_opens(spark):
    initial_events = [
        event(at=0, name="calc/run", title=DETAIL),
        event(at=9, title=APPLY),
    ]
    later_events = [
        event(at=10, name="counsel/chat", login="m", properties={"up_age": "30"})
    ]
    later_events.append(event(at=11, title=SIGNED))
    partial_features, full_features = (
        completion.build_application_features(make_df(spark, events), RULES)
        .first()
        .asDict()
        for events in (initial_events, initial_events + later_events)
    )
    assert (partial_features.pop("completed"), full_features.pop("completed")) == (
        False,
        True,
    )
    assert partial_features == full_features


def test_visitor_segments(spark, data):
    data_dir, is_realistic = data
    result = queries.visitor_segments(spark, data_dir).toArrow()
    conditions = (
        "is_view",
        "is_view AND on_detail",
        "is_quote",
        "is_counsel",
        "is_signup",
    )
    count_exprs = ", ".join(
        f"count(*) FILTER ({condition})" for condition in conditions
    )
    assert to_sorted_rows(result.drop("segment")) == query_sql_definition(
        data_dir,
        "flat_events",
        f"client_id, count(DISTINCT session_id), {count_exprs}",
        "WHERE client_id IS NOT NULL GROUP BY client_id",
    )
    clients = result.to_pandas()
    assert (
        clients.groupby(list(segments.BEHAVIOUR_FEATURES))["segment"].nunique() == 1
    ).all()
    if is_realistic:
        features = np.log1p(clients[list(segments.BEHAVIOUR_FEATURES)])
        features = (features - features.mean()) / features.std(ddof=0)
        residuals = features - features.groupby(clients["segment"]).transform("mean")
        assert set(clients["segment"]) == set(range(6))
        assert (residuals**2).to_numpy().sum() <= 0.4 * (features**2).to_numpy().sum()


def test_product_recommendations(spark, data):
    data_dir, is_realistic = data
    train_views = defaultdict(set)
    test_views = defaultdict(set)
    recommended = defaultdict(list)
    for client, product, timestamp in query_sql_definition(
        data_dir,
        "client_events",
        "client_id, insurance_name, event_timestamp",
        "WHERE is_view AND on_detail AND insurance_name != ''",
    ):
        (train_views if timestamp < CUTOFF else test_views)[client].add(product)
    for client, rank, product in to_sorted_rows(
        queries.product_recommendations(spark, data_dir)
    ):
        recommended[client].append(product)
        assert rank == len(recommended[client])

    catalog = set().union(*train_views.values())
    assert recommended.keys() <= train_views.keys()
    for client, viewed in train_views.items():
        assert set(recommended[client]) <= catalog - viewed
        assert (
            len(set(recommended[client]))
            == len(recommended[client])
            == min(3, len(catalog - viewed))
        )
    if is_realistic:
        eval_clients = [
            client for client in train_views if test_views[client] - train_views[client]
        ]
        assert (
            np.mean(
                [
                    bool(test_views[client] & set(recommended[client]))
                    for client in eval_clients
                ]
            )
            >= 0.45
        )


def test_next_page_predictions_include_most_frequent_successors(spark, data):
    data_dir, is_realistic = data
    sessions = query_sql_definition(
        data_dir,
        "session_events",
        "client_id, session_id, list(page_path ORDER BY event_timestamp, page_location), "
        "list(event_timestamp ORDER BY event_timestamp)",
        "WHERE is_view AND page_path IS NOT NULL GROUP BY client_id, session_id",
    )
    successors, held_out = defaultdict(Counter), []
    for *session_key, paths, timestamps in sessions:
        for index, (from_path, to_path) in enumerate(pairwise(paths)):
            if timestamps[index + 1] < CUTOFF:
                successors[from_path][to_path] += 1
            if timestamps[index] >= CUTOFF:
                held_out.append((*session_key, index + 1, from_path, to_path))

    predictions = to_sorted_rows(queries.next_page_prediction(spark, data_dir))
    assert [row[:-1] for row in predictions] == held_out
    fallback_hits = 0
    for *_, from_path, to_path, predicted in predictions:
        top_successors = sorted(
            successors[from_path], key=lambda path: (-successors[from_path][path], path)
        )[:3]
        assert predicted[: len(top_successors)] == top_successors
        assert len(set(predicted)) == len(predicted) == 3
        fallback_hits += to_path in predicted[len(top_successors) :]
    assert not is_realistic or fallback_hits > 0


def test_injected_abusive_sessions_rank_among_top_anomalies(spark, sample_dir):
    # Synthetic abusive sessions, created only for this test.
    scraper = [event("scraper", at, title=DETAIL, url=f"/{at}") for at in range(600)]
    harvester = [
        event("harvester", 9 * n, "calc/run", title=DETAIL, url="/") for n in range(300)
    ]
    broken = [event("broken", 90 * n, None, login=f"m{n}") for n in range(100)]
    events = tracked_events(spark, sample_dir).union(
        make_df(spark, scraper + harvester + broken)
    )
    scored = outliers.score_session_anomalies(
        outliers.build_session_features(events, RULES)
    ).toPandas()
    top_reasons = scored.nlargest(len(scored) // 100, "anomaly_score").set_index(
        "client_id"
    )["main_reason"]
    assert (
        "views" in top_reasons["scraper"]
        and "quotes" in top_reasons["harvester"]
        and "broken" in top_reasons
    )


def test_events_missing_timestamp_or_session_id_count_as_incomplete(spark):
    page = {"title": DETAIL, "url": "/"}
    events = [event("a", 0, **page), event("a", None, **page), event("b", None, **page)]
    events += [event("c", at, session=ABSENT, **page) for at in (0, 120)]
    features = outliers.build_session_features(make_df(spark, events), RULES)
    actual = features.select("client_id", "incomplete_events", "minutes")
    assert to_sorted_rows(actual) == [("a", 1, 0), ("b", 1, 0), ("c", 2, 2)]
