"""Tests for the corpus queries, run on the sample tables."""

import zlib

import pandas as pd
import pytest

from tests.comparison import assert_same_rows, run_sql
from trailmart.catalog import sql_definition
from trailmart.llm import queries


def with_labels(df, data_dir):
    return df.toPandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.warc_round_trip])
def test_query_matches_sql_definition(spark, sample_dir, query):
    expected = run_sql(
        sql_definition(query.__name__), sample_dir, ("documents", "pages")
    )
    assert_same_rows(query(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "query, label, least_recall",
    [
        (queries.toxicity_scores, "toxic", 0.8),
        (queries.quality_scores, "quality", 0.95),
    ],
)
def test_held_out_accuracy(spark, large_sample_dir, query, label, least_recall):
    scored = with_labels(query(spark, large_sample_dir), large_sample_dir)
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scored.doc_id
    ]
    assert scored.score.between(0, 1).all()
    positive_rate = scored[scored.held_out].groupby(label).predicted.mean()
    assert positive_rate[0] < 0.02 and positive_rate[1] > least_recall


def test_held_out_labels_are_excluded_from_training(spark, sample_dir):
    training_ids = queries.training_labels(spark, sample_dir).toPandas().doc_id
    assert {zlib.crc32(b"%d" % n) % 3 for n in training_ids} == {0, 2}


def test_quality_rules_keep_high_and_reject_low_quality_documents(spark, sample_dir):
    verdicts = with_labels(queries.quality_rule_verdicts(spark, sample_dir), sample_dir)
    pass_rate = verdicts[~verdicts.base_failed].groupby("quality").kept.mean()
    assert pass_rate[0] < 0.05 and pass_rate[1] > 0.98


def test_mined_rules_block_only_unwanted_sites(spark, large_sample_dir):
    verdicts = (
        queries.url_verdicts(spark, large_sample_dir).where("rule IS NULL").toPandas()
    )
    is_unwanted = verdicts.host.str.contains("casino|bets|pills|adult|spam")
    assert is_unwanted.any() and list(verdicts.verdict == "block") == list(is_unwanted)
