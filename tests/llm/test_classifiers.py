"""Tests for the toxicity and quality models. Words prefixed with "zzq" represent toxic terms."""

import pytest

from tests.llm.corpora import (
    assert_rows,
    documents,
    edge_case_rows,
    random_words,
    text,
    with_conflicting_columns,
)
from trailmart.llm.examples import sample_labelled_docs
from trailmart.llm.quality_model import QualityTrainer
from trailmart.llm.toxicity import ToxicityTrainer


def labels(spark, rows):
    labels_df = spark.createDataFrame(list(rows), "doc_id long, toxic int")
    return with_conflicting_columns(labels_df.selectExpr("*", "toxic AS quality"))


def toxic_words(seed, n_words=3):
    return [f"zzq{word}" for word in random_words(seed, n_words)]


@pytest.fixture(scope="module")
def toxicity(spark):
    """Train a model on data that includes edge-case rows and many duplicates of one toxic text."""
    toxic_texts = [
        text(random_words(n, 40), toxic_words(n), random_words(n + 500, 40))
        for n in range(40)
    ]
    toxic_texts += [toxic_texts[0]] * 300
    clean_texts = [text(random_words(n, 80)) for n in range(1_000, 1_200)]
    docs = documents(spark, [*enumerate(toxic_texts + clean_texts), *edge_case_rows()])
    label_rows = [
        (n, int(n < len(toxic_texts))) for n in [*range(540), *range(9_000, 9_011), -7]
    ]
    return ToxicityTrainer().fit(docs, labels(spark, label_rows))


def test_locates_all_toxic_passages_in_long_text(spark, toxicity):
    long_text = text(
        random_words(1, 20_000),
        toxic_words(901, 4),
        random_words(2, 20_000),
        toxic_words(902, 5),
    ).upper()
    row = toxicity.score(documents(spark, [(1, long_text)])).first()
    assert [(p.start, p.end) for p in row.passages] == [
        (20_000, 20_004),
        (40_004, 40_009),
    ]
    assert row.score > 0.9


def test_passage_e_value_increases_with_text_length(spark, toxicity):
    rows = [(n, text(toxic_words(901), random_words(3, n))) for n in (10, 10_000)]
    short_doc, long_doc = (
        toxicity.score(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert short_doc.passages[0].log_odds == long_doc.passages[0].log_odds
    assert short_doc.passages[0].log_e_value < long_doc.passages[0].log_e_value


def test_keeps_edge_case_rows_and_benign_part_of_duplicated_toxic_text(spark, toxicity):
    clean_rows = [
        *edge_case_rows(),
        (1, text(random_words(0, 40), random_words(500, 40))),
    ]
    docs = documents(
        spark,
        [*clean_rows, (1, text(toxic_words(903))), (None, text(toxic_words(904)))],
    )
    filtered_df = toxicity.remove(docs, threshold=0.7)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_quality_model_learns_feature_interactions(spark):
    """The label is an XOR-style function of text and metadata, which no linear model can fit."""
    rows = [(n, ["red", "blue"][n % 2], ["red", None][n // 2 % 2]) for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, colour string")
    label_rows = [(n, int(n % 2 == n // 2 % 2)) for n in range(200)]
    model = QualityTrainer(metadata=("colour",)).fit(
        docs, labels(spark, label_rows[:100])
    )
    assert_rows(model.score(docs).selectExpr("doc_id", "int(score > 0.5)"), label_rows)


def test_edge_case_quality_scores_are_independent_of_partitioning(spark):
    rows = edge_case_rows()
    docs = documents(spark, rows)
    labels_df = labels(spark, [(n, n % 2) for n, _ in rows if n])
    trainer = QualityTrainer(metadata=("size",), rounds=1, steps=20)
    partitioned_dfs = docs.coalesce(1), docs.repartition(5)
    results = (trainer.fit(df, labels_df).score(df).collect() for df in partitioned_dfs)
    scores, repartitioned_scores = (
        sorted(row.score for row in result) for result in results
    )
    assert scores == pytest.approx(repartitioned_scores)
    assert len(scores) == len(rows) and 0 < scores[0] < scores[-1] < 1


@pytest.mark.parametrize("trainer", [ToxicityTrainer(), QualityTrainer()])
def test_empty_tables(spark, trainer):
    model = trainer.fit(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, [(1, "some text")])).first().score == 0.5
    assert model.score(documents(spark, [(1, None)])).first().score == 0.5


def test_sampling_handles_edge_case_labels_and_respects_max_examples(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"), (None, "f")]
    )
    labels_df = labels(
        spark, [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (4, 7), (None, 1)]
    )
    sample_df = sample_labelled_docs(docs, labels_df, "toxic", max_examples=10)
    assert_rows(
        sample_df.select("doc_id", "label", "row.text"), [(1, 1, "a"), (2, 0, "c")]
    )
    assert sample_labelled_docs(docs, labels_df, "toxic", max_examples=1).count() == 1
