import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows,
    documents,
    edge_case_rows,
    random_words,
    text,
    with_conflicting_columns,
)
from trailmart.llm.decontamination import ContaminationDetector


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(list(items), "item_id long, text string")
    )


def test_matches_equal_brute_force_pairwise_tiling(spark, no_broadcasts):
    """All items share a template, which alone meets the coverage threshold for the shortest ones."""
    rng = random.Random(0)
    template = random_words(0, 8)
    items = [template + random_words(n, 2 + 2 * n) for n in range(1, 13)]
    docs = []
    for n in range(40):
        item = rng.choice(items)
        starts = (rng.randrange(len(item)) for _ in range(4))
        excerpts = text(
            *(item[start : start + rng.randrange(3, 9)] + ["x"] for start in starts)
        )
        docs.append((template * (n % 2) + random_words(100 + n, 5) + excerpts.split()))

    expected = []
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            n_covered = sum(
                length for *_, length in brute_force.greedy_tiles(item, doc, 4)
            )
            expected += [(doc_id, item_id, n_covered / len(item))] * (
                2 * n_covered >= len(item)
            )
    assert len(expected) > 40
    matches_df = ContaminationDetector().matches(
        documents(spark, enumerate(map(text, docs))),
        benchmark(spark, enumerate(map(text, items))),
    )
    assert_rows(matches_df.drop("tiles"), expected)


def test_handles_reordered_passages_and_edge_case_rows(spark):
    item = random_words(1, 40)
    other_item = random_words(2, 20)
    items = [
        (5, text(item)),
        (3, text(item)),
        (None, text(other_item)),
        (6, None),
        (7, "word"),
    ]
    contaminated_rows = [
        (
            1,
            text(
                item[30:], random_words(3, 30_000), item[10:30], ["and"], item[:10]
            ).title(),
        ),
        (2, text(item[:20])),
        (2, text(item[:20])),
        (None, ", ".join(other_item + item[:30])),
    ]
    clean_rows = [
        (2, text(item[:19])),
        (4, text(item[::-1])),
        (5, text(item[:8] * 9)),
        *edge_case_rows(),
    ]
    docs = documents(spark, contaminated_rows + clean_rows)
    items = benchmark(spark, items)

    expected = [(1, True, 1, 3, 1.0, 3), *[(2, True, 1, 3, 0.5, 1)] * 2]
    expected += [
        (None, True, 2, None, 1.0, 1),
        *((n, False, 0, None, 0.0, 0) for n, _ in clean_rows),
    ]
    assert_rows(ContaminationDetector().flag(docs, items), expected)
    filtered_df = ContaminationDetector().remove(docs, items)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_flags_document_containing_every_benchmark_item(spark):
    items = [text(random_words(n, 8)) for n in range(600)]
    docs = documents(spark, [(1, " ".join(items))])
    flagged_df = ContaminationDetector().flag(docs, benchmark(spark, enumerate(items)))
    assert_rows(flagged_df, [(1, True, 600, 0, 1.0, 1)])


@pytest.mark.parametrize("n_docs, n_items", [(0, 1), (1, 0)])
def test_empty_tables(spark, n_docs, n_items):
    rows = [(1, text(random_words(1, 10)))]
    flagged_df = ContaminationDetector().flag(
        documents(spark, rows * n_docs), benchmark(spark, rows * n_items)
    )
    assert [row.contaminated for row in flagged_df.collect()] == [False] * n_docs
