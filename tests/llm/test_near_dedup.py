import random

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    edge_case_rows,
    random_words,
    text,
)
from trailmart.llm import near_dedup
from trailmart.llm.near_dedup import NearDedup


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for i in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"new{seed}x{i}"
        ] * rng.randrange(2)
    return words


def test_clusters_match_brute_force(spark, no_broadcasts, monkeypatch):
    """Cover borderline duplicates, a transitive chain, and boilerplate that skews the LSH buckets."""
    monkeypatch.setattr(near_dedup, "_FIRST_PIVOTS", 4)
    base = random_words(1, 70)
    chain = random_words(2, 200)
    boilerplate = random_words(3, 50)
    texts = [text(apply_random_edits(base, n, 1 + n % 6)) for n in range(60)]
    texts += [text(chain[start : start + 60]) for start in range(0, 140, 10)]
    texts += [text(random_words(100 + n, 6 + n % 20), boilerplate) for n in range(60)]
    texts += texts[:5]
    random.Random(0).shuffle(texts)

    expected = brute_force.near_duplicate_clusters(dict(enumerate(texts)))
    assert 20 < len(set(expected.values())) < 100
    clusters_df = NearDedup().classes(documents(spark, enumerate(texts)))
    assert_rows(clusters_df.select("doc_id", "class_id"), expected.items())


def test_handles_threshold_word_order_casing_and_edge_case_rows(spark):
    first = random_words(1, 104)
    second = random_words(2, 104)
    third = random_words(3, 100)
    rows = [
        (1, text(first)),
        (2, text(first[:84])),  # 80 of 100 shingles: exactly at the threshold
        (3, text(second)),
        (4, text(second[:83])),  # 79 of 100 shingles: just below the threshold
        (5, text(third)),
        (6, text(third[50:], third[:50])),
        (7, ", ".join(third).upper()),
    ]
    expected = [(1, 1, 2, True), (2, 1, 2, False), (5, 5, 2, True), (7, 5, 2, False)]
    expected += [
        (n, n, 1, True)
        for n in (3, 4, 6, -7, *range(9_002, 9_002 + len(EDGE_CASE_TEXTS)))
    ]
    expected += [
        (9_000, 9_000, 3, True),
        (9_001, 9_000, 3, False),
        (None, 9_000, 3, False),
    ]
    expected += [(-7, -7, 3, True), (-7, -7, 3, True), (None, -7, 3, False)]
    assert_rows(
        NearDedup().classes(documents(spark, rows + edge_case_rows())), expected
    )


def test_keeps_one_row_per_cluster(spark):
    base = random_words(1, 20_000)
    unique_rows = [(1, text(base)), (1, "another text"), (None, "no id"), (8, None)]
    duplicate_rows = [
        unique_rows[0],
        (2, text(apply_random_edits(base, 0, 200))),
        (None, text(base)),
        (9, ""),
    ]
    docs = documents(spark, unique_rows + duplicate_rows)
    deduped_df = NearDedup().keep_one(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df.select("doc_id", "text"), unique_rows)


def test_empty_table(spark):
    assert NearDedup().classes(documents(spark, [])).collect() == []
