import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import assert_rows, documents, edge_case_rows, random_words, text
from trailmart.llm.substring_dedup import SubstringDedup


def assert_matches_brute_force(spark, rows, dedup):
    results = dedup.find(documents(spark, rows)).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, brute_force.words(r.kept_text))
        for r in results
    ]
    expected = [
        (
            doc_id,
            len(brute_force.words(doc_text)),
            len(brute_force.words(doc_text)) - len(kept_words),
            kept_words,
        )
        for (doc_id, doc_text), kept_words in zip(
            rows, brute_force.remove_repeated_windows(rows, dedup.min_words)
        )
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert any(row.n_removed for row in results)


@pytest.mark.parametrize(
    "dedup",
    [
        SubstringDedup(),
        SubstringDedup(hot_anchor_pieces=1),
        SubstringDedup(3, block_bytes=2_000),
    ],
)
def test_overlapping_repeats_with_small_vocabulary(spark, dedup):
    rng = random.Random(0)
    rows = [(n, text(rng.choices("ab", k=rng.randrange(80)))) for n in range(300)]
    assert_matches_brute_force(spark, rows, dedup)


def test_handles_edge_case_rows_hot_keys_and_repetitive_text(spark):
    passage = random_words(0, 60)
    rows = [
        (n, text(random_words(n, 20), passage, random_words(n + 500, n % 9)))
        for n in range(1, 300)
    ]
    rows += [(n, text(passage)) for n in range(300, 600)]
    rows += [
        (700, "la " * 3_000),
        (701, "la " * 40),
        (702, text(random_words(9_001, 500))),
    ]
    assert_matches_brute_force(
        spark, rows + edge_case_rows(), SubstringDedup(hot_anchor_pieces=50)
    )


def test_removes_only_full_windows_from_later_documents(spark):
    rows = [
        (2, "x\ty  a b\nc\n\nz a b"),
        (1, "a b c a b c"),
        (3, "a b C"),
        (4, "a b c"),
        (5, None),
        (6, " "),
    ]
    docs = documents(spark, rows)
    dedup = SubstringDedup(min_words=3)
    second_doc = dedup.find(docs).filter("doc_id = 2").first()
    assert second_doc[1:] == (8, 3, [(2, 5)], "x\ty  z a b")

    deduped_df = dedup.remove(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text"), [(2, "x\ty  z a b"), *rows[1:3], *rows[4:]]
    )


def test_full_texts_are_shuffled_once(spark, sample_dir):
    result_df = SubstringDedup().find(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def test_block_count_and_size_are_bounded_at_scale():
    assert SubstringDedup().block_count(1 << 30) == 256
    n_blocks = SubstringDedup().block_count(10**14)
    assert n_blocks < 3_000_000 and 10**14 / n_blocks < 50_000_000


def test_empty_table(spark):
    assert SubstringDedup().remove(documents(spark, [])).collect() == []
