import random

from tests.llm import brute_force
from tests.llm.corpora import assert_rows, documents, edge_case_rows, random_words, text
from trailmart.llm.line_cleaning import LineCleaner

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", "\r", "#😀 "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 70))) for n in range(300)
    ] + edge_case_rows()
    rows.append((500, "la " * 50_000))
    stats = [(n, *brute_force.text_statistics(doc_text)) for n, doc_text in rows]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in stats]
    cleaned_df = LineCleaner().clean(documents(spark, rows))
    assert_rows(cleaned_df.select("doc_id", *STATISTICS, "base_failed"), expected)
    assert cleaned_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_removes_matching_lines(spark):
    valid_lines = [
        text(random_words(1, 40)) + ", says our privacy policy.",
        "",
        "Is 2 > 1? Yes!",
        "好。",
    ]
    navigation = ["Home | Products | Help", " » Log in "]
    boilerplate = ["© 2020 Nobody. All rights reserved.", "This site uses cookies."]
    punctuation = ["a heading without any mark", "BUY!! NOW!! CHEAP$$$"]
    lines = [
        *navigation,
        *valid_lines[:2],
        *boilerplate,
        *valid_lines[2:],
        *punctuation,
    ]
    row = LineCleaner().clean(documents(spark, [(1, "\n".join(lines))])).first()
    assert row.clean_text == "\n".join(valid_lines)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 2, 2)
    removed_text = "".join(navigation + boilerplate + punctuation)
    assert row.removed_chars == len(removed_text.replace(" ", ""))
    assert row.kept


def test_rejects_document_when_more_than_half_is_removed(spark):
    sentence = "a b c d e f g h i."
    rows = [(size, f"{sentence}\n{'x' * size}") for size in (10, 11)]
    cleaned_df = LineCleaner().clean(documents(spark, rows))
    expected = [(10, False, True), (11, False, False)]
    assert_rows(cleaned_df.select("doc_id", "base_failed", "kept"), expected)


def test_empty_table_and_plan_has_no_shuffle_or_python_udf(spark):
    cleaned_df = LineCleaner().clean(documents(spark, []))
    assert cleaned_df.collect() == []
    plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
