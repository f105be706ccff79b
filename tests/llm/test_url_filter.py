"""Test URL classification and rule mining. All URLs and pages are synthetic."""

import random
from itertools import combinations

import pytest

from tests.llm.corpora import assert_rows, with_conflicting_columns
from trailmart.llm.queries import SITE_RULES
from trailmart.llm.url_filter import RuleMiner, classify_urls, label_by_content

RULE_COLUMNS = (
    "tokens array<string>, index_token string, support long, confidence double"
)


def make_labelled_urls(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "url string, unwanted boolean")
    )


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string")
    )


def test_longest_matching_site_rule_takes_precedence(spark, no_broadcasts):
    long_path = "/a" * 50_000
    cases = {
        "HTTP://Sub.Example.NET/en/1?q": (
            "sub.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/#x": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x?y://org/fr/\n://net/": ("org", "/fr/\n://net/", "org/fr/", "allow"),
        "http://ÄB.planet/": ("Äb.planet", "/", None, "allow"),
        "http://win.org/fr/prize": ("win.org", "/fr/prize", "org/fr/", "allow"),
        "http://win.org/big-PRIZE": ("win.org", "/big-PRIZE", None, "block"),
        "http://prize.org/win": ("prize.org", "/win", None, "allow"),
        f"http://win.org{long_path}": ("win.org", long_path, None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *((None, url) for url in cases), *enumerate(cases)]
    mined_rules_df = spark.createDataFrame(
        [(["host:win", "path:prize"], "host:win", 5, 1.0)], RULE_COLUMNS
    )
    classified_df = classify_urls(pages(spark, rows), mined_rules_df, SITE_RULES)
    assert_rows(
        classified_df.drop("mined_rule", "confidence"),
        [(page_id, *cases[url]) for page_id, url in rows],
    )


@pytest.mark.parametrize("max_tokens", [10, 2])
def test_mined_rules_match_brute_force_search(spark, max_tokens):
    rng = random.Random(0)
    vocabulary = [f"path:{word}" for word in "abcdefgh"]
    a, b, c, d, e, *_ = vocabulary
    baskets = [set(rng.sample(vocabulary, rng.randrange(1, 6))) for _ in range(400)]
    labels = [
        {a, b} <= basket or {c, d, e} <= basket or rng.random() < 0.05
        for basket in baskets
    ]

    def compute_rule_metrics(tokens):
        matched_labels = [
            label for basket, label in zip(baskets, labels) if basket >= set(tokens)
        ]
        return sum(matched_labels), sum(matched_labels) / max(len(matched_labels), 1)

    def meets_thresholds(tokens):
        support, confidence = compute_rule_metrics(tokens)
        return support >= 0.05 * sum(labels) and confidence >= 0.9

    expected = [
        (list(tokens), *compute_rule_metrics(tokens))
        for size in range(1, 6)
        for tokens in combinations(vocabulary, size)
        if meets_thresholds(tokens)
        and not any(map(meets_thresholds, combinations(tokens, size - 1)))
    ]
    assert [rule[0] for rule in expected] == [[a, b], [c, d, e]]
    urls = [
        f"x:///{'/'.join(basket)}#{n}".replace("path:", "")
        for n, basket in enumerate(baskets)
    ]
    rows = [
        *zip(urls, labels),
        *[(urls[0], labels[0])] * 50,
        (None, True),
        (urls[1], None),
    ]
    rules_df = RuleMiner(min_support=0.05, max_tokens=max_tokens).mine(
        make_labelled_urls(spark, rows)
    )
    assert_rows(rules_df.drop("index_token"), expected)


def test_frequent_long_urls_avoid_combinatorial_explosion(spark):
    long_path = "/".join(f"part{n}" for n in range(200))
    hosts = enumerate(["bad", "ok"] * 5)
    rows = [(f"x://{host}/{long_path}#{n}", host == "bad") for n, host in hosts]
    assert_rows(
        RuleMiner().mine(make_labelled_urls(spark, rows)),
        [(["host:bad"], "host:bad", 5, 1.0)],
    )


def test_finds_rule_among_least_predictive_tokens_of_long_url(spark):
    noise_path = "/".join(f"part{n}" for n in range(12))
    paths = [
        f"{noise_path}/a/b",
        f"{noise_path}/a",
        f"{noise_path}/b",
        *["a", "b"] * 3,
    ] * 3
    rows = [(f"x:///{path}#{n}", path.endswith("a/b")) for n, path in enumerate(paths)]
    rules_df = RuleMiner().mine(make_labelled_urls(spark, rows))
    assert_rows(rules_df, [(["path:a", "path:b"], "path:a", 3, 1.0)])


def test_prunes_rule_subsumed_by_non_immediate_subset(spark):
    """`a` and `a b c` meet the thresholds, but neither `a b` nor `a c` does."""
    paths = [*["a"] * 40, *["a/b/c"] * 2, "a/b", "a/c", "b/c"]
    rows = [
        (f"x:///{path}#{n}", path in ("a", "a/b/c")) for n, path in enumerate(paths)
    ]
    assert_rows(
        RuleMiner().mine(make_labelled_urls(spark, rows)).select("tokens"),
        [(["path:a"],)],
    )


def test_content_labelling_matches_whole_words(spark):
    rows = [("a", "<b>Online CASINO</b>"), ("b", "alphabets"), ("c", ""), ("d", None)]
    labelled_df = label_by_content(
        spark.createDataFrame(rows, "url string, html string")
    )
    assert_rows(labelled_df, [("a", True), ("b", False), ("c", False)])


def test_handles_empty_tables(spark):
    rules_df = RuleMiner().mine(make_labelled_urls(spark, []))
    assert classify_urls(pages(spark, []), rules_df).collect() == []
    assert (
        classify_urls(pages(spark, [(1, "x://a/")]), rules_df).first().verdict
        == "allow"
    )
