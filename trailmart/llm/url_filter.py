"""URL filtering with manually maintained site rules, falling back to mined token rules.

FP-growth finds the token itemsets that are frequent among unwanted URLs. Those with high confidence
become association rules, which are matched to URLs at scale through an inverted index. No Python
code runs on the executors.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from trailmart.operators.joins import broadcast_if_small
from trailmart.operators.skew import get_shuffle_partitions
from trailmart.runtime import materialize

# Keywords that flag a page's content as gambling, drugs, adult material or spam.
UNWANTED_TOPICS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


class SiteRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def host(url: Column) -> Column:
    """Extract the text from the first `://` to `/`, `?` or `#`, lowercasing A-Z; empty if absent."""
    raw_host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(raw_host, ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`; empty if the URL is null or lacks `://`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def tokens(url: Column) -> Column:
    """Return a URL's distinct lowercase tokens, each prefixed with `host:`, `path:` or `query:`."""
    query = regexp_extract(coalesce(url, lit("")), r"://[^?#]*\?([^#]*)", 1)

    def tokenize(component: Column, prefix: str) -> Column:
        words = regexp_extract_all(lower(component), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(prefix), word))

    token_arrays = (
        tokenize(host(url), "host:"),
        tokenize(path(url), "path:"),
        tokenize(query, "query:"),
    )
    return array_distinct(concat(*token_arrays))


def label_by_content(
    pages: DataFrame, topics: Iterable[str] = UNWANTED_TOPICS
) -> DataFrame:
    """Label the `url` of each page with non-null HTML as `unwanted` if the HTML has a topic keyword.

    Rules mined from these labels let the next crawl skip similar pages without fetching them.
    """
    is_unwanted = col("html").rlike(rf"(?i)\b({'|'.join(topics)})\b")
    return pages.filter(isnotnull("html")).select("url", is_unwanted.alias("unwanted"))


@dataclass(frozen=True)
class RuleMiner:
    """Mines association rules of the form "a URL with all these tokens is unwanted".

    Attributes:
        min_support: minimum fraction of the unwanted URLs that a rule must match.
        min_urls: minimum support as an absolute count, which matters when there are few labels.
        min_confidence: minimum fraction of a rule's labelled matches that must be unwanted.
        max_tokens: maximum number of tokens per URL passed to FP-growth, highest confidence first.
            The cap is needed because FP-growth enumerates every subset of a frequent URL. A pruned
            search covers the longer URLs, so this value does not affect the mined rules.
    """

    min_support: float = 0.01
    min_urls: int = 2
    min_confidence: float = 0.9
    max_tokens: int = 10

    def mine(self, labelled_urls: DataFrame) -> DataFrame:
        """Return each rule's sorted `tokens`, `index_token` (rarest), `support` and `confidence`.

        `labelled_urls` must have a `url` and a boolean `unwanted` column. Rows with a null in
        either are ignored. URLs are deduplicated, and count as unwanted if any of their rows is. A
        rule is pruned if a proper subset of its tokens is also a rule. The result is empty if there
        are no unwanted URLs.
        """
        urls = materialize(
            labelled_urls.dropna(subset=["url", "unwanted"])
            .groupBy("url")
            .agg(lit(1).alias("n_urls"), F.max("unwanted").cast("int").alias("support"))
            .select("n_urls", "support", tokens(col("url")).alias("url_tokens"))
            .withColumn("number", monotonically_increasing_id())
        )
        n_unwanted = urls.filter("support = 1").count()
        min_count = max(self.min_urls, self.min_support * n_unwanted)
        exploded = urls.withColumn("token", explode("url_tokens"))
        frequent_tokens = _compute_rule_stats(exploded, "token").filter(
            col("support") >= min_count
        )
        frequent_tokens = frequent_tokens.selectExpr(
            "token", "n_urls AS frequency", "confidence"
        )
        frequent_tokens = broadcast_if_small(materialize(frequent_tokens))

        ranked_tokens = sort_array(
            collect_list(struct("confidence", "token")), asc=False
        )
        baskets = materialize(
            exploded.join(frequent_tokens, "token")
            .groupBy("number", "n_urls", "support")
            .agg(ranked_tokens["token"].alias("url_tokens"))
        )
        candidates = self._itemsets(
            baskets, frequent_tokens, min_count / max(n_unwanted, min_count)
        )
        # Most URLs share the same frequent tokens, so deduplicate the baskets and match each once.
        distinct_baskets = materialize(
            _compute_rule_stats(baskets, "url_tokens").drop("confidence")
        )
        itemsets = _compute_rule_stats(
            _matches(distinct_baskets, candidates), "tokens", "index_token"
        )
        for level_itemsets in self._sets_of_long_urls(
            distinct_baskets, frequent_tokens, min_count
        ):
            itemsets = itemsets.union(level_itemsets.select(itemsets.columns))
        meets_thresholds = (col("support") >= min_count) & (
            col("confidence") >= self.min_confidence
        )
        return _prune_redundant_rules(
            materialize(itemsets.filter(meets_thresholds).drop("n_urls").distinct())
        )

    def _itemsets(
        self, baskets: DataFrame, frequent_tokens: DataFrame, min_support: float
    ) -> DataFrame:
        """Return the frequent `tokens` itemsets of unwanted URLs; `index_token` is the rarest item."""
        items = F.slice("url_tokens", 1, self.max_tokens).alias("items")
        fp_growth = FPGrowth(
            minSupport=min_support,
            numPartitions=get_shuffle_partitions(baskets.sparkSession),
        )
        model = fp_growth.fit(baskets.filter("support = 1").select(items))
        return materialize(
            model.freqItemsets.select(sort_array("items").alias("tokens"))
            .withColumn("token", explode("tokens"))
            .join(frequent_tokens, "token")
            .groupBy("tokens")
            .agg(F.min(struct("frequency", "token"))["token"].alias("index_token"))
        )

    def _sets_of_long_urls(
        self, distinct_baskets: DataFrame, frequent_tokens: DataFrame, min_count: float
    ) -> Iterator[DataFrame]:
        """Yield itemsets and their statistics, level by level, for URLs truncated for FP-growth.

        Itemsets are extended from rare tokens to common ones. Extension stops once an itemset is a
        rule, or once its last token excludes no additional wanted URL: any rule extending it would
        also hold without that token.
        """
        is_long = size("url_tokens") > self.max_tokens
        long_urls = distinct_baskets.filter(is_long & (col("support") > 0)).select(
            "url_tokens"
        )
        sort_key = struct("frequency", "token")
        prefixes = long_urls.selectExpr(
            "url_tokens",
            "cast(array() AS array<string>) AS tokens",
            "string(NULL) AS index_token",
            "struct(0L AS frequency, '' AS token) AS last",
            "bigint(NULL) AS n_wanted",
        )
        while not prefixes.isEmpty():
            candidates = materialize(
                prefixes.withColumn("token", explode("url_tokens"))
                .join(frequent_tokens, "token")
                .filter(sort_key > col("last"))
                .select(
                    sort_array(array_append("tokens", col("token"))).alias("tokens"),
                    coalesce("index_token", "token").alias("index_token"),
                    sort_key.alias("last"),
                    col("n_wanted").alias("n_wanted_before"),
                )
                .distinct()
            )
            itemsets = materialize(
                _compute_rule_stats(
                    _matches(distinct_baskets, candidates), *candidates.columns
                )
                .withColumn("n_wanted", col("n_urls") - col("support"))
                .filter(
                    (col("support") >= min_count)
                    & expr("NOT n_wanted <=> n_wanted_before")
                )
            )
            yield itemsets
            prefixes = _matches(
                long_urls, itemsets.filter(col("confidence") < self.min_confidence)
            )


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Iterable[SiteRule] = ()
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the site `rule`, `verdict` and `mined_rule` for each row.

    The longest matching site rule takes precedence, with ties going to the first one listed. If
    none matches, a URL is blocked when it contains all tokens of a mined rule. In both cases,
    `mined_rule` and `confidence` report the matching mined rule with the highest confidence. A null
    URL has an empty host and path and is allowed. Each row is classified by its own URL, regardless
    of its id.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    page_urls = pages.select("page_id", url.alias("url"))
    best_rule = F.max(struct("confidence", "support", "tokens")).alias("mined")
    matched = _matches(
        page_urls.select("url", tokens(col("url")).alias("url_tokens")), mined_rules
    )
    blocked_urls = broadcast_if_small(
        materialize(matched.groupBy("url").agg(best_rule))
    )

    page_urls = page_urls.join(blocked_urls, "url", "left")
    page_urls = page_urls.withColumns(
        {"host": host(col("url")), "path": path(col("url"))}
    )
    mined_verdict = when(isnull("mined"), "allow").otherwise("block")
    return page_urls.withColumn("site", _longest_matching_rule(site_rules)).select(
        "page_id",
        "host",
        "path",
        "site.rule",
        coalesce("site.verdict", mined_verdict).alias("verdict"),
        array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to the rules whose tokens it contains. Each rule is indexed by one token only."""
    postings = urls.withColumn("index_token", explode("url_tokens"))
    candidates = postings.join(broadcast_if_small(rules), "index_token")
    return candidates.filter(size(array_except("tokens", "url_tokens")) == 0)


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop the rules whose tokens are a proper superset of another rule's."""
    # Most redundant rules still hold with one token removed, so an equi-join eliminates them first.
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    redundant = rules.select("tokens", explode(subsets).alias("shorter")).join(
        rules.select(col("tokens").alias("shorter")), "shorter"
    )
    remaining = materialize(rules.join(redundant, "tokens", "left_anti"))
    supersets = _matches(
        remaining.selectExpr("tokens AS url_tokens"), remaining
    ).filter("tokens != url_tokens")
    return materialize(
        remaining.join(
            supersets.selectExpr("url_tokens AS tokens"), "tokens", "left_anti"
        )
    )


def _compute_rule_stats(urls: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `n_urls`, `support` (unwanted count) and `confidence` (unwanted fraction) by key."""
    return urls.groupBy(*keys).agg(
        F.sum("n_urls").alias("n_urls"),
        F.sum("support").alias("support"),
        (F.sum("support") / F.sum("n_urls")).alias("confidence"),
    )


def _longest_matching_rule(site_rules: Iterable[SiteRule]) -> Column:
    """Return the `rule` and `verdict` of the longest match on `host` and `path`, or null if none."""

    def match_rule(rule: SiteRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("rule"), verdict.alias("verdict"))
        return when(host_matches & col("path").startswith(rule.path), result)

    sorted_rules = sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    null_rule = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), null_rule)
