"""Mine frequent sequences and itemsets with exact support counts."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    collect_list,
    concat,
    flatten,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from trailmart.marts.page import PATH_SORT_COLUMNS
from trailmart.operators.flatten import PLAN_OPTIONS, SESSION_KEYS
from trailmart.operators.groups import Groups
from trailmart.operators.measures import last_non_null, row_position, lag_value
from trailmart.reports.navigation import group_views_by_session
from trailmart.rules import SiteRules
from trailmart.runtime import materialize


def frequent_page_sequences(
    events: DataFrame,
    min_support: float = 0.002,
    min_sessions: int = 3,
    max_length: int = 5,
) -> DataFrame:
    """Find frequent sequences of two or more page paths across sessions, allowing gaps.

    PrefixSpan takes one array per session, so each hot (oversized) session is first pruned to a
    short sequence that supports exactly the same frequent patterns.
    """
    grouped = group_views_by_session(events, "page_path")
    views = grouped.ordinary
    unpruned_session_count = None
    if grouped.hot is not None:
        session_paths = materialize(
            grouped.rows().select(*SESSION_KEYS, "page_path").distinct()
        )
        unpruned_session_count = session_paths.select(*SESSION_KEYS).distinct().count()
        frequent_paths = _find_frequent_paths(
            session_paths,
            _min_support_count(unpruned_session_count, min_support, min_sessions),
        )
        candidate_views = grouped.hot.rows.join(
            frequent_paths, "page_path", "left_semi"
        )
        views = views.unionByName(prune_redundant_views(candidate_views, max_length))

    view = struct(*PATH_SORT_COLUMNS, array("page_path").alias("item"))
    sorted_views = sort_array(collect_list(view))
    session_sequences = views.groupBy(*SESSION_KEYS).agg(
        sorted_views["item"].alias("sequence")
    )
    sequences = materialize(session_sequences.select("sequence"))
    sequence_count = sequences.count()
    # A hot session with no frequent path is pruned entirely, but still counts toward the total.
    session_count = unpruned_session_count or sequence_count
    min_count = _min_support_count(session_count, min_support, min_sessions)
    prefix_span = PrefixSpan(
        minSupport=_count_to_support(min_count, sequence_count),
        maxPatternLength=max_length,
    )
    patterns = prefix_span.findFrequentSequentialPatterns(sequences)
    return patterns.filter(
        (array_size("sequence") >= 2) & (col("freq") >= min_count)
    ).select(
        flatten("sequence").alias("pattern"),
        col("freq").alias("session_cnt"),
        (col("freq") / session_count).alias("support"),
    )


def prune_redundant_views(views: DataFrame, max_length: int) -> DataFrame:
    """Keep only views used by the earliest match of some pattern of up to `max_length` paths.

    The pruned session contains such a pattern if and only if the original does, and its size
    depends on the number of distinct paths rather than the session length. A view is reachable if
    it is the first occurrence of its path, either overall or after a view reached by a shorter match.
    """
    numbered = Groups.of(views, *SESSION_KEYS).with_sequence(
        PATH_SORT_COLUMNS, number=row_position()
    )
    with_previous_occurrence = Groups.of(
        materialize(numbered.rows()), *SESSION_KEYS, "page_path"
    ).with_sequence(["number"], same_path_before=lag_value("number"))
    sessions = Groups.of(materialize(with_previous_occurrence.rows()), *SESSION_KEYS)
    is_reachable = is_first_occurrence = isnull("same_path_before")
    for length in range(1, max_length):
        last_reachable_position = last_non_null(
            when(is_reachable, col("number")), include_row=False
        )
        sessions = sessions.with_sequence(
            ["number"], **{f"reached_{length}": last_reachable_position}
        )
        is_reachable = is_first_occurrence | (
            col(f"reached_{length}") >= col("same_path_before")
        )
    return sessions.rows().filter(is_reachable).select(views.columns)


def plan_option_itemsets(
    events: DataFrame, rules: SiteRules, min_support: float = 0.02, min_quotes: int = 2
) -> DataFrame:
    """Find frequent `option=value` itemsets among the event mart's quote events."""
    items = array_compact(
        array(*(concat(lit(f"{name}="), name) for name in PLAN_OPTIONS))
    )
    quotes = materialize(events.filter(rules.is_quote()).select(items.alias("items")))
    quote_count = quotes.count()
    min_count = _min_support_count(quote_count, min_support, min_quotes)
    fp_growth = FPGrowth(minSupport=_count_to_support(min_count, quote_count))
    return (
        fp_growth.fit(quotes)
        .freqItemsets.filter(col("freq") >= min_count)
        .select(
            sort_array("items").alias("option_set"),
            col("freq").alias("quote_cnt"),
            (col("freq") / quote_count).alias("support"),
        )
    )


def _find_frequent_paths(session_paths: DataFrame, min_count: int) -> DataFrame:
    return materialize(
        session_paths.groupBy("page_path").count().filter(col("count") >= min_count)
    )


def _min_support_count(total: int, min_support: float, min_count: int) -> int:
    return max(min_count, math.ceil(Fraction(str(min_support)) * total))


def _count_to_support(count: int, total: int) -> float:
    """Return a support fraction that MLlib rounds to exactly `count` despite floating-point error."""
    return min(1.0, (count - 0.5) / max(total, 1))
