"""Line-level text cleaning: remove non-prose lines, then reject documents that lose too much text.

All logic uses row-level built-in Spark functions, so no shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from trailmart.llm import documents

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_SENTENCE_END_PATTERN = "[.!?…。！？؟।]"
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&<>@~^=+]{2,}"
_SEPARATOR_PATTERN = "[|»«›‹•·>]"
_REPEAT_WINDOW = 5

# Patterns for navigation menu entries, matched against the whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "about( us)?",
    "contact( us)?",
    "(log|sign) ?(in|out|up)",
    "(next|previous)( page| post)?",
    "(read|load|show) more",
    "back to top",
    "skip to (main )?content",
)

# Patterns for phrases found in legal notices, banners and placeholder text.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "licen[sc]ed under",
    "under the .{1,40} licen[sc]e",
    "(privacy|cookie) policy",
    "terms (of use|of service|and conditions)",
    "(uses?|accept( all)?) cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class LineCleaner:
    """Removes lines using three rules, attributing each removal to the first rule that fails.

    - navigation: a menu entry, or short entries delimited by separators such as `|`.
    - boilerplate: a short line containing a boilerplate phrase.
    - punctuation: no sentence-ending punctuation, or too many runs such as `!!` per word.

    Text is split on line feeds, and blank lines are kept. Null text is treated as empty: all its
    counts are 0 and it is rejected as too short. Each row is evaluated independently.

    Attributes:
        max_loss: Maximum fraction of word characters removed before a document is rejected.
        min_words, max_repeat_percent: Document-level thresholds, checked before removing lines.
        max_menu_entry_words: Maximum average words per delimited entry for a line to be a menu.
        max_boilerplate_words: Longer lines are exempt from the boilerplate rule.
        max_mark_runs: Maximum number of punctuation runs per word in a line.
    """

    max_loss: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20
    max_menu_entry_words: int = 4
    max_boilerplate_words: int = 30
    max_mark_runs: float = 0.3
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, document-level metrics, filter flags and `clean_text` for each row.

        `word_chars` counts the code points in words. `n_dup_lines` counts non-blank lines that
        duplicate an earlier line. `n_repeat_words` counts words in 5-grams that occur more than
        once. `base_failed` is true if the text is too short or too repetitive. `kept` is true if it
        is neither and `removed_chars` is within the `max_loss` limit. `n_<rule>_lines` counts the
        lines removed by each rule.
        """
        text, lines = col("text"), col("lines")
        removed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
        retained_lines = F.filter(lines, lambda line: line["rule"].isNull())
        non_blank_lines = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))

        parsed_df = documents.select_id_and_text(docs).withColumns(
            {
                "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
                "lines": transform(split(text, "\n"), self._judged),
            }
        )
        metrics_df = parsed_df.select(
            "doc_id",
            _count(col("words")).alias("n_words"),
            length(array_join("words", "")).cast("long").alias("word_chars"),
            regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            _evaluate_once(
                non_blank_lines, lambda arr: _count(arr) - _count(array_distinct(arr))
            ).alias("n_dup_lines"),
            _count_repeated_words(col("words")).alias("n_repeat_words"),
            _count_word_chars(array_join(removed_lines["text"], "")).alias(
                "removed_chars"
            ),
            *(
                _count_occurrences(lines["rule"], rule).alias(f"n_{rule}_lines")
                for rule in RULES
            ),
            array_join(retained_lines["text"], "\n").alias("clean_text"),
        )
        is_too_short = col("n_words") < self.min_words
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        is_within_max_loss = col("removed_chars") <= self.max_loss * col("word_chars")
        base_failed = is_too_short | is_repetitive
        return metrics_df.withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & is_within_max_loss}
        )

    def _judged(self, line: Column) -> Column:
        """Return a struct of the line's `text` and the first `rule` it fails (null if none)."""
        navigation_pattern = rf"(?iU)^\W*+({_regex_union(self.navigation_labels)})\W*+$"
        boilerplate_pattern = f"(?iu){_regex_union(self.boilerplate_phrases)}"

        def get_first_failed_rule(n_words: Column) -> Column:
            # Standalone separators also count towards n_words.
            min_separators = greatest(lit(2), n_words / (self.max_menu_entry_words + 1))
            is_menu = regexp_count(line, lit(_SEPARATOR_PATTERN)) >= min_separators
            is_boilerplate = (n_words <= self.max_boilerplate_words) & line.rlike(
                boilerplate_pattern
            )
            is_noisy = (
                regexp_count(line, lit(_PUNCTUATION_RUN_PATTERN))
                > self.max_mark_runs * n_words
            )
            return (
                when(n_words == 0, None)
                .when(is_menu | line.rlike(navigation_pattern), "navigation")
                .when(is_boilerplate, "boilerplate")
                .when(is_noisy | ~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
            )

        rule = _evaluate_once(
            regexp_count(line, lit(WORD_PATTERN)), get_first_failed_rule
        )
        return struct(line.alias("text"), rule.alias("rule"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-gram windows that occur more than once."""
    n_windows = greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0))

    def build_windows(all_words: Column) -> Column:
        return transform(
            array_repeat(lit(0), n_windows),
            lambda _, start: concat_ws(
                " ", F.slice(all_words, start + 1, _REPEAT_WINDOW)
            ),
        )

    def count_words_in_duplicates(windows: Column) -> Column:
        indexed_windows = transform(
            windows, lambda w, start: struct(w.alias("w"), start.alias("start"))
        )
        starts = _evaluate_once(sort_array(indexed_windows), _duplicate_window_starts)
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(_count_covered_words(sort_array(starts)))

    return _evaluate_once(
        _evaluate_once(words, build_windows), count_words_in_duplicates
    ).cast("long")


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(ordered, index - 1)
        next_window = get(ordered, index + 1)
        return (window["w"] == prev_window["w"]) | (window["w"] == next_window["w"])

    return F.filter(ordered, is_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows at `starts`, which must be sorted ascending."""

    def make_state(total: Column, end: Column) -> Column:
        return struct(total.alias("total"), end.alias("end"))

    def add_window(acc: Column, start: Column) -> Column:
        end = start + _REPEAT_WINDOW
        return make_state(acc["total"] + end - greatest(start, acc["end"]), end)

    return aggregate(starts, make_state(lit(0), lit(0)), add_window)["total"]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def _regex_union(patterns: tuple[str, ...]) -> str:
    return "|".join(patterns) or "(?!)"


def _count_word_chars(text: Column) -> Column:
    return length(translate(text, _WHITE_SPACE, "")).cast("long")


def _count_occurrences(values: Column, target: str) -> Column:
    return _count(F.filter(values, lambda value: value == target))


def _count(values: Column) -> Column:
    return size(values).cast("long")
