"""Small synthetic corpora for tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import to_sorted_rows

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key block digest size keys node label fold score words lines n_words passages segments "
    "kept_text class_id host path tokens site mined payload original metadata item token_ids"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "  two  spaces\n\nand ▁marks▁ at the end ",
    "no\xa0break　wide\x1cseparator\x85next\x0bvertical\0null line",
    "It's 1½ o'clock: ΑΣ İß é́ 한국어 😀👩‍👩‍👧 ﻿�",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "#$%&*|<>",
]


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate pseudo-random words. Different seeds share only isolated words, by chance."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfklmnprstv" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=2)) for _ in range(n_words)]


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text and word, a duplicate row and id, and null ids."""
    long_texts = [text(random_words(9_001, 60_000)), "ab" * 20_000]
    duplicate_row = (-7, text(random_words(9_002, 30)))
    id_edge_cases = [
        duplicate_row,
        duplicate_row,
        (-7, text(random_words(9_003, 30))),
        (None, duplicate_row[1]),
        (None, None),
    ]
    return [*enumerate(EDGE_CASE_TEXTS + long_texts, 9_000), *id_edge_cases]


def assert_rows(actual: DataFrame, expected) -> None:
    actual_counts = Counter(map(repr, to_sorted_rows(actual)))
    expected_counts = Counter(map(repr, expected))
    extra, missing = (
        [row[:100] for row in rows]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {extra[:5]}, missing: {missing[:5]}"
