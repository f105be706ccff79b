"""Sparse document features: text statistics, hashed words and hashed metadata."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailmart.llm.arrays import RollingHash, find_runs
from trailmart.llm.words import Words, hash_strings

# Each pattern defines one statistic: the fraction of a text's words that match it.
_WORD_SHAPES = {
    "upper_case": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised": r"^\p{Lu}",
    "with_digit": r"\pN",
    "with_symbol": r"[\pS#%&*@_\\]",
    "without_letter": r"^\PL+$",
    "ends_sentence": r"[.!?…。]$",
}
STATISTICS = (
    "constant",
    *_WORD_SHAPES,
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_words",
    "commonest_word",
    "repeated_triples",
)

_VALUE_BITS = 40


def extract_text_features(
    texts: pa.Array, metadata: pa.ListArray, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened feature indices and values, and the number of entries per text.

    The lowest indices are reserved for `STATISTICS`, which come first for every text. Words and
    metadata strings are hashed into the remaining indices. Word values are L2-normalised, so their
    scale does not depend on the text length.
    """
    words = Words.split(texts)
    n_texts = len(texts)
    n_words = np.maximum(words.lengths, 1)

    def hash_to_indices(strings: pa.Array) -> np.ndarray:
        n_buckets = np.uint64(n_features - len(STATISTICS))
        return len(STATISTICS) + (hash_strings(strings) % n_buckets).astype(np.int64)

    rows, codes, counts = _count_pairs(words.text_numbers(), words.codes)
    statistics = _compute_statistics(texts, words, rows, codes, counts / n_words[rows])
    rows, word_indices, counts = _count_pairs(
        words.text_numbers(), hash_to_indices(words.vocabulary)[words.codes]
    )
    metadata_rows = np.arange(n_texts).repeat(metadata.value_lengths().to_numpy())

    blocks = [
        (*np.indices(statistics.shape).reshape(2, -1), statistics.ravel()),
        (rows, word_indices, np.sqrt(counts / n_words[rows])),
        (
            metadata_rows,
            hash_to_indices(metadata.flatten()),
            np.ones(len(metadata_rows)),
        ),
    ]
    rows, indices, values = map(np.concatenate, zip(*blocks))
    order = np.argsort(rows, kind="stable")
    return (
        indices[order].astype(np.int32),
        values[order].astype(np.float32),
        np.bincount(rows),
    )


def _count_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, value) pairs and their counts."""
    keys = np.sort(rows << _VALUE_BITS | values)
    starts, counts = find_runs(keys)
    return keys[starts] >> _VALUE_BITS, keys[starts] & ((1 << _VALUE_BITS) - 1), counts


def _compute_statistics(
    texts: pa.Array,
    words: Words,
    rows: np.ndarray,
    codes: np.ndarray,
    term_freqs: np.ndarray,
) -> np.ndarray:
    """Compute one row of `STATISTICS` per text from its relative term frequencies."""

    def mean_over_words(vocabulary_values: pa.Array) -> np.ndarray:
        values = vocabulary_values.to_numpy(zero_copy_only=False)[codes]
        return np.bincount(rows, term_freqs * values, len(texts))

    max_term_freq = np.zeros(len(texts))
    np.maximum.at(max_term_freq, rows, term_freqs)
    starts, trigram_rows = words.windows(3)
    trigram_hashes = RollingHash(words.hashes()).of(starts, 3) >> np.uint64(
        64 - _VALUE_BITS
    )
    trigram_rows, _, trigram_counts = _count_pairs(
        trigram_rows, trigram_hashes.astype(np.int64)
    )
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    n_words = np.maximum(words.lengths, 1)

    shape_masks = (
        pc.match_substring_regex(words.vocabulary, p) for p in _WORD_SHAPES.values()
    )
    # Scale the log features so that, like the ratio features, they mostly lie between 0 and 1.
    columns = [
        np.ones(len(texts)),
        *map(mean_over_words, shape_masks),
        np.log1p(words.lengths) / 10,
        np.log1p(mean_over_words(pc.utf8_length(words.vocabulary))) / 3,
        np.log1p(words.lengths / n_lines) / 10,
        np.bincount(rows, minlength=len(texts)) / n_words,
        max_term_freq,
        np.bincount(trigram_rows, trigram_counts - 1, len(texts)) / n_words,
    ]
    return np.stack(columns, axis=1)
