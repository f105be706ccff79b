"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded_words(text):
    normalized = ("".join(filter(str.isalnum, word.lower())) for word in words(text))
    return [word for word in normalized if word]


def windows(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def covered_positions(starts, width):
    return {start + offset for start in starts for offset in range(width)}


def remove_repeated_windows(rows, width):
    """Return each row's words, excluding windows that also occur in a row with a smaller id."""
    min_id_by_window = {}
    for doc_id, text in rows:
        for window in windows(words(text), width) if doc_id is not None else ():
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))

    def remaining_words(doc_id, doc_words):
        indexed_windows = enumerate(
            windows(doc_words, width) if doc_id is not None else ()
        )
        removed = covered_positions(
            (
                start
                for start, window in indexed_windows
                if min_id_by_window[window] < doc_id
            ),
            width,
        )
        return [
            word for position, word in enumerate(doc_words) if position not in removed
        ]

    return [remaining_words(doc_id, words(text)) for doc_id, text in rows]


def text_statistics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(doc_words, 5))
    repeat_starts = (
        start
        for start, window in enumerate(windows(doc_words, 5))
        if counts[window] > 1
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_duplicates = len(lines) - len(set(lines))
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        n_duplicates,
        len(covered_positions(repeat_starts, 5)),
    )


def common_subsequence_length(a, b):
    row = [0] * (len(b) + 1)
    for a_item in a:
        prev_row, row = row, [0]
        for j, b_item in enumerate(b):
            row.append(
                prev_row[j] + 1 if a_item == b_item else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def near_duplicate_clusters(texts, threshold=Fraction(4, 5)):
    """Map each id to the smallest id in its connected component of similar texts."""
    normalized = {doc_id: folded_words(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: windows(doc_words, min(5, len(doc_words)))
        for doc_id, doc_words in normalized.items()
    }
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_matches = threshold * max(len(shingles[a]), len(shingles[b]))
        if clusters[a] == clusters[b] or set(shingles[a]).isdisjoint(shingles[b]):
            continue
        if common_subsequence_length(shingles[a], shingles[b]) >= min_matches:
            low, high = sorted([clusters[a], clusters[b]])
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def greedy_tiles(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(i, j):
        pairs = zip(pattern[i:], text[j:])
        return [*(a == b and a is not None for a, b in pairs), False].index(False)

    while True:
        matches = (
            (-match_length(i, j), i, j)
            for i in range(len(pattern))
            for j in range(len(text))
        )
        neg_length, i, j = min(matches, default=(0, 0, 0))
        if -neg_length < min_length:
            return tiles
        tiles.append((i, j, -neg_length))
        pattern[i : i - neg_length] = text[j : j - neg_length] = [None] * -neg_length


def maximal_segments(scores, start=0, end=None):
    """Find the highest-scoring segment (shortest on ties), then recurse to its left and right."""
    end = len(scores) if end is None else end
    spans = combinations(range(start, end + 1), 2)
    score, _, low, high = max(
        ((sum(scores[i:j]), i - j, i, j) for i, j in spans), default=[0] * 4
    )
    if score <= 0:
        return []
    left = maximal_segments(scores, start, low)
    right = maximal_segments(scores, high, end)
    return [*left, (low, high, score), *right]
