"""Order MinHash sketches (Marçais et al., 2019) and banded alignment to verify candidate pairs."""

import numpy as np

from trailmart.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    expand_ranges,
    find_runs,
    mix_hashes,
)

_USED_SENTINEL = np.iinfo(np.uint64).max
_POSITION_BITS = np.uint64(28)
_FIRST_BAND = 512


def hash_shingles(
    words: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count per text.

    A text with fewer than `width` words yields one shingle; a text with no words yields none.
    """
    widths = np.minimum(lengths, width)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    starts = expand_ranges(lengths_to_offsets(lengths)[:-1], counts)
    return RollingHash(words).of(starts, np.repeat(widths, counts)), counts


def label_occurrences(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its number of previous occurrences in the same text."""
    keys = hashes + mix_hashes(
        np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    )
    order = np.argsort(keys, kind="stable")
    run_starts, run_lengths = find_runs(keys[order])
    occurrence_index = np.empty(len(hashes), np.uint64)
    occurrence_index[order] = np.arange(len(hashes)) - np.repeat(
        run_starts, run_lengths
    )
    return mix_hashes(hashes + occurrence_index)


def sketch(
    hashes: np.ndarray, counts: np.ndarray, n_sketches: int, n_picks: int
) -> np.ndarray:
    """Return one row of `n_sketches` keys per text. Every text must have at least one shingle.

    Each key uses its own permutation to select the `n_picks` lowest occurrence-labelled shingles,
    then hashes them in text order. If a text has fewer shingles, all of them are used.
    """
    labelled_hashes = label_occurrences(hashes, counts)
    text_starts = lengths_to_offsets(counts)[:-1]
    positions = (np.arange(len(hashes)) - np.repeat(text_starts, counts)).astype(
        np.uint64
    )
    position_mask = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    multipliers = mix_hashes(
        mix_hashes(np.arange(1, n_sketches + 1, dtype=np.uint64))
    ) | np.uint64(1)

    keys = np.empty((len(counts), n_sketches), np.uint64)
    ranks = np.empty_like(labelled_hashes)
    for sketch_index, multiplier in enumerate(multipliers):
        # Pack the position into the low bits so that the minimum rank also gives the argmin.
        np.multiply(labelled_hashes, multiplier, out=ranks)
        ranks &= ~position_mask
        ranks |= positions
        selected = np.empty((n_picks, len(counts)), np.int64)
        for indices in selected:
            min_positions = (
                np.minimum.reduceat(ranks, text_starts) & position_mask
            ).astype(np.int64)
            indices[:] = text_starts + np.minimum(min_positions, counts - 1)
            ranks[indices] = _USED_SENTINEL
        key = np.full(len(counts), multiplier)
        for indices in np.sort(selected, axis=0):
            key = mix_hashes(key ^ hashes[indices])
        keys[:, sketch_index] = key
    return keys.view(np.int64)


def aligns(a: np.ndarray, b: np.ndarray, matches: int) -> bool:
    """Return whether `a` and `b` have a common subsequence of at least `matches` elements."""
    # Elements missing from the other sequence and any common prefix or suffix need no alignment.
    a, b = a[np.isin(a, b)], b[np.isin(b, a)]
    for _ in range(2):
        min_length = min(len(a), len(b))
        prefix_length = int(
            np.argmax(np.append(a[:min_length] != b[:min_length], True))
        )
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
        matches = matches - prefix_length
    if matches <= 0 or matches > min(len(a), len(b)):
        return matches <= 0

    # A qualifying alignment skips few enough elements to stay within a diagonal band. Long
    # near-duplicates usually fit a much narrower band, so try narrow bands first.
    slack = _FIRST_BAND
    max_slack = min(len(a), len(b)) - matches
    while slack < max_slack:
        if _aligns_in_band(a, b, matches, slack):
            return True
        slack *= 4
    return _aligns_in_band(a, b, matches, max_slack)


def _aligns_in_band(a: np.ndarray, b: np.ndarray, matches: int, slack: int) -> bool:
    """Return whether a banded alignment of `a` and `b` matches at least `matches` elements.

    The band covers the diagonals between the DP matrix's start and end corners, plus `slack`
    diagonals on each side.
    """
    lower_width = slack + max(len(a) - len(b), 0)
    upper_width = slack + max(len(b) - len(a), 0)
    lcs_lengths = np.zeros(len(b) + 1, np.int32)
    for row, element in enumerate(a):
        low = max(row - lower_width, 0)
        high = min(row + upper_width + 1, len(b))
        diagonal_scores = lcs_lengths[low:high] + (b[low:high] == element)
        band = lcs_lengths[low + 1 : high + 1]
        np.maximum.accumulate(np.maximum(diagonal_scores, band), out=band)
        if band[-1] >= matches or band[-1] + len(a) - row - 1 < matches:
            break
    return bool(band[-1] >= matches)
