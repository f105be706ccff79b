"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections.abc import Iterator

import numpy as np

from trailmart.llm.arrays import RollingHash, lengths_to_offsets, find_runs

Tile = tuple[int, int, int]

_INITIAL_SEARCH_LENGTH = 16


class _TiledSequence:
    """An input sequence with a mask marking the symbols already covered by a tile."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self.marked = np.zeros(len(symbols), bool)
        self._hashes = RollingHash(symbols)

    def free_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the windows that contain no marked symbol."""
        prefix_sums = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(prefix_sums[width:] == prefix_sums[:-width])
        return starts, self._hashes.of(starts, width)

    def free_before(self, starts: np.ndarray) -> np.ndarray:
        return (starts > 0) & ~self.marked[starts - 1]


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Tile two sequences with non-overlapping common substrings, longest first.

    Returns `(start in pattern, start in text, length)` tuples in the order they were marked. Ties
    in length are broken by the earliest position in the pattern, then in the text.
    """
    a = _TiledSequence(pattern)
    b = _TiledSequence(text)
    tiles = []
    width = max(_INITIAL_SEARCH_LENGTH, min_length)
    while not a.marked.all():
        queue = sorted(
            (-length, i, j) for i, j, length in _maximal_matches(a, b, width)
        )
        while queue:
            neg_length, i, j = heapq.heappop(queue)
            span_a = slice(i, i - neg_length)
            span_b = slice(j, j - neg_length)
            occluded = a.marked[span_a] | b.marked[span_b]
            if not occluded.any():
                a.marked[span_a] = b.marked[span_b] = True
                tiles.append((int(i), int(j), int(-neg_length)))
                continue
            for offset, length in zip(*find_runs(occluded)):
                if length >= width and not occluded[offset]:
                    heapq.heappush(queue, (-length, i + offset, j + offset))
        if width == min_length:
            break
        width = max(width // 2, min_length)
    return tiles


def _maximal_matches(
    a: _TiledSequence, b: _TiledSequence, width: int
) -> Iterator[Tile]:
    """Yield all unmarked matches of at least `width` symbols that cannot be extended either way."""
    starts_a, hashes_a = a.free_windows(width)
    starts_b, hashes_b = b.free_windows(width)
    match_indices = np.flatnonzero(np.isin(hashes_b, hashes_a))
    match_indices = match_indices[np.argsort(hashes_b[match_indices])]
    starts_b, hashes_b = starts_b[match_indices], hashes_b[match_indices]
    lows, highs = (
        np.searchsorted(hashes_b, hashes_a, side) for side in ("left", "right")
    )

    has_match = lows < highs
    for i, low, high in zip(starts_a[has_match], lows[has_match], highs[has_match]):
        candidates = starts_b[low:high]
        if a.free_before(i):
            candidates = candidates[
                ~(
                    b.free_before(candidates)
                    & (b.symbols[candidates - 1] == a.symbols[i - 1])
                )
            ]
        for j in candidates:
            max_length = min(len(a.symbols) - i, len(b.symbols) - j)
            span_a = slice(i, i + max_length)
            span_b = slice(j, j + max_length)
            stop_mask = (
                (a.symbols[span_a] != b.symbols[span_b])
                | a.marked[span_a]
                | b.marked[span_b]
            )
            length = int(np.argmax(np.append(stop_mask, True)))
            if length >= width:
                yield i, j, length
