"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np

from trailmart.llm.arrays import lengths_to_offsets


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: int
    total_after: int
    lower: (
        int  # Index of the nearest earlier candidate with a lower `total_before`, or -1
    )


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, int]]:
    """Return `(start, end, score)` for each maximal scoring segment, ordered by position.

    These are the highest-scoring segment and, recursively, the best segments on either side of it.
    Scores are integers, so ties are exact: a segment never includes a zero-sum prefix or suffix.
    """
    prefix_sums = lengths_to_offsets(scores)
    positive_indices = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for position, total_before, total_after in np.stack(
        [
            positive_indices,
            prefix_sums[positive_indices],
            prefix_sums[positive_indices + 1],
        ],
        1,
    ).tolist():
        start, lower_index = position, len(candidates) - 1
        while True:
            while (
                lower_index >= 0
                and candidates[lower_index].total_before >= total_before
            ):
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].total_after >= total_after:
                break
            previous = candidates[lower_index]
            del candidates[lower_index:]
            start = previous.start
            total_before = previous.total_before
            lower_index = previous.lower
        candidates.append(
            _Candidate(start, position + 1, total_before, total_after, lower_index)
        )
    return [(c.start, c.end, c.total_after - c.total_before) for c in candidates]
