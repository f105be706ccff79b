"""A compressed FM-index over the word sequences of one shard (Ferragina and Manzini, 2000).

All operations are vectorized, so every sequence in a batch is searched at once.
"""

import numpy as np

from trailmart.llm.arrays import lengths_to_offsets, expand_ranges, run_start_mask


class BitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self._masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        rank_in_word = np.bitwise_count(
            self._words[word_indices] & self._masks[positions & 63]
        )
        return self._before[word_indices] + rank_in_word


class WaveletTree:
    """A wavelet tree for rank queries (occurrences of a symbol before a position).

    Nodes are balanced by symbol frequency rather than alphabet size, so the tree's size in bits is
    close to the sequence's entropy and queries for frequent words take few steps. A node's id is
    the first symbol of its right subtree, and 0 denotes a leaf. Requires at least two symbols.
    """

    def __init__(self, sequence: np.ndarray, counts: np.ndarray) -> None:
        alphabet_size = len(counts)
        cumulative_counts = lengths_to_offsets(counts)
        alphabet = np.arange(alphabet_size)
        low = np.zeros(alphabet_size, np.int64)
        high = np.full(alphabet_size, alphabet_size)
        edge = np.zeros(alphabet_size, np.int64)
        self._children = np.zeros(2 * alphabet_size, np.int64)
        self._starts = np.zeros(alphabet_size, np.int64)
        self._depths = np.zeros(alphabet_size, np.int16)

        levels, self.bit_count = [], 0
        while (is_internal := high - low > 1).any():
            median = np.searchsorted(
                cumulative_counts,
                (cumulative_counts[low] + cumulative_counts[high]) // 2,
            )
            node = np.clip(median, low + 1, high - 1)
            is_right = alphabet >= node
            self._children[edge[is_internal]] = node[is_internal]
            self._depths += is_internal

            sequence = sequence[is_internal[sequence]]
            run_starts = np.flatnonzero(run_start_mask(node[sequence]))
            self._starts[node[sequence[run_starts]]] = self.bit_count + run_starts
            bits = is_right[sequence]
            levels.append(bits)
            self.bit_count += len(bits)

            sequence = np.concatenate([sequence[~bits], sequence[bits]])
            low = np.where(is_internal & is_right, node, low)
            high = np.where(is_internal & ~is_right, node, high)
            edge = 2 * node + is_right
        self._bits = BitVector(np.concatenate(levels))
        self._ones_before = self._bits.rank(self._starts)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, for each row of `positions`."""
        # Sort by descending leaf depth so that the active queries always form a prefix.
        order = np.argsort(-self._depths[symbols], kind="stable")
        symbols = symbols[order]
        positions = positions.take(order, axis=1)
        node = np.full(len(symbols), self._children[0])
        for num_active in (
            len(symbols) - np.cumsum(np.bincount(self._depths[symbols]))[:-1]
        ):
            node = node[:num_active]
            active_positions = positions[:, :num_active]
            ones = (
                self._bits.rank(self._starts[node] + active_positions)
                - self._ones_before[node]
            )
            is_right = symbols[:num_active] >= node
            active_positions[:] = np.where(is_right, ones, active_positions - ones)
            node = self._children[2 * node + is_right]
        ranks = np.empty_like(positions)
        ranks[:, order] = positions
        return ranks


class RangeMinTree:
    """A segment tree of minima that checks whether a range contains a value below a limit."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        found = np.zeros(len(limits), bool)
        query_indices = np.arange(len(limits))
        for minima in self._levels:
            is_pending = (low < high) & ~found[query_indices]
            if not is_pending.any():
                break
            query_indices = query_indices[is_pending]
            low = low[is_pending]
            high = high[is_pending]
            found[query_indices] = (
                np.minimum(minima[low], minima[high - 1]) < limits[query_indices]
            )
            low, high = (low + 1) >> 1, high >> 1
        return found


class FMIndex:
    """An index of sequences, each owned by a document, that finds matches in earlier documents.

    Args:
        symbols: Concatenated sequences of zero-based symbol ids. Must not be empty.
        lengths: Length of each sequence.
        owners: Id of the earliest document that contains each sequence.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray
    ) -> None:
        separator = symbols.max() + 1
        text = np.insert(symbols, np.cumsum(lengths), separator)
        counts = np.bincount(text)
        suffix_array = _build_suffix_array(text, depth=lengths.max())
        self._first_row = lengths_to_offsets(counts)
        self._last_column = WaveletTree(text[suffix_array - 1], counts)
        self._owners = RangeMinTree(np.repeat(owners, lengths + 1)[suffix_array])

    def matching_statistics(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        doc_ids: np.ndarray,
        min_length: int,
    ) -> np.ndarray:
        """Return the length of the longest match ending at each position of the query sequences.

        Only indexed sequences whose owner precedes the query's document are considered. Matches
        shorter than `min_length` are reported as 0.
        """
        offsets = lengths_to_offsets(lengths)
        counts = np.maximum(lengths - min_length + 1, 0)
        ends = expand_ranges(offsets[:-1] + min_length, counts)
        sequence_ids = np.repeat(np.arange(len(lengths)), counts)
        match_lengths = ends - offsets[sequence_ids]

        # Fast path: if a sequence matches in full, one search resolves all of its positions.
        is_full_match = (
            self._search_back(symbols, offsets[1:], lengths, doc_ids) == lengths
        )
        needs_search = ~is_full_match[sequence_ids]
        match_lengths[needs_search] = self._search_back(
            symbols,
            ends[needs_search],
            match_lengths[needs_search],
            doc_ids[sequence_ids[needs_search]],
        )
        statistics = np.zeros(len(symbols), np.int64)
        statistics[ends - 1] = np.where(match_lengths >= min_length, match_lengths, 0)
        return statistics

    def _search_back(
        self,
        symbols: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Return backward-search match lengths in earlier documents, capped at `max_lengths`."""
        match_lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(max_lengths > 0)
        intervals = np.repeat([[0], [self._first_row[-1]]], len(active), axis=1)
        while len(active):
            symbol = symbols[ends[active] - match_lengths[active] - 1]
            intervals = self._first_row[symbol] + self._last_column.rank(
                symbol, intervals
            )
            found = self._owners.any_below(intervals[0], intervals[1], doc_ids[active])
            match_lengths[active] += found
            can_extend = found & (match_lengths[active] < max_lengths[active])
            active = active[can_extend]
            intervals = intervals[:, can_extend]
        return match_lengths


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the rotations of `text` by their first `depth` symbols, using prefix doubling."""
    ranks, width = text.astype(np.int64), 1
    while True:
        keys = ranks << 32 | np.roll(ranks, -width)
        order = np.argsort(keys)
        width *= 2
        if width >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order]))
