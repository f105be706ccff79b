"""Executor-side steps of substring deduplication, each processing one block or one shard.

Positions are word offsets within a block. See `substring_dedup` for terminology and the pipeline.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailmart.llm.arrays import (
    RollingHash,
    to_list_array,
    packets,
    expand_ranges,
    run_start_mask,
    find_runs,
    mix_hashes,
)
from trailmart.llm.fm_index import FMIndex
from trailmart.llm.words import Words

_ANCHOR_WORDS = 5
_PIECES_PER_SEARCH = 16_384


@dataclass(frozen=True)
class RepeatSearch:
    """Finds duplicate windows of `min_words` words, using `parts` blocks and `parts` shards."""

    min_words: int
    parts: int
    hot_anchor_pieces: int

    def _pieces(
        self, block: pa.Table, words: Words, rolling_hash: RollingHash
    ) -> tuple[np.ndarray, ...]:
        """Return the start position, window count, anchor and doc id of each piece in a block."""
        anchor_words = min(_ANCHOR_WORDS, self.min_words)
        ngrams_per_window = self.min_words - anchor_words + 1
        starts, row_indices = words.windows(self.min_words)
        has_id = block["doc_id"].is_valid().to_numpy()[row_indices]
        starts = starts[has_id]
        row_indices = row_indices[has_id]

        min_hashes = rolling_hash.of(
            np.arange(len(words.codes) - anchor_words + 1), anchor_words
        )
        for _ in range(ngrams_per_window - 1):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        anchors = min_hashes[starts]

        # Repetitive text can keep the same anchor indefinitely, so split runs to bound piece length.
        run_starts, run_lengths = find_runs(anchors, row_indices)
        first_windows = np.flatnonzero(
            (np.arange(len(starts)) - np.repeat(run_starts, run_lengths))
            % ngrams_per_window
            == 0
        )
        doc_ids = block["doc_id"].fill_null(0).to_numpy()[row_indices[first_windows]]
        window_counts = np.diff(first_windows, append=len(starts))
        return (
            starts[first_windows],
            window_counts,
            mix_hashes(anchors[first_windows]).view(np.int64),
            doc_ids,
        )

    def count_anchors(self, block: pa.Table) -> pa.Table:
        """Count the pieces and documents for each distinct anchor in a block."""
        words = Words.split(block["text"])
        _, _, anchors, doc_ids = self._pieces(block, words, RollingHash(words.hashes()))
        order = np.argsort(anchors, kind="stable")
        anchors, doc_ids = anchors[order], doc_ids[order]
        run_starts, piece_counts = find_runs(anchors)
        doc_counts = np.add.reduceat(
            run_start_mask(anchors, doc_ids), run_starts, dtype=np.int32
        )
        anchors = anchors[run_starts]
        piece_counts = piece_counts.astype(np.int32)
        anchor_counts = packets(
            "shard",
            anchors % self.parts,
            anchors=anchors,
            pieces=piece_counts,
            docs=doc_counts,
        )
        return _with_block_id(anchor_counts, block)

    def shared_anchors(self, anchor_counts: pa.Table) -> pa.Table:
        """Return each block's anchors that occur in multiple documents, flagging the hot ones."""
        anchors = _flatten_lists(anchor_counts["anchors"])
        block_ids = _repeat_per_element(anchor_counts, "block", "anchors")
        _, anchor_ids = np.unique(anchors, return_inverse=True)
        is_shared = (
            np.bincount(anchor_ids, _flatten_lists(anchor_counts["docs"]))[anchor_ids]
            > 1
        )
        is_hot = (
            np.bincount(anchor_ids, _flatten_lists(anchor_counts["pieces"]))[anchor_ids]
            > self.hot_anchor_pieces
        )
        return packets(
            "block",
            block_ids[is_shared],
            anchors=anchors[is_shared],
            hot=is_hot[is_shared],
        )

    def route_pieces(self, block: pa.Table, block_anchors: pa.Table) -> pa.Table:
        """Assign a block's pieces with shared anchors to shards, avoiding skew.

        Pieces duplicated within the block go to the block's own shard. Only the occurrences in the
        earliest document also go to a content-based shard: the anchor's shard or, for a hot anchor,
        a shard chosen per window by the window's hash.
        """
        block = _sort_deterministically(block)
        words = Words.split(block["text"])
        rolling_hash = RollingHash(words.hashes())
        pieces = self._pieces(block, words, rolling_hash)
        shared_anchors = _flatten_lists(block_anchors["anchors"])
        is_shared = np.isin(pieces[2], shared_anchors)
        starts, window_counts, anchors, doc_ids = (
            column[is_shared] for column in pieces
        )
        lengths = window_counts + self.min_words - 1

        _, first_indices, content_ids = np.unique(
            rolling_hash.of(starts, lengths), return_index=True, return_inverse=True
        )
        is_earliest = doc_ids == doc_ids[first_indices[content_ids]]
        is_duplicated = np.isin(content_ids, content_ids[~is_earliest])
        is_hot = np.isin(anchors, shared_anchors[_flatten_lists(block_anchors["hot"])])
        route_by_anchor = is_earliest & ~is_hot
        route_by_window = is_earliest & is_hot
        window_starts = expand_ranges(
            starts[route_by_window], window_counts[route_by_window]
        )

        def build_route(shard_keys, doc_ids, starts, lengths) -> pa.Table:
            texts = words.phrases(starts, lengths)
            columns = [shard_keys % self.parts, doc_ids, texts, starts.astype(np.int32)]
            return pa.table(columns, ["shard", "doc_id", "text", "start"])

        local_shard = np.full(is_duplicated.sum(), block["block"][0].as_py())
        routes = [
            build_route(
                local_shard,
                doc_ids[is_duplicated],
                starts[is_duplicated],
                lengths[is_duplicated],
            ),
            build_route(
                anchors[route_by_anchor],
                doc_ids[route_by_anchor],
                starts[route_by_anchor],
                lengths[route_by_anchor],
            ),
            build_route(
                rolling_hash.of(window_starts, self.min_words).view(np.int64),
                np.repeat(doc_ids[route_by_window], window_counts[route_by_window]),
                window_starts,
                np.full(len(window_starts), self.min_words),
            ),
        ]
        grouped = pa.concat_tables(routes).group_by(
            ["shard", "doc_id", "text"], use_threads=False
        )
        rows = grouped.aggregate([("start", "list")]).rename_columns(
            {"start_list": "starts"}
        )
        return _with_block_id(rows, block)

    def search_shard(self, pieces: pa.Table) -> pa.Table:
        """Index a shard's distinct pieces and return the spans that match earlier documents."""
        pieces = pieces.sort_by("doc_id")
        doc_ids = pieces["doc_id"].to_numpy()
        texts = pieces["text"].combine_chunks().dictionary_encode()
        content_ids = texts.indices.to_numpy()
        words = Words.split(texts.dictionary)
        _, first_indices = np.unique(content_ids, return_index=True)
        index = FMIndex(words.codes, words.lengths, owners=doc_ids[first_indices])

        intervals = []
        for batch_start in range(0, len(content_ids), _PIECES_PER_SEARCH):
            batch = slice(batch_start, batch_start + _PIECES_PER_SEARCH)
            lengths = words.lengths[content_ids[batch]]
            symbols = words.codes[
                expand_ranges(words.offsets[content_ids[batch]], lengths)
            ]
            statistics = index.matching_statistics(
                symbols, lengths, doc_ids[batch], self.min_words
            )
            piece_indices, match_starts, match_lengths = _maximal_intervals(
                statistics, lengths
            )
            intervals.append([batch_start + piece_indices, match_starts, match_lengths])

        piece_indices, match_starts, match_lengths = np.concatenate(
            intervals, axis=1
        ).astype(np.int32)
        matched_pieces = pieces.select(["block", "starts"]).take(piece_indices)
        occurrence_counts = pc.list_value_length(matched_pieces["starts"]).to_numpy()
        return packets(
            "block",
            _repeat_per_element(matched_pieces, "block", "starts"),
            starts=_flatten_lists(matched_pieces["starts"])
            + np.repeat(match_starts, occurrence_counts),
            lengths=np.repeat(match_lengths, occurrence_counts),
        )


def _maximal_intervals(
    statistics: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sequence index, start and length of each match the next symbol does not extend."""
    last_positions = np.flatnonzero(
        (statistics > 0) & (np.diff(statistics, append=0) != 1)
    )
    sequence_ends = np.cumsum(lengths)
    sequence_indices = np.searchsorted(sequence_ends, last_positions, side="right")
    match_lengths = statistics[last_positions]
    return (
        sequence_indices,
        last_positions
        + 1
        - match_lengths
        - (sequence_ends - lengths)[sequence_indices],
        match_lengths,
    )


def cut_out(block: pa.Table, matches: pa.Table) -> pa.Table:
    """Remove the matched words from a block's documents, passing any extra columns through."""
    block = _sort_deterministically(block)
    words = Words.split(block["text"])
    is_removed = np.zeros(len(words.codes), bool)
    is_removed[
        expand_ranges(
            _flatten_lists(matches["starts"]), _flatten_lists(matches["lengths"])
        )
    ] = True

    text_indices = words.text_numbers()
    starts, lengths = find_runs(is_removed, text_indices)
    starts, lengths = starts[is_removed[starts]], lengths[is_removed[starts]]
    span_rows = text_indices[starts]
    starts = starts - words.offsets[span_rows]
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])

    texts = block["text"].cast(pa.binary()).to_numpy()
    for row in np.unique(span_rows):
        texts[row] = _remove_words(
            texts[row], is_removed[words.offsets[row] : words.offsets[row + 1]]
        )
    passthrough = block.drop_columns(["block", "doc_id", "text"])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.lengths,
            "n_removed": np.bincount(text_indices[is_removed], minlength=len(block)),
            "removed_spans": to_list_array(
                spans, np.bincount(span_rows, minlength=len(block))
            ),
            "kept_text": pa.array(texts, pa.string()),
            **dict(zip(passthrough.column_names, passthrough.columns)),
        }
    )


def _remove_words(text: bytes, is_removed: np.ndarray) -> bytes:
    """Remove the flagged words and their trailing whitespace from `text`."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_numbers = np.cumsum(in_word & run_start_mask(in_word), dtype=np.int32)
    return data[~np.concatenate([[False], is_removed])[word_numbers]].tobytes()


def _sort_deterministically(block: pa.Table) -> pa.Table:
    """Sort a block's rows so that word positions are identical in every task attempt."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _with_block_id(rows: pa.Table, block: pa.Table) -> pa.Table:
    return rows.append_column("block", pa.repeat(block["block"][0], len(rows)))


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _repeat_per_element(rows: pa.Table, value_col: str, list_col: str) -> np.ndarray:
    """Repeat each row's `value_col` once per element of its `list_col`."""
    return np.repeat(
        rows[value_col].to_numpy(), pc.list_value_length(rows[list_col]).to_numpy()
    )
