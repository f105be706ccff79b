"""Tokenize batches of text into dictionary-encoded word arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trailmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    find_runs,
)

# Bytes of text a task processes at a time. This keeps its word arrays to tens of megabytes.
SLICE_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `SLICE_BYTES` in `column`. Rows are never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, length in zip(*find_runs(byte_offsets // SLICE_BYTES)):
            yield batch.slice(start, length)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


@dataclass(frozen=True)
class Words:
    """The words of multiple texts, dictionary-encoded in one flat array.

    Attributes:
        vocabulary: The distinct words.
        codes: Index into `vocabulary` for each word occurrence.
        offsets: Start offset of each text in `codes`, followed by the end offset of the last.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenize on ASCII whitespace without normalizing. A null text has no words."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty_words()

    def folded(self) -> "Words":
        """Lowercase words, keep only letters, digits and combining marks, and drop empty results."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), r"[^\pL\pN\pM]+", ""
        )
        encoded = normalized.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return Words(encoded.dictionary, codes, self.offsets)._without_empty_words()

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and text index of each n-gram of `width` words within a text."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return expand_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each of the given word spans as a space-separated string."""
        words = self.vocabulary.take(self.codes[expand_ranges(starts, lengths)])
        return pc.binary_join(to_list_array(words, lengths), " ")

    def _without_empty_words(self) -> "Words":
        is_empty = self.codes == self.vocabulary.index("").as_py()
        offsets = self.offsets - np.searchsorted(np.flatnonzero(is_empty), self.offsets)
        return Words(self.vocabulary, self.codes[~is_empty], offsets)
