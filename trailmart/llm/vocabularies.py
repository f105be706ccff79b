"""Tokenizers for public BPE vocabularies, with separate pre-tokenization and merge steps."""

import base64
import heapq
import os
import re
from pathlib import Path

import regex
import sentencepiece

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern for the GPT-2 family of byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Protobuf fields that disable normalisation when appended to a SentencePiece model: no character
# map, no added leading space and no whitespace collapsing.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR]) / name


class ByteRanks:
    """A byte-level BPE vocabulary, loaded from a file with one base64 token and its rank per line.

    Unicode character classes come from the installed `regex` package. A tokenizer built on older
    Unicode tables may split differently around more recently assigned characters.
    """

    def __init__(self, content: bytes, pattern: str = SPLIT_PATTERN) -> None:
        entries = (line.split() for line in content.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.split = regex.compile(pattern).findall

    def strings(self) -> list[str]:
        """Return the vocabulary entries as text; partial UTF-8 sequences decode to U+FFFD."""
        return [token.decode(errors="replace") for token in self.ranks]

    def merge(self, pre_token: str) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no merge applies.

        A pre-token that is already in the vocabulary is returned as a single token. A heap keeps
        the cost at O(n log n) for long pre-tokens.
        """
        word = pre_token.encode()
        get_rank = self.ranks.get
        if (rank := get_rank(word)) is not None:
            return [rank]
        n_bytes = len(word)
        # Parts are indexed by start offset. `ends` is 0 for a part merged into its left neighbour.
        ends = list(range(1, n_bytes + 1))
        prev_starts = list(range(-1, n_bytes))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(n_bytes - 1)
            if (rank := get_rank(word[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if (
                end < n_bytes
                and (rank := get_rank(word[start : ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return [self.ranks[word[start:end]] for start, end in enumerate(ends) if end]


class SentencePieceTokenizer:
    """A SentencePiece model whose pre-tokens are words with their leading whitespace markers.

    Raises:
        ValueError: if a piece spans multiple words, which prevents encoding words independently.
    """

    def __init__(self, content: bytes) -> None:
        self._normalise = sentencepiece.SentencePieceProcessor(
            model_proto=content
        ).normalize
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=content + _IDENTITY_NORMALIZER_SPEC
        )
        self._words = re.compile("▁*[^▁]+|▁+").findall
        if multiword_pieces := [
            piece for piece in self.strings() if "▁" in piece.lstrip("▁")
        ]:
            raise ValueError(
                f"pieces such as {multiword_pieces[0]!r} span several words"
            )

    def strings(self) -> list[str]:
        return self._model.id_to_piece(list(range(self._model.get_piece_size())))

    def split(self, text: str) -> list[str]:
        return self._words(self._normalise(text))

    def merge(self, pre_token: str) -> list[int]:
        return self._model.encode(pre_token)
