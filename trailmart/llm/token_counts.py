"""Exact token counting that skips BPE merging for pre-tokens known to be a single token."""

from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trailmart.llm import documents
from trailmart.llm.vocabularies import ByteRanks, SentencePieceTokenizer
from trailmart.llm.words import slice_batches

_VOCABULARY_FORMATS = {".model": SentencePieceTokenizer, ".tiktoken": ByteRanks}
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64


def find_single_token_strings(
    vocabulary: ByteRanks | SentencePieceTokenizer,
) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token on their own.

    Vocabulary membership is not sufficient: an entry may be unreachable through merges, and the
    names of byte and control pieces are treated as ordinary text in a document.
    """
    return frozenset(
        entry for entry in vocabulary.strings() if len(vocabulary.merge(entry)) == 1
    )


def count_tokens(docs: DataFrame, vocabulary_file: str | Path) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_whole_tokens` for each row.

    `n_whole_tokens` counts the tokens that needed no merging. The vocabulary file is a
    SentencePiece `.model` or a `.tiktoken` ranks file, and is read only on the driver. BOS, EOS and
    other special tokens are neither added nor recognised. Null text is treated as empty and has no
    tokens. Rows are counted independently, regardless of their ids.
    """
    path = Path(vocabulary_file)
    if path.suffix not in _VOCABULARY_FORMATS:
        raise ValueError(f"{path.name} is none of {', '.join(_VOCABULARY_FORMATS)}")
    loader = _VOCABULARY_FORMATS[path.suffix]
    content = path.read_bytes()
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        (content, find_single_token_strings(loader(content)))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = loader(vocabulary_bc.value[0])
        is_single_token = vocabulary_bc.value[1].__contains__

        def count_word_tokens(word: str) -> int:
            return len(vocabulary.merge(word))

        count_cached = lru_cache(_WORD_CACHE_SIZE)(count_word_tokens)
        for batch in slice_batches(batches):
            n_tokens, n_whole_tokens = [], []
            for text in batch["text"].to_pylist():
                words = vocabulary.split(text)
                to_merge = list(filterfalse(is_single_token, words))
                counts = (
                    (
                        count_cached(w)
                        if len(w) <= _MAX_CACHED_WORD_LENGTH
                        else count_word_tokens(w)
                    )
                    for w in to_merge
                )
                n_whole_tokens.append(len(words) - len(to_merge))
                n_tokens.append(n_whole_tokens[-1] + sum(counts))
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                [batch["doc_id"], n_bytes, n_tokens, n_whole_tokens],
                ["doc_id", "n_bytes", "n_tokens", "n_whole_tokens"],
            )

    return documents.select_id_and_text(docs).mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long, n_whole_tokens long"
    )
