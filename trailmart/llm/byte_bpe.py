"""Byte-level BPE tokenization that encodes each distinct word in the corpus exactly once.

1. Split each block of documents into pre-tokens (called words here) and dictionary-encode them.
   The block's *layout* maps each position to one of its distinct words.
2. Hash-partition the distinct words of all blocks into buckets and encode each word once. Words
   are deduplicated per block, so a frequent word causes no more skew than any other word that
   appears in every block.
3. Join the token ids back to the layouts and reassemble the documents by position.

Words and token ids are shuffled as one compressed packet per block and bucket. Using one row per
position would shuffle several times the size of the corpus.
"""

import base64
import itertools
import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    exists,
    from_json,
    get,
    isnull,
    lit,
    transform,
    when,
)

from trailmart.llm import documents
from trailmart.llm.arrays import to_list_array, lengths_to_offsets, find_runs
from trailmart.llm.vocabularies import SPLIT_PATTERN, ByteRanks
from trailmart.llm.words import hash_strings, slice_batches
from trailmart.operators.skew import get_shuffle_partitions
from trailmart.runtime import materialize

Batches = Iterator[pa.RecordBatch]

_BLOCK_CHARACTERS = 32 << 20
_BLOCK_WORDS = 500_000
_POSITIONS_PER_BATCH = 1 << 18
_WORD_SEPARATOR = b"\xff"  # Never occurs in valid UTF-8
_LAYOUT_BUCKET = -1  # Sentinel bucket id for the packet that holds a block's layout
_PACKET_SCHEMA = "block long, bucket long, parts array<binary>"


def encode(
    docs: DataFrame,
    ranks_file: str | Path,
    pattern: str = SPLIT_PATTERN,
    buckets: int | None = None,
) -> DataFrame:
    """Tokenize each document and return `doc_id` and `token_ids`, without special tokens.

    Null and empty texts produce no tokens. Rows are encoded independently, regardless of their id.

    Args:
        ranks_file: Path to a `.tiktoken` file. It is only read on the driver.
        pattern: Pre-tokenization regex. Each match is encoded separately.
        buckets: Number of hash buckets for the corpus vocabulary. A task holds one bucket in
            memory at a time. Defaults to the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    buckets = buckets or get_shuffle_partitions(spark)
    ranks_broadcast = spark.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def pretokenize(batches: Batches) -> Batches:
        return _explode(batches, regex.compile(pattern).findall, buckets)

    def apply_bpe(batches: Batches) -> Batches:
        return _encode_words(batches, ranks_broadcast.value)

    # Materialize because a layout is only valid for the words emitted by the same task attempt.
    packets_df = materialize(
        documents.select_id_and_text(docs).mapInArrow(pretokenize, _PACKET_SCHEMA)
    )
    words_df = packets_df.filter(col("bucket") != _LAYOUT_BUCKET).repartition(
        buckets, "bucket"
    )
    token_ids_df = words_df.sortWithinPartitions("bucket").mapInArrow(
        apply_bpe, _PACKET_SCHEMA
    )
    by_block = (
        packets_df.filter(col("bucket") == _LAYOUT_BUCKET)
        .union(token_ids_df)
        .groupBy("block")
    )
    return by_block.applyInArrow(_reassemble, "doc_id long, token_ids array<int>")


def decode(encoded_df: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Return `doc_id`, `token_ids` and the `decoded` bytes, which may not be valid UTF-8.

    The token lookup table is bounded by the vocabulary size, so it is sent to every task and no
    shuffle is needed. `decoded` is null if `token_ids` is null or contains a null or unknown id.
    """
    ranks = ByteRanks(Path(ranks_file).read_bytes()).ranks
    tokens_by_id = {
        rank: base64.b64encode(token).decode() for token, rank in ranks.items()
    }
    # Passing one JSON literal to the JVM is much faster than passing one literal per token.
    tokens_json = json.dumps(
        [tokens_by_id.get(token_id) for token_id in range(max(tokens_by_id) + 1)]
    )
    token_lookup = from_json(lit(tokens_json), "array<binary>").cast("array<string>")

    token_ids_df = encoded_df.select(
        documents.doc_id(), col("token_ids").cast("array<int>")
    )
    tokens_df = token_ids_df.withColumn(
        "tokens", transform("token_ids", lambda i: get(token_lookup, i))
    )
    decoded = when(~exists("tokens", isnull), concat_ws("", "tokens").cast("binary"))
    return tokens_df.select("doc_id", "token_ids", decoded.alias("decoded"))


class _DocumentBlock:
    """A buffer of pre-tokenized documents that share one word dictionary."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = defaultdict(itertools.count().__next__)
        self.doc_ids: list[int | None] = []
        self.positions: list[np.ndarray] = []
        self.characters = 0

    def add(self, doc_id: int | None, words: list[str], num_chars: int) -> None:
        word_ids = map(self.numbers.__getitem__, words)
        self.doc_ids.append(doc_id)
        self.positions.append(np.fromiter(word_ids, np.int32, len(words)))
        # Add a fixed overhead, since even an empty document uses memory.
        self.characters += num_chars + 100

    def is_full(self) -> bool:
        return self.characters >= _BLOCK_CHARACTERS or len(self.numbers) >= _BLOCK_WORDS

    def packets(self, block: int, buckets: int) -> pa.RecordBatch:
        """Build the layout packet and one packet of distinct words per non-empty bucket."""
        word_ids = np.concatenate(self.positions)
        words = pa.array(list(self.numbers), pa.string()).cast(pa.binary())
        # Improve compression by giving frequent words small ids and keeping similar words adjacent.
        word_counts = pa.table({"count": np.bincount(word_ids), "word": words})
        order = pc.sort_indices(
            word_counts, [("count", "descending"), ("word", "ascending")]
        )
        words = words.take(order)
        word_ids = np.argsort(order.to_numpy()).astype(np.int32)[word_ids]

        word_buckets = (hash_strings(words) % np.uint64(buckets)).astype(np.int32)
        bucket_order = np.argsort(word_buckets, kind="stable")
        starts, sizes = find_runs(word_buckets[bucket_order])
        payloads = pc.binary_join(
            to_list_array(words.take(bucket_order), sizes), _WORD_SEPARATOR
        )

        doc_ids = pa.record_batch([pa.array(self.doc_ids, pa.int64())], ["doc_id"])
        lengths = [len(doc_word_ids) for doc_word_ids in self.positions]
        layout = [
            doc_ids.serialize().to_pybytes(),
            *map(_compress_ints, (lengths, word_ids, word_buckets)),
        ]
        parts = [
            layout,
            *([zstandard.compress(payload)] for payload in payloads.to_pylist()),
        ]
        bucket_ids = [_LAYOUT_BUCKET, *word_buckets[bucket_order][starts].tolist()]
        return pa.record_batch(
            {"block": [block] * len(parts), "bucket": bucket_ids, "parts": parts}
        )


def _explode(
    batches: Batches, pretokenize: Callable[[str], list[str]], buckets: int
) -> Batches:
    block_ids = itertools.count(TaskContext.get().partitionId() << 32)
    block = _DocumentBlock()
    for batch in slice_batches(batches):
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            block.add(doc_id, pretokenize(text), len(text))
            if block.is_full():
                yield block.packets(next(block_ids), buckets)
                block = _DocumentBlock()
    if block.doc_ids:
        yield block.packets(next(block_ids), buckets)


def _encode_words(batches: Batches, ranks_bytes: bytes) -> Batches:
    """Encode each packet of words into a packet of token ids. Input must be sorted by bucket."""
    vocabulary = None
    packets = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for _, bucket_packets in itertools.groupby(
        packets, key=lambda packet: packet["bucket"]
    ):
        vocabulary = vocabulary or ByteRanks(ranks_bytes)
        cache: dict[bytes, list[int]] = {}
        for packet in bucket_packets:
            words = zstandard.decompress(packet["parts"][0]).split(_WORD_SEPARATOR)
            for word in itertools.filterfalse(cache.__contains__, words):
                cache[word] = vocabulary.merge(word.decode())
            ids = [cache[word] for word in words]
            parts = [
                _compress_ints(list(map(len, ids))),
                _compress_ints(list(itertools.chain.from_iterable(ids))),
            ]
            yield pa.RecordBatch.from_pylist([{**packet, "parts": parts}])


def _reassemble(packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild each document's token ids from the block's layout, yielding small batches."""
    sorted_packets = pa.Table.from_batches(packets).sort_by("bucket")
    (doc_ids, *layout), *encoded_parts = sorted_packets["parts"].to_pylist()
    doc_ids = pa.ipc.read_record_batch(
        pa.py_buffer(doc_ids), pa.schema({"doc_id": pa.int64()})
    )
    lengths, word_ids, word_buckets = map(_decompress_ints, layout)

    chunks = [
        to_list_array(_decompress_ints(ids), _decompress_ints(sizes))
        for sizes, ids in encoded_parts
    ]
    ids_by_bucket = pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
    ids_by_word = ids_by_bucket.take(
        np.argsort(np.argsort(word_buckets, kind="stable"))
    )

    offsets = lengths_to_offsets(lengths)
    for first_doc, num_docs in zip(*find_runs(offsets[:-1] // _POSITIONS_PER_BATCH)):
        bounds = offsets[first_doc : first_doc + num_docs + 1]
        ids = ids_by_word.take(word_ids[bounds[0] : bounds[-1]])
        token_ids = pa.ListArray.from_arrays(
            ids.offsets.take(bounds - bounds[0]), ids.values
        )
        yield doc_ids.slice(first_doc, num_docs).append_column("token_ids", token_ids)


def _compress_ints(numbers: list[int] | np.ndarray) -> bytes:
    """Compress non-negative integers as one byte each, plus byte planes for values >= 255."""
    numbers = np.asarray(numbers, "<i4")
    byte_planes = numbers[numbers >= 255].view(np.uint8).reshape(-1, 4).T
    streams = [
        np.int64(len(numbers)),
        np.minimum(numbers, 255).astype(np.uint8),
        byte_planes,
    ]
    return zstandard.compress(b"".join(stream.tobytes() for stream in streams), level=1)


def _decompress_ints(packed: bytes) -> np.ndarray:
    header, payload = np.split(
        np.frombuffer(zstandard.decompress(packed), np.uint8), [8]
    )
    clipped, byte_planes = np.split(payload, header.view(np.int64))
    numbers = clipped.astype(np.int32)
    numbers[clipped == 255] = byte_planes.reshape(4, -1).T.copy().view("<i4").ravel()
    return numbers
