"""Remove passages that already occur in an earlier document, using one FM-index per shard.

Querying every shard's index with every document would be quadratic, so the corpus is sharded by
content such that identical word windows always land in the same shard:

1. Hash-partition the documents into blocks of a few megabytes. This is the only shuffle of full
   texts.
2. A window's *anchor* is its minimizer, the short n-gram with the lowest hash. Adjacent windows
   usually share an anchor and together form a *piece*. An anchor that occurs in only one document
   cannot be part of a duplicate, so only pieces with shared anchors are shuffled, each to its
   anchor's shard.
3. Each shard builds an FM-index of its distinct pieces, queries it with all of its pieces, and
   emits the intervals whose matching statistics reach the threshold.
4. Shuffle the intervals back to their blocks and remove them from the text.

Hashes are used only for routing. Matching compares the words themselves, so a hash collision never
causes a word to be removed.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from trailmart.llm import documents
from trailmart.llm.repeat_search import RepeatSearch, cut_out
from trailmart.operators.skew import get_shuffle_partitions

# Approximate memory cost of one shard row, in equivalent bytes of block text.
_ROW_WEIGHT = 16
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>, kept_text string"
)


@dataclass(frozen=True)
class SubstringDedup:
    """Removes each word covered by a window that also occurs in a document with a smaller id.

    Words are delimited by ASCII whitespace and compared exactly. Windows are matched against the
    original input, not the text left after removal. Null text has no words. Rows with the same id,
    including duplicate rows, are not deduplicated against each other. Rows with a null id are
    excluded from matching, so they neither lose words nor cause removals from other rows.

    Attributes:
        min_words: Window length in words, which is also the minimum length of a removed passage.
        block_bytes: Target bytes of text per block, which a task holds in memory at once. See
            `block_count` for when this is exceeded.
        hot_anchor_pieces: Skew threshold. An anchor with more pieces than this is distributed
            across shards by window.
    """

    min_words: int = 13
    block_bytes: int = 4 << 20
    hot_anchor_pieces: int = 1_000

    def find(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_removed`, `removed_spans` and `kept_text` for each row.

        Spans are zero-based, end-exclusive word offsets. `kept_text` preserves the original
        whitespace, except for whitespace that followed a removed word.
        """
        return self._run(docs, documents.select_id_and_text(docs))

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return the documents with deduplicated text, dropping any that had all words removed."""
        row = struct("*").withField("text", substring("text", 1, 0)).alias("row")
        deduplicated = self._run(
            docs, docs.select(documents.doc_id(), documents.text(), row)
        )
        remaining = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
        # `row.text` is null if the original was null and empty otherwise, so concat preserves nulls.
        text = concat("row.text", "kept_text")
        return remaining.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def block_count(self, text_bytes: int) -> int:
        """Return the number of blocks, and therefore shards, for a corpus of `text_bytes` bytes.

        A passage that occurs in every block sends one row per block to the same shard. To keep that
        shard no larger than a block, the block size grows with the square root of the corpus size
        beyond about a terabyte.
        """
        return min(
            math.ceil(text_bytes / self.block_bytes),
            math.isqrt(text_bytes // _ROW_WEIGHT),
        )

    def _run(self, docs: DataFrame, rows: DataFrame) -> DataFrame:
        text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_blocks = max(
            get_shuffle_partitions(docs.sparkSession), self.block_count(text_bytes)
        )
        blocks = rows.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(n_blocks))
        )
        blocks = blocks.groupBy("block")
        search = RepeatSearch(self.min_words, n_blocks, self.hot_anchor_pieces)

        # Wrap bound methods in lambdas: Spark would count `self` and expect a grouping key parameter.
        anchor_counts = blocks.applyInArrow(
            lambda block: search.count_anchors(block),
            "shard long, anchors array<long>, pieces array<int>, docs array<int>, block long",
        )
        shared_anchors = anchor_counts.groupBy("shard").applyInArrow(
            lambda counts: search.shared_anchors(counts),
            "block long, anchors array<long>, hot array<boolean>",
        )
        pieces = blocks.cogroup(shared_anchors.groupBy("block")).applyInArrow(
            lambda block, block_anchors: search.route_pieces(block, block_anchors),
            "shard long, doc_id long, text string, starts array<int>, block long",
        )
        matches = pieces.groupBy("shard").applyInArrow(
            lambda shard: search.search_shard(shard),
            "block long, starts array<int>, lengths array<int>",
        )
        passthrough_fields = rows.drop("doc_id", "text").schema.fields
        return blocks.cogroup(matches.groupBy("block")).applyInArrow(
            cut_out,
            StructType(StructType.fromDDL(_RESULT_SCHEMA).fields + passthrough_fields),
        )
