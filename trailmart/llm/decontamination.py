"""Benchmark contamination detection using greedy string tiling.

A *seed* is a hashed word n-gram, where n is the minimum tile length. Documents and benchmark items
are joined on their seeds, and a pair is tiled only if its shared seeds could reach the coverage
threshold. A size-capped Bloom filter drops nearly all of the corpus's seeds before the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from trailmart.llm import documents
from trailmart.llm.arrays import RollingHash
from trailmart.llm.tiling import greedy_tiles
from trailmart.llm.words import Words, slice_batches
from trailmart.operators.joins import broadcast_if_small
from trailmart.runtime import materialize

Batches = Iterator[pa.RecordBatch]

# Blocked Bloom filter: a seed's low bits select a 64-bit cell, and three groups of its high bits
# each select one bit in that cell.
_BIT_SHIFTS = (46, 52, 58)
_MAX_FILTER_CELLS = 1 << 22
_TEMPLATE_OCCURRENCES = 8
_ITEMS_PER_ROW = 256
_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long not null>"
_TILE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_start", "doc_start", "length")]
)


@dataclass(frozen=True)
class ContaminationDetector:
    """Detects documents that contain most of a benchmark item, even if reordered or fragmented.

    Matching ignores case and punctuation. Documents and items that are null, empty or shorter than
    `min_tile_words` never match. Items are deduplicated by text, keeping the smallest id. Each
    document row is evaluated on its own text, even if its id is null or duplicated.

    Attributes:
        min_tile_words: Minimum number of consecutive matching words in a tile.
        min_coverage: Minimum fraction of an item's words that tiles must cover.
    """

    min_tile_words: int = 4
    min_coverage: float = 0.5

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per match: `doc_id`, `item_id`, `coverage` and `tiles` (in words)."""
        return self._matches(docs, benchmark).select(
            "key.doc_id", "item_id", "coverage", "tiles"
        )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `contaminated`, `n_items` and the best match for each document row.

        The best match has the highest coverage, with ties broken by smallest id. It is described by
        `item_id` (null if there is no match), `coverage` and `n_tiles`.
        """
        ranked_match = struct(
            (-col("coverage")).alias("rank"), "item_id", "coverage", "tiles"
        )
        doc_matches = self._matches(docs, benchmark).groupBy("key")
        doc_matches = materialize(
            doc_matches.agg(
                count("*").alias("n_items"), F.min(ranked_match).alias("best")
            )
        )
        joined_df = docs.select(documents.row_key()).join(
            broadcast_if_small(doc_matches), "key", "left"
        )
        return joined_df.select(
            "key.doc_id",
            isnotnull("best").alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce("best.coverage", lit(0.0)).alias("coverage"),
            coalesce(array_size("best.tiles"), lit(0)).alias("n_tiles"),
        )

    def remove(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop contaminated documents, preserving all input columns."""
        contaminated_keys_df = materialize(
            self._matches(docs, benchmark).select("key").distinct()
        )
        keyed_df = docs.select(documents.row_key(), documents.row_struct())
        return keyed_df.join(
            broadcast_if_small(contaminated_keys_df), "key", "left_anti"
        ).select("row.*")

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items_df = materialize(
            benchmark.groupBy(documents.text())
            .agg(F.min(col("item_id").cast("long")).alias("item_id"))
            .withColumn("item", monotonically_increasing_id())
        )
        texts_df = docs.select(documents.row_key(), documents.text())
        pairs_df = materialize(self._candidates(texts_df, self._item_seeds(items_df)))

        # Chunk the candidates to bound row size when a document quotes an entire benchmark.
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("item"))
        candidate_items_df = (
            pairs_df.join(broadcast_if_small(items_df), "item")
            .withColumn("part", floor(row_number / _ITEMS_PER_ROW))
            .groupBy("key", "part")
            .agg(collect_list(struct("item_id", "text")).alias("items"))
        )
        candidate_docs_df = texts_df.join(
            broadcast_if_small(pairs_df.select("key")), "key", "left_semi"
        )
        return candidate_items_df.join(
            candidate_docs_df.dropDuplicates(["key"]), "key"
        ).mapInArrow(
            partial(
                _tile_candidates,
                width=self.min_tile_words,
                min_coverage=self.min_coverage,
            ),
            f"{_KEY_SCHEMA}, item_id long, coverage double, "
            "tiles array<struct<item_start: long, doc_start: long, length: long>>",
        )

    def _item_seeds(self, items_df: DataFrame) -> DataFrame:
        """Return one row per item and `seed`, with the item's `n_words` and the seed's `cover`.

        `cover` is an upper bound on the number of words the seed can cover. Seeds from a template
        shared by many items would join all of those items to every document containing it. They are
        dropped when they cannot reach the threshold on their own, and the words they span are
        instead credited to every pair through the `granted` column.
        """
        width = self.min_tile_words
        schema = "item long, n_words long, start long, seed long"
        seeds_df = materialize(
            items_df.mapInArrow(partial(_explode_seeds, width=width), schema)
        )
        frequent_seeds_df = (
            seeds_df.groupBy("seed")
            .count()
            .filter(col("count") > _TEMPLATE_OCCURRENCES)
        )
        seeds_df = seeds_df.join(
            broadcast_if_small(materialize(frequent_seeds_df)), "seed", "left"
        )
        seeds_df = seeds_df.withColumn("is_template", isnotnull("count"))
        template_coverage_df = (
            seeds_df.filter("is_template")
            .withColumn("word", explode(sequence("start", col("start") + width - 1)))
            .groupBy("item", "n_words")
            .agg(count_distinct("word").alias("granted"))
            .filter(col("granted") / col("n_words") < self.min_coverage)
        )
        return materialize(
            seeds_df.join(template_coverage_df, ["item", "n_words"], "left")
            .filter("NOT is_template OR granted IS NULL")
            .groupBy(
                "item", "n_words", coalesce("granted", lit(0)).alias("granted"), "seed"
            )
            .agg((count("*") * width).alias("cover"))
        )

    def _candidates(self, texts_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
        """Return the (`key`, `item`) pairs whose shared seeds could reach `min_coverage`."""
        width = self.min_tile_words
        bloom_filter = texts_df.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(seeds_df)
        )

        def probe_bloom_filter(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                _, _, row_indices, hashes = _extract_seeds(batch, width)
                bits = _bloom_bits(hashes)
                is_hit = (
                    bloom_filter.value[hashes & (len(bloom_filter.value) - 1)] & bits
                    == bits
                )
                row_indices, hashes = np.unique(
                    [row_indices[is_hit], hashes[is_hit]], axis=1
                )
                yield pa.record_batch(
                    {"key": batch["key"].take(row_indices), "seed": hashes}
                )

        return (
            texts_df.mapInArrow(probe_bloom_filter, f"{_KEY_SCHEMA}, seed long")
            .join(broadcast_if_small(seeds_df), "seed")
            .groupBy("key", "item", "n_words", "granted")
            .agg(F.sum("cover").alias("cover"))
            .filter(
                (col("cover") + col("granted")) / col("n_words") >= self.min_coverage
            )
            .select("key", "item")
        )


def _extract_seeds(
    batch: pa.RecordBatch, width: int
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch's words and the start offset, row index and hash of each seed."""
    words = Words.split(batch["text"]).folded()
    starts, row_indices = words.windows(width)
    hashes = RollingHash(words.hashes()).of(starts, width)
    return words, starts, row_indices, hashes.view(np.int64)


def _explode_seeds(batches: Batches, width: int) -> Batches:
    for batch in slice_batches(batches):
        words, starts, row_indices, hashes = _extract_seeds(batch, width)
        columns = [
            batch["item"].take(row_indices),
            words.lengths[row_indices],
            starts - words.offsets[row_indices],
        ]
        yield pa.record_batch([*columns, hashes], ["item", "n_words", "start", "seed"])


def _tile_candidates(batches: Batches, width: int, min_coverage: float) -> Batches:
    for batch in slice_batches(batches):
        items = batch["items"].flatten()
        row_indices = np.arange(len(batch)).repeat(
            batch["items"].value_lengths().to_numpy()
        )
        texts, patterns = _word_hashes(batch["text"]), _word_hashes(items.field("text"))
        tiles = [
            greedy_tiles(pattern, texts[row], width)
            for pattern, row in zip(patterns, row_indices)
        ]
        covered_words = np.array(
            [sum(length for _, _, length in pair_tiles) for pair_tiles in tiles]
        )
        coverage = covered_words / [len(pattern) for pattern in patterns]
        columns = {
            "key": batch["key"].take(row_indices),
            "item_id": items.field("item_id"),
            "coverage": coverage,
            "tiles": pa.array(tiles, pa.list_(_TILE_TYPE)),
        }
        yield pa.record_batch(columns).filter(coverage >= min_coverage)


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    words = Words.split(texts).folded()
    return np.split(words.hashes(), words.offsets[1:-1])


def _bloom_bits(seeds: np.ndarray) -> np.ndarray:
    first, second, third = (1 << (seeds >> shift & 63) for shift in _BIT_SHIFTS)
    return first | second | third


def _build_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB. Exceeding its capacity only adds false positives."""
    num_cells = min(4 << seeds_df.count().bit_length(), _MAX_FILTER_CELLS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cells_df = seeds_df.groupBy(col("seed").bitwiseAND(num_cells - 1)).agg(
        bit_or(expr(bitmask_sql))
    )
    indices, values = (column.to_numpy() for column in cells_df.toArrow().columns)
    cells = np.zeros(num_cells, np.int64)
    cells[indices] = values
    return cells
