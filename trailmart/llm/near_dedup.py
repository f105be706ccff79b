"""Near-duplicate document clustering with Order MinHash, verified by banded alignment.

Exact duplicates are treated as a single text throughout. Texts that share a sketch key form a
bucket, and a class (duplicate cluster) is a connected component of the similar pairs within
buckets. The algorithm avoids enumerating all pairs in a bucket:

1. Align every member with a single pivot, the text with the highest centrality. This resolves
   buckets that contain only one group of duplicates.
2. Buckets that still contain multiple classes are mostly caused by boilerplate. Re-bucket their
   texts by their rarest shingles (prefix filtering), which never separates two similar texts.
3. In these much smaller buckets, sample pivots from outside the largest class, more in each
   iteration, and align them with the members of other classes until every bucket is resolved.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sha1,
    struct,
    unhex,
    xxhash64,
)

from trailmart.llm import documents, order_minhash
from trailmart.llm.arrays import to_list_array
from trailmart.llm.words import Words, slice_batches
from trailmart.operators.graph import connected_components
from trailmart.operators.joins import broadcast_if_small
from trailmart.runtime import materialize

Batches = Iterator[pa.RecordBatch]

_FIRST_PIVOTS = 32
_MEMBER_COLUMNS = ("bucket", "node", "size", "reach")


@dataclass(frozen=True)
class NearDedup:
    """Finds exact and near-duplicate documents.

    Words are lowercased and stripped of punctuation before comparison. Two texts are similar if an
    order-preserving alignment of their shingles matches at least a `similarity` fraction of the
    longer text's shingles. With the default settings, a pair exactly at the threshold has about a
    1 in 50,000 chance of sharing no sketch key.

    Null text is treated as empty. Texts with no letters or digits are grouped only with their exact
    duplicates. The representative of a class is the row with the smallest id, with null ids last.
    Ties between different texts with the same id are broken by text digest.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        sketches: Number of sketch keys per text.
        picks: Number of shingles hashed into each key.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    sketches: int = 32
    picks: int = 3

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `class_id`, `class_size` and `is_representative` for each input row.

        `class_id` is the representative's id. Duplicate rows each count towards `class_size` and
        get identical results.
        """
        return self._classes(docs).drop("digest")

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs` to one representative row per class, preserving all columns."""
        duplicate_keys = materialize(
            self._classes(docs).filter("NOT is_representative").select(_salted_digest())
        )
        rows = docs.select(documents.doc_id(), _digest(), documents.row_struct())
        representatives = rows.select(_salted_digest(), "row").join(
            broadcast_if_small(duplicate_keys), "copy", "left_anti"
        )
        return representatives.dropDuplicates(["copy"]).select("row.*")

    @property
    def _shingler(self) -> "_Shingler":
        return _Shingler(self.shingle_words, self.sketches, self.picks)

    def _classes(self, docs: DataFrame) -> DataFrame:
        grouped_texts = broadcast_if_small(self._grouped_texts(docs))
        rows = docs.select(documents.doc_id(), _digest()).join(
            grouped_texts, "digest", "left"
        )
        is_representative = expr(
            "class_size IS NULL OR is_leading AND doc_id <=> class_id"
        )
        return rows.select(
            "doc_id",
            "digest",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
            is_representative.alias("is_representative"),
        )

    def _grouped_texts(self, docs: DataFrame) -> DataFrame:
        """Return the distinct texts of multi-row classes, flagging each class's representative."""
        rows = docs.select(documents.doc_id(), _digest(), documents.text())
        sketches = rows.mapInArrow(
            self._shingler.sketch,
            "doc_id long, digest binary, size long, keys array<long>",
        )
        texts = materialize(
            sketches.groupBy("digest", "size", "keys")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        members = _find_candidate_buckets(texts)
        components = self._components(members, _get_member_words(members, texts, rows))

        grouped_texts = materialize(
            texts.join(broadcast_if_small(components), "node", "left")
            .filter("component IS NOT NULL OR copies > 1")
            .select(
                "digest",
                "doc_id",
                "copies",
                coalesce("component", "node").alias("label"),
            )
        )
        representatives = grouped_texts.groupBy("label").agg(
            F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("leader"),
            F.sum("copies").alias("class_size"),
        )
        return materialize(
            grouped_texts.join(materialize(representatives), "label").select(
                "digest",
                col("leader.doc_id").alias("class_id"),
                "class_size",
                (col("digest") == col("leader.digest")).alias("is_leading"),
            )
        )

    def _components(self, members: DataFrame, words: DataFrame) -> DataFrame:
        """Return the `component` of each `node` that is similar to another node in its buckets."""
        components = materialize(connected_components(self._links(members, words)))
        unresolved_nodes = _get_unresolved_nodes(
            _labelled(members.filter("NOT is_pivot"), components)
        )
        if unresolved_nodes.isEmpty():
            return components

        members = self._rare_shingle_buckets(unresolved_nodes, words)
        n_pivots = _FIRST_PIVOTS
        while not members.isEmpty():
            members = _choose_pivots(_labelled(members, components), n_pivots)
            edges = self._links(members, words)
            if not edges.isEmpty():
                components = materialize(connected_components(edges.union(components)))
            members = members.filter(~col("is_pivot") & (col("outsiders") > n_pivots))
            n_pivots *= 4
        return components

    def _links(self, members: DataFrame, words: DataFrame) -> DataFrame:
        """Return edges `(a, b)` between each pivot and similar bucket members of other classes."""
        pivots = members.filter("is_pivot").select(
            "bucket", struct("node", "size", "reach", "label").alias("pivot")
        )
        candidate_pairs = materialize(
            members.join(broadcast_if_small(pivots), "bucket")
            .withColumn("needed", self._needed(greatest("size", "pivot.size")))
            .filter("label != pivot.label AND least(reach, pivot.reach) >= needed")
            .selectExpr(
                "least(node, pivot.node) a", "greatest(node, pivot.node) b", "needed"
            )
            .distinct()
        )
        text_pairs = candidate_pairs.join(words.toDF("a", "words_a"), "a").join(
            words.toDF("b", "words_b"), "b"
        )
        return materialize(
            text_pairs.mapInArrow(self._shingler.verify, "a long, b long")
        )

    def _rare_shingle_buckets(self, nodes: DataFrame, words: DataFrame) -> DataFrame:
        """Bucket each text by every shingle that could be the rarest in a match (prefix filtering).

        With a text's shingles ordered from rarest to most frequent, `reach` counts those from the
        bucket's shingle onwards, which is an upper bound on the match size. Shingles that occur in
        only one class are ordered first and do not form buckets.
        """
        shingles = words.join(broadcast_if_small(nodes), "node").mapInArrow(
            self._shingler.explode, "node long, label long, size long, bucket long"
        )
        shared_buckets = broadcast_if_small(_find_unresolved_buckets(shingles))
        frequency_window = Window.partitionBy("node").orderBy(
            desc_nulls_last("members"), "bucket"
        )
        return materialize(
            shingles.join(shared_buckets, "bucket", "left")
            .withColumn("reach", row_number().over(frequency_window))
            .filter(isnotnull("members") & (col("reach") >= self._needed(col("size"))))
            .select(*_MEMBER_COLUMNS)
        )

    def _needed(self, size: Column) -> Column:
        """Return the minimum number of matches required for a text with `size` shingles.

        Uses decimal arithmetic to avoid floating-point error at the threshold.
        """
        return ceil(size * lit(self.similarity).cast("decimal(7, 6)")).cast("long")


def _digest() -> Column:
    return unhex(sha1(documents.text())).alias("digest")


def _salted_digest() -> Column:
    """Return the digest salted with `doc_id`, so that heavily duplicated texts don't skew joins."""
    return struct("doc_id", "digest").alias("copy")


def _find_candidate_buckets(texts: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple texts, each initially in its own class."""
    members = texts.selectExpr(
        "explode(keys) AS bucket", "node", "size", "size AS reach"
    )
    shared_buckets = materialize(members.groupBy("bucket").count().filter("count > 1"))
    # A group's original text falls in its largest buckets and is similar to most of its duplicates.
    # Using it as the pivot wherever possible makes the group's buckets produce the same pairs.
    centrality = (
        F.sum(log("count")).over(Window.partitionBy("node")).alias("centrality")
    )
    members = members.join(broadcast_if_small(shared_buckets), "bucket")
    members = materialize(members.select(*_MEMBER_COLUMNS, centrality))
    pivot = F.max(struct("centrality", "node"))["node"].alias("pivot")
    pivots = broadcast_if_small(materialize(members.groupBy("bucket").agg(pivot)))
    with_pivot = members.join(pivots, "bucket")
    return materialize(
        with_pivot.selectExpr(
            *_MEMBER_COLUMNS, "node AS label", "node = pivot AS is_pivot"
        )
    )


def _get_member_words(
    members: DataFrame, texts: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return the `words` of each `node` in `members` as packed 32-bit hashes."""
    member_keys = materialize(
        texts.join(members, "node", "left_semi").select(_salted_digest(), "node")
    )
    member_texts = rows.select(_salted_digest(), "text").join(
        broadcast_if_small(member_keys), "copy"
    )
    words = member_texts.select("node", "text").mapInArrow(
        _pack_words, "node long, words binary"
    )
    return materialize(words.dropDuplicates(["node"]))


def _labelled(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members with `label` set to their current class."""
    with_component = members.join(broadcast_if_small(components), "node", "left")
    return with_component.select(
        *_MEMBER_COLUMNS, coalesce("component", "node").alias("label")
    )


def _get_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return the distinct nodes that share a bucket with another class."""
    unresolved = members.join(
        broadcast_if_small(_find_unresolved_buckets(members)), "bucket"
    )
    return materialize(unresolved.select("node", "label", "size").distinct())


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that contain multiple classes, with their size as `members`."""
    is_unresolved = (F.min("label") != F.max("label")).alias("is_open")
    buckets = members.groupBy("bucket").agg(count("*").alias("members"), is_unresolved)
    return materialize(buckets.filter("is_open").drop("is_open"))


def _choose_pivots(members: DataFrame, n_pivots: int) -> DataFrame:
    """Flag about `n_pivots` members outside each bucket's largest class, or all if fewer exist."""
    class_sizes = members.groupBy("bucket", "label").count()
    buckets = class_sizes.groupBy("bucket").agg(
        F.max(struct("count", "label"))["label"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    buckets = materialize(buckets.filter("outsiders > 0"))
    is_sampled = (
        pmod(xxhash64("node", lit(n_pivots)), ceil(col("outsiders") / n_pivots)) == 0
    )
    is_pivot = is_sampled & (col("label") != col("largest"))
    return materialize(
        members.join(broadcast_if_small(buckets), "bucket").withColumn(
            "is_pivot", is_pivot
        )
    )


@dataclass(frozen=True)
class _Shingler:
    """Executor-side `mapInArrow` functions that shingle, sketch and verify batches of texts."""

    width: int
    sketches: int
    picks: int

    def sketch(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = Words.split(batch["text"]).folded()
            hashes, sizes = order_minhash.hash_shingles(
                words.hashes(), words.lengths, self.width
            )
            keys = order_minhash.sketch(
                hashes, sizes[sizes > 0], self.sketches, self.picks
            )
            keys = to_list_array(keys.ravel(), (sizes > 0) * self.sketches)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "size": sizes,
                    "keys": keys,
                }
            )

    def verify(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, "words_a"):
            sides = (self._shingles(batch[side]) for side in ("words_a", "words_b"))
            a, b = (np.split(hashes, np.cumsum(sizes)[:-1]) for hashes, sizes in sides)
            is_similar = list(
                map(order_minhash.aligns, a, b, batch["needed"].to_pylist())
            )
            yield batch.select(["a", "b"]).filter(is_similar)

    def explode(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, "words"):
            hashes, sizes = self._shingles(batch["words"])
            bucket_keys = order_minhash.label_occurrences(hashes, sizes).view(np.int64)
            rows = batch.select(["node", "label", "size"]).take(
                np.arange(len(sizes)).repeat(sizes)
            )
            yield rows.append_column("bucket", pa.array(bucket_keys))

    def _shingles(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = [np.frombuffer(text, "<u4") for text in words.to_pylist()]
        lengths = np.array([len(text) for text in texts])
        return order_minhash.hash_shingles(np.concatenate(texts), lengths, self.width)


def _pack_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = Words.split(batch["text"]).folded()
        hashes = np.split(words.hashes().astype("<u4"), words.offsets[1:-1])
        yield pa.record_batch(
            {"node": batch["node"], "words": [h.tobytes() for h in hashes]}
        )
