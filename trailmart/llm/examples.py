"""Sampling and holdout split of the labelled documents used to train the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, isnotnull, xxhash64

from trailmart.llm import documents
from trailmart.operators.joins import broadcast_if_small
from trailmart.runtime import materialize


def is_held_out() -> Column:
    """Return whether `doc_id` is in the deterministic one-third holdout set used for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def sample_labelled_docs(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` rows of `doc_id`, `label` (0 or 1) and the full document `row`.

    Sampling is based on a hash of the id. Null ids and labels other than 0 or 1 are ignored.
    Conflicting labels for an id resolve to 1, and documents are deduplicated to one row per id.
    """
    sampled_labels_df = materialize(
        labels_df.filter(col(label_col).cast("int").isin(0, 1) & isnotnull("doc_id"))
        .groupBy(documents.doc_id())
        .agg(F.max(col(label_col).cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    keyed_df = docs.select(documents.doc_id(), documents.row_struct())
    labelled_df = keyed_df.join(broadcast_if_small(sampled_labels_df), "doc_id")
    return labelled_df.groupBy("doc_id", "label").agg(F.min("row").alias("row"))
