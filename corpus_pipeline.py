"""Pipeline that turns raw documents into token ids for a training set.

Each stage is a function `(spark, docs, data_dir) -> DataFrame` applied to the previous stage's
output. All stages but the last preserve the input columns, whatever their names, and pass null
values through. Texts are never truncated, and empty input produces empty output.

Run it with `spark-submit corpus_pipeline.py DATA_DIR TARGET`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from trailmart.llm import byte_bpe, queries
from trailmart.llm.decontamination import ContaminationDetector
from trailmart.llm.near_dedup import NearDedup
from trailmart.llm.substring_dedup import SubstringDedup
from trailmart.llm.vocabularies import get_vocabulary_path
from trailmart.runtime import (
    new_scratch_path,
    start_session,
    write_and_reload,
    temporary_scratch,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in `data_dir` and drop the rows it flags.

    Rows are scored on text alone, so duplicate rows get the same result and null ids have no
    effect. Null and empty texts get the lowest score. Rows scoring exactly the threshold are dropped.
    """
    return queries.toxicity_model(spark, data_dir).remove(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows are kept once. Null and empty texts form a single cluster. Null ids sort last,
    and ties between similar texts with the same id are broken by a hash of the text.
    """
    return NearDedup().keep_one(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, dropping documents that become empty.

    Texts that had no words, including nulls, are unchanged. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    `n_chars` is updated to the length of the remaining text.
    """
    deduped_df = SubstringDedup().remove(docs)
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are contaminated with a benchmark item.

    Each row is checked independently, even if its id is null or duplicated. Null and empty texts
    are kept, and null and empty items never match. The coverage threshold is inclusive.
    """
    return ContaminationDetector().remove(
        docs, queries.read_table(spark, data_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text.

    Each input row produces one output row, regardless of id. Null and empty texts have no tokens.
    """
    vocabulary_path = get_vocabulary_path(queries.TRAINING_VOCABULARY)
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(docs, vocabulary_path), vocabulary_path
    )
    return decoded_df.select("doc_id", *queries.round_trip_digests(), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, writing each result to shared storage."""
    docs = queries.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with temporary_scratch(spark):
            docs = write_and_reload(stage(spark, docs, data_dir), path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, de-duplicate and tokenize a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = start_session()
    with temporary_scratch(spark):
        run(spark, args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
