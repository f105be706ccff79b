"""Queries that run the corpus operators on a data directory with production settings.

The directory contains `documents`, `labels`, `benchmark` and `pages`, each as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from trailmart.llm import byte_bpe, url_filter, warc
from trailmart.llm.decontamination import ContaminationDetector
from trailmart.llm.examples import is_held_out
from trailmart.llm.line_cleaning import WORD_PATTERN, LineCleaner
from trailmart.llm.near_dedup import NearDedup
from trailmart.llm.quality_model import QualityTrainer
from trailmart.llm.substring_dedup import SubstringDedup
from trailmart.llm.token_counts import count_tokens
from trailmart.llm.toxicity import ToxicityModel, ToxicityTrainer
from trailmart.llm.url_filter import RuleMiner, SiteRule
from trailmart.llm.vocabularies import get_vocabulary_path
from trailmart.runtime import new_scratch_path

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
CONTEXT_TOKENS = 4096
COUNTING_VOCABULARY = "piece_bpe_32k.model"
TRAINING_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for the training split, excluding held-out documents."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and training labels in `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    return ToxicityTrainer().fit(docs, training_labels(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by the site rules, falling back to rules mined from the crawl."""
    pages = read_table(spark, data_dir, "pages")
    mined_rules = RuleMiner().mine(url_filter.label_by_content(pages))
    return url_filter.classify_urls(pages, mined_rules, SITE_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    scored = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(*_prediction_columns(TOXICITY_THRESHOLD), "passages")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it is kept after line-level cleaning."""
    cleaned = (
        LineCleaner().clean(read_table(spark, data_dir, "documents")).drop("clean_text")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return cleaned.select(*leading_cols, *cleaned.drop(*leading_cols).columns)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read the records back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_warc(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by benchmark items and report the best-matching item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ContaminationDetector().flag(docs, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    docs = read_table(spark, data_dir, "documents")
    model = QualityTrainer(metadata=("n_chars",)).fit(
        docs, training_labels(spark, data_dir)
    )
    return model.score(docs).select(*_prediction_columns(QUALITY_THRESHOLD))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining words."""
    deduplicated = SubstringDedup().find(read_table(spark, data_dir, "documents"))
    normalized_text = array_join(
        regexp_extract_all("kept_text", lit(WORD_PATTERN), 0), " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, get_vocabulary_path(COUNTING_VOCABULARY))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary_path = get_vocabulary_path(TRAINING_VOCABULARY)
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), vocabulary_path)
    return byte_bpe.decode(encoded, vocabulary_path).select(
        "doc_id", *round_trip_digests()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, keyed by its smallest id."""
    return NearDedup().classes(read_table(spark, data_dir, "documents"))


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of `token_ids` and `decoded`."""
    joined_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), is_held_out().alias("held_out"), col("score"), predicted]
