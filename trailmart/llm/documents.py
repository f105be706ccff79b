"""Shared column expressions for reading document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return `text`, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same `doc_id`."""
    return struct(doc_id(), xxhash64(text()).alias("text_hash")).alias("key")


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), text())
