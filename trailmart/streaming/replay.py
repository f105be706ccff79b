"""File stream readers and helpers that replay stored tables to bootstrap a live table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailmart.sources.json_export import (
    TEXT_READ_OPTIONS,
    to_shard_lines,
    write_shard_files,
)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files in `path` using an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def read_export_stream(
    spark: SparkSession, root: str, files_per_batch: int
) -> DataFrame:
    """Stream export files in subdirectories of `root` as `shard_name` and `json_line` rows."""
    reader = spark.readStream.options(
        **TEXT_READ_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return to_shard_lines(reader.text(root))


def replay_table(df: DataFrame, path: str, num_batches: int = 3) -> DataFrame:
    """Write `df` to `path` and stream it back in roughly `num_batches` micro-batches."""
    df.write.option(
        "maxRecordsPerFile", _compute_batch_size(df.count(), num_batches)
    ).parquet(path)
    spark = df.sparkSession
    num_files = _count_files(spark, path)
    return read_parquet_stream(
        spark, path, df.schema, _compute_batch_size(num_files, num_batches)
    )


def replay_export(lines_df: DataFrame, root: str, num_batches: int = 3) -> DataFrame:
    """Write archived lines under `root` and stream them in roughly `num_batches` micro-batches."""
    write_shard_files(lines_df, root)
    spark = lines_df.sparkSession
    return read_export_stream(
        spark, root, _compute_batch_size(_count_files(spark, root), num_batches)
    )


def _count_files(spark: SparkSession, path: str) -> int:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).count()


def _compute_batch_size(total_count: int, num_batches: int) -> int:
    return max(1, math.ceil(total_count / num_batches))
