"""Read and write nested event data as Parquet tables, catalog tables or daily shards."""

import re
from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when
from pyspark.sql.types import StructType

from trailmart.schema import (
    BAG_COLUMNS,
    EVENT_COLUMNS,
    VALUE_FIELDS,
    select_event_schema,
    validate_schema,
)
from trailmart.sources.folders import Folder
from trailmart.sources.partitions import append_to_partitions

SHARD_COLUMN = "shard_day"
UNDATED_SHARD = "undated"

# Most event values live in key-value arrays, where Spark cannot use statistics for data skipping.
EVENT_WRITE_OPTIONS = {"parquet.size.statistics.enabled": "false"} | {
    f"parquet.column.statistics.enabled#{column}.list.element.{field}": "false"
    for column in BAG_COLUMNS
    for field in ("key", *(f"value.{value_field}" for value_field in VALUE_FIELDS))
}

_SHARD_DIR_PATTERN = rf"(?:{SHARD_COLUMN}=|events_)([0-9]{{8}}|{UNDATED_SHARD})"


def read_with_schema(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read Parquet with an explicit schema, after validating the files against it.

    Without validation, a missing column would silently be read as null.
    """
    _require_declared(spark, schema, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_events(
    spark: SparkSession, path: str, columns: Iterable[str] = EVENT_COLUMNS
) -> DataFrame:
    """Read a Parquet event table, requiring only `columns` and ignoring everything else."""
    return read_with_schema(spark, select_event_schema(columns), path)


def read_catalog_events(
    spark: SparkSession, table: str, columns: Iterable[str] = EVENT_COLUMNS
) -> DataFrame:
    """Read events from a catalog table or view, projected to the declared schema of `columns`."""
    schema = select_event_schema(columns)
    events = spark.table(table)
    validate_schema(events.schema, schema)
    return events.to(schema)


def has_valid_date_format() -> Column:
    """Return whether `event_date` has the shard day format: eight ASCII digits."""
    return col("event_date").rlike(r"^[0-9]{8}\z")


def shard_day() -> Column:
    """Return an event's shard partition value. All malformed dates map to `UNDATED_SHARD`."""
    return when(has_valid_date_format(), col("event_date")).otherwise(UNDATED_SHARD)


def append_daily_shards(events: DataFrame, root: str) -> None:
    """Append events to a table partitioned by day. Skewed days are split across several tasks."""
    sharded = events.withColumn(SHARD_COLUMN, shard_day()).hint(
        "rebalance", SHARD_COLUMN
    )
    append_to_partitions(sharded, root, SHARD_COLUMN)


def read_daily_shards(
    spark: SparkSession,
    root: str,
    days: Collection[str] | None = None,
    columns: Iterable[str] = EVENT_COLUMNS,
) -> DataFrame:
    """Read `columns` and `shard_day` from the shards of `days`, or from all shards.

    A shard is a directory named `shard_day=yyyyMMdd` or, in exports, `events_yyyyMMdd`.
    Files of other days are never listed, and a day without a directory yields no events.
    """
    schema = select_event_schema(columns)
    matches = filter(
        None, (re.fullmatch(_SHARD_DIR_PATTERN, n) for n in Folder(spark, root).names())
    )
    paths = [
        f"{root}/{match[0]}" for match in matches if days is None or match[1] in days
    ]
    if not paths:
        return empty_dataframe(spark, schema.add(SHARD_COLUMN, "string"))
    _require_declared(spark, schema, paths[0])
    day = regexp_extract("_metadata.file_path", rf"/{_SHARD_DIR_PATTERN}/[^/]+\z", 1)
    return spark.read.schema(schema).parquet(*paths).withColumn(SHARD_COLUMN, day)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).filter(lit(False))


def parse_day(day: str) -> date:
    """Parse a `yyyyMMdd` shard day into a date."""
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{8}", day):
        raise ValueError(f"a shard day is written yyyyMMdd, got {day!r}")
    return datetime.strptime(day, "%Y%m%d").date()


def day_range(first_day: str, last_day: str) -> list[str]:
    """Return all shard days from `first_day` to `last_day`, inclusive."""
    start = parse_day(first_day)
    end = parse_day(last_day)
    if start > end:
        raise ValueError(f"the first day {first_day} is after the last day {last_day}")
    return [
        f"{start + timedelta(days=n):%Y%m%d}" for n in range((end - start).days + 1)
    ]


def _require_declared(spark: SparkSession, expected: StructType, path: str) -> None:
    actual = spark.read.parquet(path).schema
    # Partition columns have no stored type: Spark infers one unless a schema is provided.
    inferred_columns = [
        field.name
        for field in expected
        if field.name in actual.fieldNames()
        and actual[field.name].dataType != field.dataType
        and _is_partitioned_by_column(spark, path, field.name)
    ]
    validate_schema(
        actual,
        StructType([field for field in expected if field.name not in inferred_columns]),
    )


def _is_partitioned_by_column(spark: SparkSession, path: str, column: str) -> bool:
    return any(name.startswith(f"{column}=") for name in Folder(spark, path).names())
