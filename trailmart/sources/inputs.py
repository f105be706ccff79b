"""Event sources that a build can read from."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trailmart.schema import EVENT_COLUMNS
from trailmart.sources import json_export
from trailmart.sources.events import (
    day_range,
    read_catalog_events,
    read_daily_shards,
    read_events,
)
from trailmart.sources.folders import Folder


class EventSource(Protocol):
    location: str

    def read(self, spark: SparkSession, day: str | None = None) -> DataFrame:
        """Read all events, or the shard of one `yyyyMMdd` day. Raises if the source is missing."""


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table at the path `location`. Daily shards are selected by `event_date`."""

    location: str

    def read(self, spark: SparkSession, day: str | None = None) -> DataFrame:
        return _filter_by_day(read_events(spark, self.location), day)


@dataclass(frozen=True)
class NamedTable:
    """A table or view registered in the session catalog under the name `location`."""

    location: str

    def read(self, spark: SparkSession, day: str | None = None) -> DataFrame:
        return _filter_by_day(read_catalog_events(spark, self.location), day)


@dataclass(frozen=True)
class DailyFolders:
    """The `events_yyyyMMdd` directories under `location` for a date range; no others are read.

    Daily shards are selected by directory, regardless of `event_date`. For JSON, lines that fail to
    load are dropped, and a day falls back to its intraday directory if the final one is missing.
    """

    location: str
    first_day: str
    last_day: str
    file_format: str = "json"

    def __post_init__(self) -> None:
        day_range(self.first_day, self.last_day)
        if self.file_format not in ("json", "parquet"):
            raise ValueError(
                f"daily folders hold json or parquet, not {self.file_format!r}"
            )

    def read(self, spark: SparkSession, day: str | None = None) -> DataFrame:
        if not Folder(spark, self.location).exists():
            raise FileNotFoundError(self.location)
        bounds = (day, day) if day else (self.first_day, self.last_day)
        if self.file_format == "parquet":
            return read_daily_shards(spark, self.location, day_range(*bounds)).select(
                *EVENT_COLUMNS
            )
        lines = json_export.read_shard_range(spark, self.location, *bounds)
        return lines.filter(col("status") == json_export.STATUS_LOADED).select(
            *EVENT_COLUMNS
        )


def _filter_by_day(events: DataFrame, day: str | None) -> DataFrame:
    return events.filter(col("event_date") == day) if day else events
