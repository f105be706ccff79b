"""Base classes for append-only and upsert streaming tables with exactly-once semantics."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trailmart.operators.joins import semi_join
from trailmart.rules import SiteRules
from trailmart.runtime import temporary_scratch
from trailmart.sources.revisions import ROWS_PART, PartWriter, VersionedTable


class LiveTable(ABC):
    """A table at `<path>/table`, written by a stream checkpointed at `<path>/checkpoint`."""

    def __init__(self, spark: SparkSession, path: str, rules: SiteRules) -> None:
        self.spark = spark
        self.path = path
        self.rules = rules
        self.table_path = f"{path}/table"

    def start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint.

        `trigger` is passed to `DataStreamWriter.trigger`. The number of state store partitions is
        set from the session's shuffle partitions on the first start and cannot change afterward.
        """
        writer = self._sink(stream).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""

    @abstractmethod
    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the table."""


class AppendOnlyTable(LiveTable):
    """A table of immutable rows. The file sink's metadata log hides uncommitted batches."""

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path)

    @abstractmethod
    def _new_rows(self, stream: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._new_rows(stream)
            .writeStream.format("parquet")
            .option("path", self.table_path)
        )


class UpsertTable(LiveTable):
    """A table in which each micro-batch upserts rows by `keys`.

    The batch ID is used as the revision number, which makes replayed batches idempotent.
    """

    keys: tuple[str, ...]
    compact_after = 64

    @cached_property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.table_path, self.keys, self._label())

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _updates(self, stream: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `_revise`."""

    @abstractmethod
    def _label(self) -> Column:
        """Return the partition label, so that a batch reads only the partitions it affects."""

    def _revise(self, batch: DataFrame, write: PartWriter) -> None:
        """Write one revision. By default, the batch contains the rows to upsert."""
        write(ROWS_PART, batch)

    def _with_stored(self, batch: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        """Union the batch with the stored rows that match it on `keys`."""
        if not self.table.revisions():
            return batch
        stored = semi_join(self.table.read(near=batch), batch, keys)
        return stored.unionByName(batch, allowMissingColumns=True)

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._commit)
        )

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        table = self.table
        revisions = table.revisions()
        if revisions and batch_id <= revisions[-1]:
            # A replayed batch must still be evaluated, or the state store will not advance.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_scratch(self.spark), table.revision(batch_id) as write:
            self._revise(batch, write)
        if len(revisions) >= self.compact_after:
            table.compact()
