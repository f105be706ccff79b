"""Streaming ingestion: parse export files and deduplicate redelivered events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, sha2, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter

from trailmart.quality.duplicates import hit_key
from trailmart.sources.folders import Folder
from trailmart.sources.json_export import load_lines, read_load_results
from trailmart.streaming.live_table import AppendOnlyTable, LiveTable


class IngestedEvents(LiveTable):
    """Export lines parsed into nested events, with invalid lines written to `<path>/quarantine`.

    Both tables are partitioned by batch ID, so a replayed batch overwrites its own partition.
    """

    @property
    def quarantine_path(self) -> str:
        return f"{self.path}/quarantine"

    def read(self) -> DataFrame:
        """Return every line from the event and quarantine tables with its status."""
        return read_load_results(self.spark, self.table_path, self.quarantine_path)

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        for path in (self.table_path, self.quarantine_path):
            Folder(self.spark, path).create()
        return stream.writeStream.foreachBatch(self._load)

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        with_batch_id = lines.withColumn("batch_id", lit(batch_id))
        load_lines(
            with_batch_id, self.table_path, self.quarantine_path, partition="batch_id"
        )


class DeduplicatedDeliveries(AppendOnlyTable):
    """The first delivery of each hit with all its columns, however late the duplicates arrive."""

    def _new_rows(self, stream: DataFrame) -> DataFrame:
        # Deduplicate on a 32-byte digest so that the state store does not hold each hit's URL.
        digest = unhex(sha2(to_json(hit_key()), 256))
        return stream.withColumn("_hit", digest).dropDuplicates(["_hit"]).drop("_hit")
