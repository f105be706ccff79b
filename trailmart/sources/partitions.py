"""Overwrite and append to the partitions of a plain partitioned Parquet table.

Rows are first written to a hidden staging directory and then renamed into place. Readers never see
a partially written file, and incomplete output from a killed run never reaches the table.
"""

import threading
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from trailmart.sources.folders import Folder

REPLACED_FOLDER = "_replaced"

_STAGING_PREFIX = "_staging-"
_READY = "_READY"

# Threads may write different partitions concurrently, but must not publish each other's output.
_publish_lock = threading.RLock()


def replace_partitions(
    outputs: Mapping[str, DataFrame], column: str, values: Iterable[str] = ()
) -> None:
    """Write each DataFrame to the table at its path, overwriting the partitions in the data.

    Unlike Spark's dynamic partition overwrite, this deletes no data: old partitions are moved to
    `_replaced/`. It can also truncate a partition that is listed in `values` or present in only
    some of the outputs. Partitions listed in `values` also get a schema file.
    """
    staged_writes = [_StagedWrite(rows, path, column) for path, rows in outputs.items()]
    explicit_partitions = {f"{column}={value}" for value in values}
    written_partitions = set().union(*(write.partitions for write in staged_writes))
    for write in staged_writes:
        write.replace(written_partitions, explicit_partitions)


def replace_partition(rows: DataFrame, path: str, column: str, value: str) -> None:
    """Like `replace_partitions`, but for a single partition `value`, which avoids a sort."""
    partition = f"{column}={value}"
    _StagedWrite(rows, path, column, partition).replace({partition}, {partition})


def recover_pending_replacements(spark: SparkSession, path: str) -> None:
    """Publish partition replacements that were fully staged when their run was interrupted.

    Such a run may have archived an old partition without moving the new one into place. Every
    replacement runs this recovery step first.
    """
    table = Folder(spark, path)
    with _publish_lock:
        for staging_name in (
            name for name in table.names() if name.startswith(_STAGING_PREFIX)
        ):
            staging = table.child(staging_name)
            archive = table.child(
                f"{REPLACED_FOLDER}/{staging_name.removeprefix(_STAGING_PREFIX)}"
            )
            for partition in _list_partitions(staging) if staging.has(_READY) else ():
                if table.has(partition):
                    archive.create()
                    table.child(partition).move_to(archive.child(partition))
                staging.child(partition).move_to(table.child(partition))


def append_to_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Append via staging. Spark's append mode would also commit a killed run's finished tasks."""
    _StagedWrite(rows, path, column).append()


def write_if_absent(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `rows` to `path` unless the table already exists, and return the stored table."""
    spark = rows.sparkSession
    table = Folder(spark, path)
    if not table.exists():
        staging = Folder(spark, f"{table.path}{_STAGING_PREFIX}{uuid.uuid4().hex}")
        rows.write.options(**options).parquet(staging.path)
        staging.move_to(table)
    return spark.read.schema(rows.schema).parquet(path)


def _list_partitions(folder: Folder) -> list[str]:
    return [name for name in folder.names() if "=" in name]


class _StagedWrite:
    """Rows written to a staging directory but not yet published to their table."""

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        column: str,
        static_partition: str | None = None,
    ) -> None:
        self._schema = rows.schema
        self._table = Folder(rows.sparkSession, path)
        self._staging = self._table.child(f"{_STAGING_PREFIX}{uuid.uuid4().hex}")
        if static_partition:
            rows.drop(column).write.parquet(self._staging.child(static_partition).path)
        else:
            rows.write.partitionBy(column).parquet(self._staging.path)
        self.partitions = set(_list_partitions(self._staging))

    def replace(
        self, written_partitions: set[str], explicit_partitions: set[str]
    ) -> None:
        for partition in written_partitions - self.partitions:
            self._staging.child(partition).create()
        for partition in explicit_partitions:
            self._staging.child(partition).write_schema(self._schema)
        with _publish_lock:
            recover_pending_replacements(self._table.spark, self._table.path)
            self._staging.mark(_READY)
            recover_pending_replacements(self._table.spark, self._table.path)
            self._staging.remove()

    def append(self) -> None:
        for partition in self.partitions:
            staged = self._staging.child(partition)
            target = self._table.child(partition)
            if target.exists():
                for file_name in staged.names():
                    staged.child(file_name).move_to(target.child(file_name))
            else:
                staged.move_to(target)
        self._staging.remove()
