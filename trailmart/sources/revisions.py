"""Merge-on-read upserts on plain Parquet that read and write only the affected partitions."""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from trailmart.operators.joins import join_null_safe
from trailmart.sources.events import empty_dataframe
from trailmart.sources.folders import Folder

ROWS_PART = "rows"
DEFAULT_BUCKETS = 16

_REVISION_COLUMN = "_revision"
_LABEL_COLUMN = "_label"
_NUM_WEEK_LABELS = 512
_COMMITTED = "_COMMITTED"
_REVISION_FOLDER_PATTERN = re.compile(r"([0-9]{10})-(delta|full)-[0-9a-f]+")

PartWriter = Callable[[str, DataFrame], DataFrame]


def week_label(epoch_seconds: Column) -> Column:
    """Return a weekly partition label for a time that is fixed per key. Wraps after ten years."""
    week = coalesce(floor(epoch_seconds / (7 * 86_400)), lit(0))
    return pmod(week, lit(_NUM_WEEK_LABELS)).alias(
        _LABEL_COLUMN, metadata={"layout": "weeks"}
    )


def bucket_label(num_buckets: int, *keys: str | Column) -> Column:
    """Return a hash bucket partition label, for keys that have no associated timestamp."""
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    return bucket.alias(_LABEL_COLUMN, metadata={"layout": f"{num_buckets} buckets"})


class _Revision(NamedTuple):
    number: int
    is_compaction: bool
    folder: Folder

    def labels(self, part: str) -> list[str]:
        names = self.folder.child(part).names()
        return [
            name.removeprefix("label=") for name in names if name.startswith("label=")
        ]


class VersionedTable:
    """A table stored as numbered revisions, each replacing all rows for the keys it contains.

    A revision is a directory of datasets called parts: `rows`, plus any state that a job needs to
    resume. All parts become visible atomically when the commit marker is written; uncommitted
    output from an interrupted run is ignored. Revisions are immutable and never deleted. Only one
    writer per table is supported at a time.

    Each part is partitioned by `label` and sorted by key. The label is a `week_label` or
    `bucket_label` and must never change for a key; a DataFrame may also supply its own label
    column. Passing `near` prunes a read to the partitions of that DataFrame's rows, and compaction
    rewrites only the partitions that have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        label: Column | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._keys = tuple(keys)
        self._label = bucket_label(1, lit(0)) if label is None else label

    def revisions(self) -> list[int]:
        """Return the revision numbers from the last compaction onward, in ascending order."""
        active = self._live()
        base_number = max(
            (revision.number for revision in active if revision.is_compaction),
            default=0,
        )
        return [
            revision.number for revision in active if revision.number >= base_number
        ]

    @contextmanager
    def revision(self, number: int) -> Iterator[PartWriter]:
        """Add a revision. Yields `write(part, df)`, which returns the stored DataFrame."""
        if number <= max(self.revisions(), default=-1):
            raise ValueError(
                f"{self._folder.path} already has revision {number} or a later one"
            )
        with self._commit(number, "delta") as write:
            yield write

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read each key's rows from its latest revision, pruned to `near`'s partitions if given."""
        return self._current(self._labels_near(near, ROWS_PART))

    def accumulated(self, part: str, near: DataFrame | None = None) -> DataFrame:
        """Read all data written to a non-`rows` part, pruned to `near`'s partitions if given."""
        return self._scan(part, self._labels_near(near, part)).drop(
            _REVISION_COLUMN, _LABEL_COLUMN
        )

    def compact(self) -> None:
        """Rewrite the partitions changed since the last compaction, so that reads need no join."""
        base_number, *delta_numbers = self.revisions() or [0]
        if not delta_numbers:
            return
        deltas = [
            revision for revision in self._live() if revision.number > base_number
        ]
        with self._commit(delta_numbers[-1], "full") as write:
            for part in set(deltas[-1].folder.names()) - {_COMMITTED}:
                labels = {
                    label for revision in deltas for label in revision.labels(part)
                }
                write(
                    part,
                    (
                        self._current(labels)
                        if part == ROWS_PART
                        else self._scan(part, labels)
                    ),
                )

    @contextmanager
    def _commit(self, number: int, kind: str) -> Iterator[PartWriter]:
        folder = self._folder.child(f"{number:010d}-{kind}-{uuid.uuid4().hex[:12]}")

        def write_part(part: str, df: DataFrame) -> DataFrame:
            df = self._labelled(df).withColumn(
                _REVISION_COLUMN, lit(number).cast("long")
            )
            target = folder.child(part)
            # Also store the label in the data files, since partition directories are read directly.
            rebalanced = df.withColumn("label", col(_LABEL_COLUMN)).hint(
                "rebalance", "label"
            )
            sort_keys = ["label", *(key for key in self._keys if key in df.columns)]
            rebalanced.sortWithinPartitions(sort_keys).write.partitionBy(
                "label"
            ).parquet(target.path)
            target.write_schema(df.schema)
            stored = self._spark.read.schema(df.schema).parquet(target.path)
            return stored.drop(_REVISION_COLUMN, _LABEL_COLUMN, "label")

        yield write_part
        folder.mark(_COMMITTED)

    def _live(self) -> list[_Revision]:
        """Return the first revision, all compactions and the deltas since, in ascending order."""
        matches = list(
            filter(None, map(_REVISION_FOLDER_PATTERN.fullmatch, self._folder.names()))
        )
        first_committed = next(
            (m for m in matches if self._folder.child(m[0]).has(_COMMITTED)), None
        )
        active, seen_compaction = [], False
        for match in reversed(matches):
            is_compaction = match[2] == "full"
            if is_compaction or match is first_committed or not seen_compaction:
                folder = self._folder.child(match[0])
                if folder.has(_COMMITTED):
                    active.append(_Revision(int(match[1]), is_compaction, folder))
                    seen_compaction |= is_compaction
        return active[::-1]

    def _paths(self, part: str) -> dict[str, list[str]]:
        """Map each partition label to the directories that contain its rows."""
        paths = defaultdict(list)
        for revision in self._live():
            for label in revision.labels(part):
                if revision.is_compaction:
                    paths[label].clear()
                paths[label].append(f"{revision.folder.path}/{part}/label={label}")
        return paths

    def _current(self, labels: Collection[str] | None) -> DataFrame:
        df = self._scan(ROWS_PART, labels)
        base_number, *delta_numbers = self.revisions()
        if delta_numbers:
            delta_rows = df.filter(col(_REVISION_COLUMN) > base_number)
            latest_by_key = delta_rows.groupBy(*self._keys).agg(
                F.max(_REVISION_COLUMN).alias("_newest")
            )
            df = join_null_safe(df, latest_by_key, self._keys, "left").filter(
                isnull("_newest") | (col(_REVISION_COLUMN) == col("_newest"))
            )
        return df.drop(_REVISION_COLUMN, _LABEL_COLUMN, "_newest")

    def _scan(self, part: str, labels: Collection[str] | None) -> DataFrame:
        schema = self._schema(part)
        paths_by_label = self._paths(part)
        selected_labels = paths_by_label if labels is None else labels
        paths = [path for label in selected_labels for path in paths_by_label[label]]
        if not paths:
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def _schema(self, part: str) -> StructType:
        if not (active := self._live()):
            raise FileNotFoundError(f"{self._folder.path} has no committed revision")
        return active[0].folder.child(part).read_schema()

    def _labels_near(self, near: DataFrame | None, part: str) -> list[str] | None:
        if near is None:
            return None
        labels = self._labelled(near).select(_LABEL_COLUMN)
        stored, requested = (
            s[_LABEL_COLUMN].metadata["layout"]
            for s in (self._schema(part), labels.schema)
        )
        if stored != requested:
            raise ValueError(
                f"{self._folder.path} is laid out in {stored}, not in {requested}"
            )
        # Safe to collect: there is at most one value per partition of the layout.
        return [str(label) for (label,) in labels.distinct().collect()]

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df if _LABEL_COLUMN in df.columns else df.select("*", self._label)
