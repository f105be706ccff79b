"""A thin Hadoop FileSystem wrapper with the directory operations needed to publish a table."""

import json
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_SCHEMA = "_SCHEMA"


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including its scheme, for non-Hadoop readers."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._system.create(self.child(name)._location).close()

    def write_schema(self, schema: StructType) -> None:
        """Write a schema file to the directory, so the table is readable even when it is empty."""
        with closing(self._system.create(self.child(_SCHEMA)._location)) as stream:
            stream.write(schema.json().encode())

    def read_schema(self) -> StructType:
        with closing(self._system.open(self.child(_SCHEMA)._location)) as stream:
            return StructType.fromJson(json.loads(bytes(stream.readAllBytes())))

    def has(self, name: str) -> bool:
        return self.child(name).exists()

    def move_to(self, target: "Folder") -> None:
        """Rename the directory. The target's parent must exist, and the target must not."""
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by this run."""
        self._system.delete(self._location, True)
