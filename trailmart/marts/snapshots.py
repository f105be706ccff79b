"""Read and write mart snapshots, partitioned by build date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, unix_micros

from trailmart.functions.times import utc_date
from trailmart.sources.folders import Folder
from trailmart.sources.partitions import replace_partition

BUILD_DATE_COLUMN = "current_date"


def with_build_date(df: DataFrame, build_date: date | None = None) -> DataFrame:
    """Add the build date column, defaulting to the current UTC date."""
    date_column = (
        lit(build_date) if build_date else utc_date(unix_micros(current_timestamp()))
    )
    return df.withColumn(BUILD_DATE_COLUMN, date_column)


def write_snapshot(mart: DataFrame, path: str, build_date: date) -> DataFrame:
    """Overwrite only the `build_date` partition with `mart` and return the written snapshot."""
    snapshot = with_build_date(mart, build_date)
    replace_partition(snapshot, path, BUILD_DATE_COLUMN, build_date.isoformat())
    return read_snapshot(mart.sparkSession, path, build_date)


def read_snapshot(spark: SparkSession, path: str, build_date: date) -> DataFrame:
    """Read the snapshot for `build_date` without listing other partitions."""
    partition_dir = Folder(spark, f"{path}/{BUILD_DATE_COLUMN}={build_date}")
    if not partition_dir.exists():
        raise FileNotFoundError(f"{path} has no snapshot of {build_date}")
    return (
        spark.read.schema(partition_dir.read_schema())
        .option("basePath", path)
        .parquet(partition_dir.path)
    )
