"""Publish the six marts as tables in the Spark session catalog."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from trailmart.plans.build import MARTS, BuildSettings, compute_marts
from trailmart.schema import SchemaError


def publish_marts(spark: SparkSession, settings: BuildSettings) -> None:
    """Build all marts as tables in the namespace `settings.target`, creating it if needed.

    Each build writes to new directories under the namespace location and then switches each table's
    location, so readers see either the old mart or the new one, never a partial write. Directories
    from earlier builds are retained.

    Raises:
        SchemaError: If the source is missing a column, or a table with a mart's name already
            exists with a different schema.
    """
    namespace = settings.target
    build_id = f"{settings.build_date}-{uuid.uuid4().hex[:12]}"

    def publish_mart(name: str, mart_df: DataFrame) -> None:
        table_name = f"{namespace}.{name}"
        spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace])
        table_exists = spark.catalog.tableExists(table_name)
        if table_exists and spark.table(table_name).dtypes != mart_df.dtypes:
            raise SchemaError(
                f"{table_name} exists and has other columns than the mart"
            )

        path = f"{spark.catalog.getDatabase(namespace).locationUri}/{name}/{build_id}"
        mart_df.write.parquet(path)
        if table_exists:
            spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [table_name, path])
        else:
            spark.catalog.createTable(table_name, path, "parquet", mart_df.schema)

    compute_marts(spark, settings, MARTS, publish_mart)


def build_data_dictionary(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the data type, row count and null count of every column in the published marts."""

    def profile_mart(name: str) -> DataFrame:
        mart_df = spark.table(f"{namespace}.{name}")
        column_stats = (
            struct(
                lit(column).alias("column_name"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_cnt"),
                count_if(mart_df[column].isNull()).alias("null_cnt"),
            )
            for column, data_type in mart_df.dtypes
        )
        stats_df = mart_df.agg(array(*column_stats).alias("columns"))
        return stats_df.select(lit(name).alias("mart"), inline("columns"))

    return reduce(DataFrame.union, map(profile_mart, MARTS))
