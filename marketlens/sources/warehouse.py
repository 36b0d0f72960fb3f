"""Warehouse sinks and sources: Parquet folders, JDBC tables and named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.versioned import VersionedTable


def write_partitioned_by_country(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet partitioned by country into the table at ``folder``,
    replacing only the countries written, and return the table's rows read
    back with the frame's own schema (a NULL country reads back as NULL).
    Earlier files are not deleted; the table's commit log hides replaced
    countries."""
    table = VersionedTable(spark, folder, ("country",))
    table.replace_partitions(df)
    return table.read(df.schema).select(*df.columns)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Replace a database table over JDBC. Errors propagate to the caller.

    ``num_partitions`` bounds the number of concurrent connections. Note that
    JDBC overwrite drops and recreates the table and is not atomic; prefer a
    versioned Parquet warehouse where readers must never see a partial table.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("overwrite").save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole database table, split into ``num_partitions`` range queries
    on a numeric ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def publish_views(spark: SparkSession, layers: dict[str, DataFrame]) -> None:
    """Make each layer queryable by name (``spark.table(name)`` / SQL); republishing replaces them."""
    for name, df in layers.items():
        df.createOrReplaceTempView(name)
