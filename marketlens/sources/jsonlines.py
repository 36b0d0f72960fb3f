"""JSON Lines folders: one JSON object per line, one folder per market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.versioned import VersionedTable


def write_product_lines(lines: DataFrame, folder: str) -> None:
    """Write ``line`` texts as JSON Lines partitioned by ``country``: each
    market's lines replace that market's earlier lines, other markets stay.
    Every write lands in a new commit folder (``commit=.../country=XX``), so
    nothing is deleted; readers go through ``scan_product_lines``."""
    table = VersionedTable(lines.sparkSession, folder, ("country",), fmt="text")
    table.replace_partitions(lines.select(lines["line"].alias("value"), "country"))


def scan_product_lines(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """Read the current JSON Lines of every market back into a table. Without a
    schema the columns and their types are inferred from the documents (one
    extra pass); ``country`` comes from the folder names."""
    return VersionedTable(spark, folder, ("country",), fmt="json").read(schema)
