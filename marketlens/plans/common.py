"""Shared plumbing for jobs: input tables and side outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.tables import job_dir, read_table
from marketlens.sources.versioned import VersionedTable


class Inputs:
    """The input tables of one dataset folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.tables_dir, name)
        return self._read[name]


def output_table(spark: SparkSession, tables_dir: str, job: str, name: str, partition_by=()) -> VersionedTable:
    return VersionedTable(spark, f"{job_dir(spark, tables_dir, job)}/{name}", partition_by)


def write_report(spark: SparkSession, tables_dir: str, job: str, name: str, df: DataFrame) -> VersionedTable:
    """Replace a job's side report (quarantine, unknown markets, ...) and return its table."""
    table = output_table(spark, tables_dir, job, name)
    table.overwrite(df)
    return table
