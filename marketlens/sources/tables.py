"""Reading the input tables and locating the folder jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

# Session setting naming the shared folder job outputs go to; falls back to spark.checkpoint.dir.
OUTPUT_ROOT_CONF = "spark.marketlens.outputRoot"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder for job outputs: set spark.checkpoint.dir "
            f"(or {OUTPUT_ROOT_CONF}) on the session"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the session's spark.checkpoint.dir."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark).rstrip('/')}/rdd")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once under spark.checkpoint.dir, cutting its lineage.

    The rows are cached while the checkpoint is written, so the plan runs
    once rather than once to count and again to write.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist()
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved


def output_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder for the tables a job writes about the inputs in ``tables_dir``.

    Outputs of different input folders are kept apart by a short digest of the
    input path, so jobs over two datasets never overwrite each other.
    """
    base = spark.conf.get(OUTPUT_ROOT_CONF, None) or checkpoint_root(spark)
    source = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/marketlens_tables/{tag}"


def job_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    return f"{output_root(spark, tables_dir)}/{job}"
