"""Raw response files: one whole JSON document per file, as a fetcher saved them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark counts each file as 4 MB besides its bytes, so one of its splits holds at most some
# dozen small files. Starting a task for each split takes longer than reading it.
SPLITS_PER_TASK = 32


def scan_response_files(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """One row per response file under ``root``: its path, name and whole text.

    Each file is read whole (a response is one multi-line document), files are
    spread over tasks, many small ones to each, and where the folder names carry ``key=value`` parts
    (``country=BR/page=2``) they become columns.
    """
    reader = spark.read.option("pathGlobFilter", pattern)
    if pattern.endswith(".json"):
        # The text source copies all of Hadoop's settings for each file, which takes far longer than reading it.
        found, text = reader.format("binaryFile").load(root).drop("path", "modificationTime", "length"), "content"
    else:  # Only the text source unpacks compressed files.
        found, text = reader.text(root, wholetext=True), "value"
    files = (
        found.select("*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"))
        .withColumn(text, F.col(text).cast("string"))
        .withColumnRenamed(text, "body")
    )
    splits = files.rdd.getNumPartitions()
    return files.coalesce(max(spark.sparkContext.defaultParallelism, -(-splits // SPLITS_PER_TASK)))
