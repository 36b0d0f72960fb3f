"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketlens.operators.graph import is_star_forest, large_star, small_star
from marketlens.sources.tables import checkpoint_root, checkpointed


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Later steps then neither recompute it nor depend on the executors that made
    it. Each call writes to a folder of its own.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/corpus_tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_by_label(rows: DataFrame, label: str, size: int) -> list[Row]:
    """About ``size`` of the ``rows`` (doc_id, label) of each label, or all if there are no more.

    The doc_id decides on a row, so the same rows come back each time. Labels are
    few: each is a class to learn.
    """
    counts = rows.groupBy(label).count().collect()
    chance = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / float(1 << 30)
    taken = F.lit(False)
    for row in counts:
        taken = taken | ((F.col(label) == row[label]) & (chance < size / row["count"]))
    return rows.where(taken).collect()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(src, dst): each linked id with the smallest one reachable, which has no row itself.

    ``edges`` lead from the larger id (src) to the smaller (dst).
    """
    edges = checkpointed(edges)
    while not is_star_forest(edges):
        edges = checkpointed(small_star(large_star(edges)))
    return edges
