"""Nearest neighbours by search over a graph of near vectors.

The graph links every vector to some of its nearest ones. It starts from blocks of
vectors that see the same few random pivots nearest, in the same order, and is
improved by NN-descent: neighbours of a common vector are likely to be neighbours of
each other, so in each round every vector introduces its neighbours, and those that
have it as a neighbour, to each other. (Dong, Charikar and Li, "Efficient k-nearest
neighbor graph construction for generic similarity measures", 2011.)

A query walks the graph greedily: it keeps the nearest vectors found so far and looks
at the neighbours of those, until none of them is new. Graph and walk measure between
the vectors as given: in a large group of near copies, rounding would hide who is near.

Equal vectors are one node of the graph. A vector that very many others have as a
neighbour introduces them in groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.llm.common import saved
from marketlens.llm.groups import by_group
from marketlens.sources.tables import read_table

DEGREE = 32
PIVOTS = 256
STARTS = 5
BLOCK = 256
DESCENTS = 3
BREADTH = 160  # vectors a query keeps while walking
PAIRS_AT_ONCE = 1 << 21

EDGES = "src long, dst long, d float"


def _clean(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the usable rows: of the commonest length, all components finite, not all zero."""
    usable = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("vector")
    ).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size("vector") == (length.n if length else 0))


def _vectors(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.asarray(pc.list_flatten(batch.column("vector")), dtype=float).reshape(batch.num_rows, -1)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of x to all rows of y."""
    # Seen from one of them, vectors close together are short, so their small distances stay exact.
    x, y = x - y[0], y - y[0]
    return np.maximum((x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * (x @ y.T), 0)


def _edge_batch(src: np.ndarray, dst: np.ndarray, d: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst), pa.array(d.astype(np.float32))], ["src", "dst", "d"])


def _nearest(edges: DataFrame, degree: int) -> DataFrame:
    """The ``degree`` nearest distinct neighbours of each vector."""
    order = Window.partitionBy("src").orderBy("d", "dst")
    return (
        edges.repartition("src").groupBy("src", "dst").agg(F.min("d").alias("d"))
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= degree).select("src", "dst", "d")
    )


def _first_edges(nodes: DataFrame, turn: int) -> DataFrame:
    """Neighbours among vectors that order the nearest of some random pivots alike."""
    chosen = nodes.orderBy(F.xxhash64("id", F.lit(turn)), "id").limit(PIVOTS).toArrow()
    if not chosen.num_rows:
        return nodes.sparkSession.createDataFrame([], EDGES)
    pivots = _vectors(chosen)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(_distances(_vectors(batch), pivots), axis=1)[:, :3]
                cell = np.zeros(len(order), dtype=np.int64)
                for column in order.T:
                    cell = cell * PIVOTS + column
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], ["id", "vector", "cell"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for start in range(0, len(ids), BLOCK):
                block = ids[start : start + BLOCK]
                if len(block) > 1:
                    x = _vectors(batch.slice(start, BLOCK))
                    d = _distances(x, x)
                    np.fill_diagonal(d, np.inf)
                    kept = min(DEGREE, len(block) - 1)
                    near = np.argpartition(d, kept - 1, axis=1)[:, :kept]
                    yield _edge_batch(np.repeat(block, kept), block[near].ravel(), np.take_along_axis(d, near, 1).ravel())

    placed = nodes.mapInArrow(place, StructType([*nodes.schema, StructField("cell", LongType())]))
    return placed.repartitionByRange("cell", "id").sortWithinPartitions("cell", "id").mapInArrow(link, EDGES)


def _introduce(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Edges between members of the same circle that are nearer than the farthest neighbour known."""
    x, ids, farthest = _vectors(table), table.column("member").to_numpy(), table.column("farthest").to_numpy()
    starts = np.flatnonzero(np.diff(table.column("circle").to_numpy(), prepend=np.nan))
    found: list[tuple[np.ndarray, ...]] = []
    for start, end in zip(starts, [*starts[1:], len(ids)]):
        own = ids[start:end]
        d = _distances(x[start:end], x[start:end])
        near = (d < farthest[start:end, None]) & (own[:, None] != own)
        a, b = np.nonzero(near)
        found.append((own[a], own[b], d[a, b]))
    if found:
        src, dst, d = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((d, dst, src))
        src, dst, d = src[order], dst[order], d[order]
        new = np.r_[True, (src[1:] != src[:-1]) | (dst[1:] != dst[:-1])][: len(src)]
        yield _edge_batch(src[new], dst[new], d[new])


def _descend(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One round of introductions between vectors with a common neighbour."""
    popular = edges.groupBy("dst").count()
    parts = F.ceil(F.col("count") / DEGREE)
    known = edges.select(F.xxhash64("src", F.lit(0)).alias("circle"), F.col("dst").alias("member"))
    knowing = edges.join(popular, "dst").select(
        F.xxhash64("dst", F.pmod(F.xxhash64("src"), parts)).alias("circle"), F.col("src").alias("member")
    )
    limits = edges.groupBy("src").agg(
        F.when(F.count("*") < DEGREE, F.lit(float("inf"))).otherwise(F.max("d")).cast("float").alias("farthest")
    )
    guests = nodes.join(limits.withColumnRenamed("src", "id"), "id").withColumnRenamed("id", "member")
    circles = known.unionByName(knowing).distinct().join(guests, "member").select("circle", "member", "vector", "farthest")
    new = circles.repartition("circle").sortWithinPartitions("circle").mapInArrow(by_group("circle", _introduce), EDGES)
    return saved(_nearest(edges.unionByName(new), DEGREE))


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """(src, dst, d): up to DEGREE near neighbours of each of the ``nodes`` (id, vector)."""
    edges = _first_edges(nodes, 0)
    for turn in range(1, STARTS):
        edges = edges.unionByName(_first_edges(nodes, turn))
    edges = saved(_nearest(edges, DEGREE))
    for _ in range(DESCENTS):
        edges = _descend(nodes, edges)
    return edges


def _measure(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Distances of each query's candidates; a query's own vector is the row whose candidate is null, and first."""
    x, src = _vectors(table), table.column("src").to_numpy()
    own = table.column("dst").is_null().to_numpy()
    query = np.flatnonzero(own)[np.cumsum(own) - 1]
    d = ((x - x[query]) ** 2).sum(axis=1)[~own]
    yield _edge_batch(src[~own], table.column("dst").drop_null().to_numpy(), d)


def walk_graph(nodes: DataFrame, edges: DataFrame, queries: DataFrame) -> DataFrame:
    """(src, dst, d): the BREADTH nearest nodes found for each of the ``queries`` (src), which are nodes themselves."""
    backward = _nearest(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "d"), DEGREE)
    links = saved(edges.unionByName(backward).select(F.col("src").alias("dst"), F.col("dst").alias("next")).distinct())
    own = saved(queries.join(nodes.withColumnRenamed("id", "src"), "src"))
    order = Window.partitionBy("src").orderBy("d", "dst")
    beam = saved(edges.join(queries, "src", "left_semi").withColumn("seen", F.lit(False)))
    while not (ahead := beam.where("NOT seen")).isEmpty():
        reached = (
            ahead.join(links, "dst").select("src", F.col("next").alias("dst")).where("src != dst").distinct()
            .join(beam, ["src", "dst"], "left_anti")
            .join(nodes.withColumnRenamed("id", "dst"), "dst").select("src", "dst", "vector")
        )
        rows = reached.unionByName(own.select("src", F.lit(None).cast("long").alias("dst"), "vector"))
        new = rows.repartition("src").sortWithinPartitions("src", "dst").mapInArrow(by_group("src", _measure), EDGES)
        beam = saved(
            beam.withColumn("seen", F.lit(True)).unionByName(new.withColumn("seen", F.lit(False)))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= BREADTH).drop("place")
        )
    return beam.drop("seen")


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of each row of ``vectors`` for which ``is_query`` holds.

    ``vectors`` has vec_id and embedding. Nearness is Euclidean distance, smallest
    first, ties to the smaller vec_id; a query is not its own neighbour, but equal
    vectors are neighbours. If there are fewer others than ``k``, all are returned.
    Vectors that are null, zero, or hold null or non-finite components take no part,
    nor do those of another length than most. Other columns are ignored; repeated
    vec_ids with equal vectors count once.
    """
    clean = saved(_clean(vectors).distinct())
    # Of equal vectors only the first k + 1 can be among the k nearest of another row.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    members = saved(
        clean.withColumn("place", F.row_number().over(copies)).where(F.col("place") <= k + 1)
        .withColumn("node", F.min("vec_id").over(Window.partitionBy("vector"))).drop("place")
    )
    # One per distinct vector, in the type given, which takes less room.
    given = vectors.schema["embedding"].dataType
    nodes = saved(members.where("vec_id = node").select(F.col("node").alias("id"), F.col("vector").cast(given)))
    asked = saved(
        clean.where(is_query).join(members.where("vec_id = node").select("node", "vector"), "vector")
        .select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("node").alias("src"))
    )
    queries = asked.select("src").distinct()
    found = walk_graph(nodes, neighbour_graph(nodes), queries).select("src", F.col("dst").alias("node"))
    found = found.unionByName(queries.select("src", F.col("src").alias("node")))
    squares = F.zip_with("query", "vector", lambda a, b: (a - b) * (a - b))
    rank = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        asked.join(found, "src").join(members, "node").where("vec_id != query_id")
        .select("query_id", "vec_id", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x)).alias("score"))
        .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth vector of a tables folder."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
