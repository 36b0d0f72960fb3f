"""Connected components of a bipartite graph, as iterated DataFrame joins.

Nodes on the left (for example product ids) are linked through shared values
on the right (for example normalised titles). Both sides become nodes of one
graph; left ids are tagged so that they sort before right ids, so the smallest
node of a component is always a left id.

The components come from alternating *large-star* and *small-star* rounds
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): every
node hooks its larger neighbours, or itself and its smaller neighbours, onto
the smallest node it sees. The edge set shrinks to one star per component,
centred on the component's smallest node, in a number of rounds logarithmic
in the graph size. A round emits at most one edge per existing edge (never
all pairs of a group), and its minima are partial aggregations, so a value
shared by many left nodes costs one partial row per task.

The edge table is checkpointed every round (under spark.checkpoint.dir), so the
plan does not grow with the rounds and a lost executor recomputes at most one.
The rounds stop as soon as the edges form disjoint stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import checkpointed

LEFT_TAG = "0"
RIGHT_TAG = "1"


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour v > u of a node u is linked to the smallest node around u."""
    both = _undirected(edges)
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    hooked = both.join(smallest, "src").where(F.col("dst") > F.col("src"))
    return hooked.select(F.col("dst").alias("src"), F.col("m").alias("dst")).where("src != dst").distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    smallest = down.groupBy("src").agg(F.min("dst").alias("m"))
    neighbours = down.join(smallest, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centres = smallest.select("src", F.col("m").alias("dst"))
    return neighbours.unionByName(centres).where("src != dst").distinct()


def is_star_forest(edges: DataFrame) -> bool:
    """True when the edges form disjoint stars: every node links to at most one
    centre and no centre links onward. Rounds only ever link a node to a smaller
    one, so each star's centre is then its component's smallest node."""
    leaves = edges.select("src").distinct()
    centres = edges.select(F.col("dst").alias("src")).distinct()
    if leaves.join(centres, "src").limit(1).count() > 0:
        return False
    return edges.groupBy("src").count().where(F.col("count") > 1).limit(1).count() == 0


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label of every left node: the smallest left id in its component.

    ``edges`` holds (left, right) pairs; returns (left, component).
    """
    # Edges point from the larger node to the smaller one (right ids sort after
    # left ids), as every round's edges do.
    linked = edges.select(
        F.concat(F.lit(RIGHT_TAG), F.col(right)).alias("src"), F.concat(F.lit(LEFT_TAG), F.col(left)).alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    current = checkpointed(linked)
    while not is_star_forest(current):
        current = checkpointed(small_star(large_star(current)))
    # Every component is now a star around its smallest node: (member, centre).
    labels = current.select("src", F.col("dst").alias("component")).unionByName(
        current.select(F.col("dst").alias("src"), F.col("dst").alias("component"))
    ).distinct()
    nodes = edges.select(F.concat(F.lit(LEFT_TAG), F.col(left)).alias("src")).where("src IS NOT NULL").distinct()
    return (
        nodes.join(labels.where(F.col("src").startswith(LEFT_TAG)), "src", "left")
        .select(
            F.substring("src", 2, 1 << 30).alias(left),
            F.substring(F.coalesce("component", "src"), 2, 1 << 30).alias("component"),
        )
    )
