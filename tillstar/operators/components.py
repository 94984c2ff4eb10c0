"""Connected components of an undirected graph held as an edge DataFrame.

Implements the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Every round is a
few aggregations and joins over the edge list; the component label of a node
is the smallest node id in its component. Lineage is cut with reliable
checkpoints in the session's checkpoint folder, so a lost executor only
repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import ensure_checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.filter(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbourhood member."""
    both = _undirected(edges)
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    larger = both.filter(F.col("dst") > F.col("src")).join(smallest, "src")
    return larger.select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every smaller-or-equal neighbour of a node, and the node, to the smallest of them."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).filter(F.col("src") != F.col("dst")).distinct()
    smallest = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    linked = oriented.join(smallest, "src")
    to_min = linked.filter(F.col("dst") != F.col("m")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    self_link = smallest.select("src", F.col("m").alias("dst"))
    return to_min.unionByName(self_link).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Component label (smallest member id) of every node: ``node, component``.

    ``edges`` has columns ``src, dst`` of one orderable type. Nodes that appear
    only in ``nodes`` form components of their own.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = _undirected(edges).filter(F.col("src") > F.col("dst")).checkpoint()
    current_size = current.count()
    while True:
        after_large = _large_star(current).checkpoint()
        after_small = _small_star(after_large).checkpoint()
        # Converged when a round reproduces the same edge set: no new edge and no edge lost.
        changed = after_small.join(current, ["src", "dst"], "left_anti").limit(1).count() > 0
        size = after_small.count()
        current, shrunk, current_size = after_small, size != current_size, size
        if not changed and not shrunk:
            break
    labels = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    labelled = labels.unionByName(roots).distinct()
    if nodes is not None:
        alone = nodes.select(F.col(nodes.columns[0]).alias("node")).distinct().join(labelled, "node", "left_anti")
        labelled = labelled.unionByName(alone.withColumn("component", F.col("node")))
    return labelled
