"""Connected components of a bipartite graph, as DataFrame label propagation.

Left nodes (say barcodes) link to right nodes (say brand codes or
normalised descriptions).  Two left nodes sharing a right node are in one
component, transitively.  The graph is kept bipartite on purpose: a right
node shared by a million barcodes costs a million edges, never the
half-trillion pairs that linking barcodes directly would need.

Each round takes, for every right node, the least label of its left nodes,
then gives every left node the least label of its right nodes (a pair of
combinable ``min`` aggregates, so a huge right node is reduced map-side),
and lets each label jump to its own label's label, which shortens long
chains geometrically.  Labels start as the node itself, so they converge
to the least left node of each component.  Rounds stop when no label
changes; the loop's only driver traffic is one count per round.  Lineage
is cut every round with a reliable checkpoint in the session's checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.session import checkpoint_root


def bipartite_components(
    spark: SparkSession,
    edges: DataFrame,
    left: str,
    right: str,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Component label (least left node) of every left node: columns ``left, component``.

    ``edges`` holds (left, right) pairs; NULLs link nothing.  ``nodes``
    optionally lists left nodes without edges, which become components of
    their own.
    """
    checkpoint_root(spark)
    e = edges.select(left, right).filter(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    e = e.checkpoint()
    labels = e.select(left).distinct().withColumn("component", F.col(left)).checkpoint()
    while True:
        # Each edge carries its left node's current label, so the change test needs no extra join.
        carried = e.join(labels, left, "inner")
        right_min = carried.groupBy(right).agg(F.min("component").alias("_r"))
        hop = (
            carried.join(right_min, right, "inner")
            .groupBy(left)
            .agg(F.min("_r").alias("_new"), F.min("component").alias("_old"))
        )
        # Pointer jumping: a label is itself a node of the component, so its own label may be smaller.
        jump = hop.select(F.col(left).alias("_new"), F.col("_new").alias("_via"))
        new = (
            hop.join(jump, "_new", "left")
            .select(left, F.least("_new", F.coalesce("_via", "_new")).alias("component"), "_old")
            .checkpoint()
        )
        changed = new.filter(F.col("component") != F.col("_old")).limit(1).count()
        labels = new.drop("_old")
        if changed == 0:
            break
    if nodes is not None:
        lone = (
            nodes.select(left)
            .filter(F.col(left).isNotNull())
            .distinct()
            .join(labels, left, "left_anti")
            .withColumn("component", F.col(left))
        )
        labels = labels.unionByName(lone)
    return labels


def right_components(edges: DataFrame, labels: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every right node that has an edge: columns ``right, component``."""
    e = edges.select(left, right).filter(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    return e.join(labels, left, "inner").select(right, "component").distinct()
