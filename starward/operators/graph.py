"""Connected components over an edge list, as iterated DataFrame joins.

Used to group ids that are linked transitively (shared email, same name and zip). Each round
takes, per node, the smallest label among its neighbours (an aggregation with partial combine),
and stops when no label changes. Between rounds the labels are checkpointed to the shared
checkpoint folder, which cuts the lineage so that a lost executor recomputes one round only.

Edges should be built without emitting all pairs of a group: link each member of a group to the
group's smallest id (a star), which keeps the edge count linear in the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starward.session import ensure_checkpoint_dir


def star_edges(members: DataFrame, group_cols: list[str], node: str) -> DataFrame:
    """Edges ``(src, dst)`` from each member of a group to the group's smallest node.

    ``members`` has one row per (group, node). Linear in the number of members.
    """
    hubs = members.groupBy(*group_cols).agg(F.min(node).alias("_hub"))
    return (
        members.join(hubs, group_cols)
        .filter(F.col(node) != F.col("_hub"))
        .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``src``, ``dst``) with the smallest node of its component.

    Returns ``node``, ``component``. Nodes are integers. Rounds go on until no label changes; labels
    only ever fall, so they end on any graph.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = (
        both.groupBy(F.col("src").alias("node"))
        .agg(F.least(F.min("dst"), F.first("src")).alias("component"))
        .checkpoint(eager=True)
    )
    while True:
        # A node takes the smallest label among itself and its neighbours' labels; jumping to the
        # label's own label as well halves chain lengths each round.
        neighbour = both.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy(F.col("src").alias("node")).agg(
            F.min("component").alias("_n")
        )
        hop = labels.alias("l").join(
            labels.select(F.col("node").alias("_lab"), F.col("component").alias("_hop")), F.col("l.component") == F.col("_lab"), "left"
        )
        updated = (
            hop.join(neighbour, "node", "left")
            .select(
                "node",
                F.least(F.col("component"), F.coalesce(F.col("_n"), F.col("component")), F.coalesce(F.col("_hop"), F.col("component"))).alias(
                    "component"
                ),
            )
            .checkpoint(eager=True)
        )
        changed = updated.join(labels.withColumnRenamed("component", "_old"), "node").filter(
            F.col("component") != F.col("_old")
        )
        labels = updated
        if changed.isEmpty():
            return labels
