"""Connected components of the batting-partner graph.

Alternating large-star / small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converge in O(log^2 n)
rounds, each a few joins and aggregations over the edge list; lineage is cut
with a reliable checkpoint every round.  At the fixed point every edge
points from a node to the smallest name in its component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.store import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    adj = _both_ways(edges)
    mins = adj.groupBy("u").agg(F.min("v").alias("mv"))
    m = F.least(F.col("u"), F.col("mv"))
    joined = adj.join(mins, "u").filter(F.col("v") > F.col("u"))
    return joined.select(F.col("v").alias("src"), m.alias("dst")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    down = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    )
    mins = down.groupBy("u").agg(F.min("v").alias("mv"))
    m = F.least(F.col("u"), F.col("mv"))
    leaves = down.join(mins, "u").select(F.col("v").alias("src"), m.alias("dst"))
    centre = mins.select(F.col("u").alias("src"), m.alias("dst"))
    out = leaves.unionByName(centre).filter(F.col("src") != F.col("dst"))
    return out.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _settled(edges: DataFrame) -> bool:
    """True when the edges form stars: every node points to one root, and no root points lower."""
    parents = edges.select(F.col("src").alias("p")).distinct()
    chained = edges.join(parents, edges["dst"] == parents["p"], "left_semi").limit(1).count()
    if chained:
        return False
    forked = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return forked.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component = smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``.
    """
    e = materialize(edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct())
    while not _settled(e):
        e = materialize(small_star(large_star(e)))
    labels = e.select(F.col("src").alias("_n"), F.col("dst").alias("component"))
    out = nodes.join(labels, nodes["node"] == labels["_n"], "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
    return out


def partnership_components(deliveries_raw: DataFrame) -> DataFrame:
    """Every player (batter or non-striker name) with its partner-graph component and size."""
    nodes = (
        deliveries_raw.select(F.explode(F.array("batter", "non_striker")).alias("node"))
        .filter(F.col("node").isNotNull())
        .distinct()
    )
    edges = deliveries_raw.filter(F.col("batter").isNotNull() & F.col("non_striker").isNotNull()).select(
        F.col("batter").alias("src"), F.col("non_striker").alias("dst")
    )
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("player"), "component", "component_size"
    )
