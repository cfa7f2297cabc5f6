"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstat.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every node that has a link, as ``node``, with the smallest node it reaches, as ``component``.

    Each round points both ends of every link at the smaller of their known
    minima and replaces links by shorter ones, so a chain of n nodes takes
    about log n rounds.  Only sums of a column reach the driver; each round
    is written to the checkpoint folder, which cuts the lineage.  The minima
    are stored before they are joined, so adaptive execution can split a node
    with very many links.
    Null ends and links of a node to itself are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = materialize(edges.where("high > low").distinct(), "links")
    before = None
    while True:
        # Larger neighbours of a node are linked to its smallest neighbour.
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        least = materialize(least, "least-neighbours")
        edges = materialize(both.where("other > node").join(least, "node")
                            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct(), "links")
        # Smaller neighbours, and the node, are linked to the smallest of them.
        least = materialize(edges.groupBy("high").agg(F.min("low").alias("least")), "least-neighbours")
        joined = edges.join(least, "high")
        edges = materialize(joined.select(F.explode(F.array(
            F.struct(F.col("high"), F.col("least").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
            .select("e.high", "e.low").where("high > low").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(edges.select("low", "low").distinct())
