"""Measures of how a graph is knit: reachable pairs, triangles, cores and weighted distances.

Graphs are edge tables.  Loops write each round's small result below the
checkpoint folder, which cuts the lineage; only counts reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockstat.operators import sketches
from flockstat.session import materialize, not_broadcast

# Most nodes whose sketches one task of a round holds.
NODES_PER_PART = 30_000


def reachable_pairs(edges: DataFrame, precision: int = 11) -> list[int]:
    """About how many ordered pairs of different nodes have a path of at most 1, 2, 3 and so on ``edges`` (src, dst).

    Every node keeps one HyperLogLog sketch of the nodes that reach it, of
    2**precision bytes at most.  A round merges into it the sketches of the
    nodes before it.  The list ends when no sketch grows.  A count's relative
    error is about 1.04 / 2**(precision / 2), as all sketches of a well-knit
    graph err alike.

    Nodes are dealt over parts.  A sketch goes once to each part that has some
    of the nodes behind it, not along every edge, and only with what is new in
    it since the last round.  A task holds the sketches of its part's nodes.
    """
    edges = materialize(edges.where("src <> dst").select("src", "dst").distinct(), "edges")
    nodes = materialize(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), "nodes")
    count = nodes.count()
    parts = max(1, min(edges.sparkSession.sparkContext.defaultParallelism, count // 1_000), math.ceil(count / NODES_PER_PART))

    def part(node: str) -> Column:
        return F.pmod(F.hash(node), F.lit(parts)).alias("part")

    behind = materialize(edges.groupBy("src", part("dst")).agg(F.collect_list("dst").alias("nodes")), "nodes-behind")
    known = nodes.select("node", F.xxhash64("node").alias("hash")).mapInPandas(sketches.single(precision), sketches.SCHEMA)
    known = materialize(known, "reached")
    pairs: list[int] = []
    while True:
        own = known.select(part("node"), F.array("node").alias("nodes"), F.col("reached").alias("sketch"), "size")
        news = known.where("news is not null").select(F.col("node").alias("src"), F.col("news").alias("sketch"))
        sent = news.join(not_broadcast(behind), "src").select("part", "nodes", "sketch", F.lit(0).cast("long").alias("size"))
        merged = own.union(sent).repartitionById(parts, "part").select("nodes", "sketch", "size").mapInPandas(sketches.merge, sketches.SCHEMA)
        known = materialize(merged, "reached")
        total, grew = known.agg(F.sum(F.col("size") - 1), F.count("news")).first()
        if not grew:
            return pairs
        pairs.append(int(total))


def undirected(edges: DataFrame) -> DataFrame:
    """Every pair of different nodes that some edge joins, once, as (low, high)."""
    return edges.where("src <> dst").select(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")).distinct()


def degrees(pairs: DataFrame) -> DataFrame:
    """``(node, degree)`` of undirected ``pairs``."""
    return pairs.select(F.explode(F.array("low", "high")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def triangle_counts(pairs: DataFrame) -> DataFrame:
    """``(node, degree, triangles)`` of undirected ``pairs`` (low, high).

    Each edge points to the end with more neighbours.  Then no node has more
    than about sqrt(2 edges) edges going out, however many it has in all, so
    pairing these finds each triangle once, from its end with fewest
    neighbours, without a hub's pairs of neighbours ever being listed.
    """
    pairs = materialize(pairs, "pairs")
    counted = materialize(degrees(pairs), "degrees")
    low = counted.select(F.col("node").alias("low"), F.col("degree").alias("low_degree"))
    high = counted.select(F.col("node").alias("high"), F.col("degree").alias("high_degree"))
    ranked = pairs.join(low, "low").join(high, "high")
    up = F.col("low_degree") <= F.col("high_degree")
    out = materialize(ranked.select(F.when(up, F.col("low")).otherwise(F.col("high")).alias("least"),
                                    F.when(up, F.col("high")).otherwise(F.col("low")).alias("other")), "directed-pairs")
    corners = out.withColumnRenamed("other", "low").join(out.withColumnRenamed("other", "high"), "least").where("low < high")
    closed = corners.join(pairs, ["low", "high"], "left_semi")
    found = closed.select(F.explode(F.array("least", "low", "high")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    return counted.join(found, "node", "left").fillna(0, ["triangles"])


def core_numbers(pairs: DataFrame) -> DataFrame:
    """``(node, core)``: the greatest k for which the node is in a part whose nodes all have k neighbours within it.

    A node's core is at most k if fewer than k + 1 neighbours can have a
    greater one.  Starting from the degrees, every round lowers each node to
    the greatest k such that k neighbours still stand at k or more, and looks
    again only at neighbours of nodes that were lowered.  It ends when none is.
    """
    pairs = materialize(pairs, "pairs")
    edges = materialize(pairs.toDF("node", "near").union(pairs.select("high", "low")), "neighbours")
    cores = materialize(degrees(pairs).withColumnRenamed("degree", "core"), "cores")
    looked_at = edges
    while True:
        standing = looked_at.join(not_broadcast(cores.select(F.col("node").alias("near"), F.col("core").alias("standing"))), "near")
        standing = standing.groupBy("node", "standing").agg(F.count(F.lit(1)).alias("neighbours"))
        # One row per different core among a node's neighbours.
        at_least = F.sum("neighbours").over(Window.partitionBy("node").orderBy(F.col("standing").desc()))
        reach = standing.withColumn("reach", F.least("standing", at_least)).groupBy("node").agg(F.max("reach").alias("reach"))
        lowered = materialize(reach.join(not_broadcast(cores), "node").where("reach < core").select("node", "reach"), "lowered")
        if lowered.isEmpty():
            return cores
        cores = materialize(cores.join(not_broadcast(lowered), "node", "left").select("node", F.coalesce("reach", "core").alias("core")), "cores")
        beside = materialize(edges.join(not_broadcast(lowered.select("node")), "node", "left_semi").select(F.col("near").alias("node")).distinct(), "beside-lowered")
        looked_at = edges.join(not_broadcast(beside), "node", "left_semi")


def weighted_distances(edges: DataFrame, source: int, width: float = 1.0) -> DataFrame:
    """``(node, distance)``: the least total ``length`` of a path of ``edges`` (src, dst, length) from ``source``.

    Nodes wait until their distance lies within ``width`` of the least that
    waits, so a node seldom hands on a distance that a later round lowers.
    Lengths must be above 0.  Each round writes only the distances that it lowered.
    """
    spark = edges.sparkSession
    edges = materialize(edges.select("src", "dst", "length"), "weighted-edges")
    start = spark.range(1).select(F.lit(source).cast("long").alias("node"), F.lit(0.0).alias("distance"))
    known = waiting = materialize(start, "distances")
    while True:
        least = waiting.agg(F.min("distance")).first()[0]
        if least is None:
            return known
        now = F.col("distance") < least + width
        offers = waiting.where(now).join(edges, F.col("node") == F.col("src")).groupBy("dst").agg(F.min(F.col("distance") + F.col("length")).alias("offer"))
        # Known distances are looked up for the nodes that got an offer only.
        offers = materialize(offers, "offers")
        old = known.join(offers.select(F.col("dst").alias("node")), "node", "left_semi").withColumnRenamed("node", "dst")
        lower = materialize(offers.join(old, "dst", "left").where("distance is null or offer < distance")
                            .select(F.col("dst").alias("node"), F.col("offer").alias("distance")), "lowered")
        known = materialize(known.join(lower.select("node"), "node", "left_anti").union(lower), "distances")
        waiting = materialize(waiting.where(~now).join(lower.select("node"), "node", "left_anti").union(lower), "waiting")
