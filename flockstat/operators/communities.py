"""Communities of a graph: groups of nodes with many edges inside and few to the rest.

The measure is modularity: the share of edge ends that stay within a
community, less the share that would if edges joined nodes at random.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstat.session import materialize, not_broadcast


def _best_moves(edges: DataFrame, placed: DataFrame, ends: int) -> tuple[DataFrame, float]:
    """What each node would gain in the best other community next to it, and the modularity of ``placed``.

    ``edges`` has both directions as (node, near, weight), ``placed`` one row
    per node: (node, degree, inner, community), ``inner`` being edge ends
    between the nodes that it stands for.
    """
    totals = materialize(placed.groupBy("community").agg(F.sum("degree").alias("total")), "community-totals")
    beside = edges.join(not_broadcast(placed.select(F.col("node").alias("near"), "community")), "near")
    beside = beside.groupBy("node", "community").agg(F.sum("weight").alias("links"))
    beside = beside.join(not_broadcast(totals), "community").withColumnRenamed("community", "target")
    joined = beside.join(not_broadcast(placed.select("node", "degree", "community")), "node")
    at_home = F.col("target") == F.col("community")
    # Ends that join the target, less those expected there by chance.
    score = F.col("links") - F.col("degree") * F.col("total") / F.lit(float(ends))
    offers = joined.groupBy("node").agg(
        F.sum(F.when(at_home, F.col("links")).otherwise(0)).alias("kept"),
        F.max(F.when(~at_home, F.struct(score.alias("score"), (-F.col("target")).alias("least")))).alias("best"))
    moves = placed.select("node", "degree", "inner", "community").join(not_broadcast(offers), "node", "left").join(not_broadcast(totals), "community")
    kept = F.coalesce("kept", F.lit(0))
    stay = kept - F.col("degree") * (F.col("total") - F.col("degree")) / F.lit(float(ends))
    moves = materialize(moves.select("node", "degree", "inner", "community", kept.alias("kept"), (-F.col("best.least")).alias("target"),
                                     (F.col("best.score") - stay).alias("gain")), "community-moves")
    within = moves.agg(F.sum(F.col("kept") + F.col("inner"))).first()[0]
    by_chance = totals.agg(F.sum((F.col("total") / F.lit(float(ends))) ** 2)).first()[0]
    return moves, within / ends - by_chance


def _move_nodes(edges: DataFrame, nodes: DataFrame, ends: int, tolerance: float) -> tuple[DataFrame, float]:
    """Move nodes between communities while that raises modularity; the best placement found, and its modularity.

    All nodes of a round move at once, in turn to communities with lower and
    higher ids, so two nodes never swap places.  A round that lowers the
    modularity, as too many nodes chose the same community, is taken back and
    a smaller share of the nodes moves from then on.
    """
    best, reached = _best_moves(edges, nodes.withColumn("community", F.col("node")), ends)
    share, idle, number = 1, 0, 0
    while idle < 2 and share <= 64:
        number += 1
        ahead = F.col("target") < F.col("community") if number % 2 else F.col("target") > F.col("community")
        chosen = (F.col("gain") > 1e-9) & ahead & (F.pmod(F.xxhash64("node", F.lit(number)), F.lit(share)) == 0)
        placed = best.select("node", "degree", "inner", F.when(chosen, F.col("target")).otherwise(F.col("community")).alias("community"))
        moves, modularity = _best_moves(edges, placed, ends)
        if modularity < reached:
            share *= 2
            continue
        idle = idle + 1 if modularity - reached < tolerance else 0
        best, reached = moves, modularity
    return best.select("node", "degree", "inner", "kept", "community"), reached


def communities(pairs: DataFrame, tolerance: float = 4e-3) -> tuple[DataFrame, list[float]]:
    """``(node, community)`` of undirected ``pairs`` (low, high), and the modularity after each level, which never falls.

    Nodes first move one by one.  Then each community becomes a single node,
    and these move in the same way, until a level raises the modularity by
    less than ``tolerance``.  A community has the id of its least node.
    Every round writes one row per node below the checkpoint folder.
    """
    edges = pairs.select(F.col("low").alias("node"), F.col("high").alias("near")).union(pairs.select("high", "low"))
    edges = materialize(edges.withColumn("weight", F.lit(1).cast("long")), "neighbours")
    ends = edges.count()
    nodes = materialize(edges.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn("inner", F.lit(0).cast("long")), "nodes")
    members = nodes.select("node", F.col("node").alias("community"))
    levels: list[float] = []
    while ends:
        placed, modularity = _move_nodes(edges, nodes, ends, tolerance)
        if levels and modularity <= levels[-1]:
            break
        levels.append(modularity)
        names = placed.select(F.col("node").alias("community"), F.col("community").alias("next"))
        members = materialize(members.join(not_broadcast(names), "community").select("node", F.col("next").alias("community")), "members")
        if len(levels) > 1 and levels[-1] - levels[-2] < tolerance:
            break
        nodes = materialize(placed.groupBy(F.col("community").alias("node")).agg(
            F.sum("degree").alias("degree"), F.sum(F.col("inner") + F.col("kept")).alias("inner")), "nodes")
        low = names.withColumnRenamed("community", "node").withColumnRenamed("next", "from")
        high = names.withColumnRenamed("community", "near").withColumnRenamed("next", "to")
        edges = materialize(edges.join(not_broadcast(low), "node").join(not_broadcast(high), "near").where("`from` <> `to`")
                            .groupBy(F.col("from").alias("node"), F.col("to").alias("near")).agg(F.sum("weight").alias("weight")), "neighbours")
    least = members.groupBy("community").agg(F.min("node").alias("least"))
    return members.join(not_broadcast(materialize(least, "least-members")), "community").select("node", F.col("least").alias("community")), levels
