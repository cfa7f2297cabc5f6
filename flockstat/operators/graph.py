"""Hop distances and shortest paths on directed graphs, round by round.

The graph is an edge table ``(src, dst)``.  Distances follow the classic
parallel breadth-first program: in every round each node takes the least of
its own distance and any in-neighbour's distance plus one.  Only nodes that
improved in the previous round can improve their neighbours, so each round
joins just that *frontier* to the edges.

A round writes only the nodes that improved, as a fresh attempt folder below
a state folder (on the shared checkpoint storage by default); a node's
distance is the least that any round wrote.  So a run writes about one row per
node, however many rounds it takes.  Edges are a plain table: adaptive
execution broadcasts a small frontier and splits the followers of a popular
account over several tasks.  Written rounds cut the lineage, survive the loss
of executors, and let an interrupted run resume: a round counts only once its
``_COMPLETE`` marker exists, so a partly written round is redone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flockstat.session import attempt_path, committed_attempt, list_children, materialize, scratch_path, write_marker

_DONE = "_COMPLETE"
_DISTANCE = "node_id bigint, distance bigint"


def relax_once(dist: DataFrame, edges: DataFrame) -> DataFrame:
    """One relaxation round over all nodes with a distance.

    ``dist`` holds ``(node_id, distance)`` for nodes that have one.  Returns
    ``(node_id, distance, changed)`` for every node that has a distance after
    the round; ``changed`` marks a new or strictly lower distance.
    """
    offered = offers(dist, edges).withColumnRenamed("distance", "offer")
    both = dist.withColumnRenamed("distance", "old").join(offered, "node_id", "full_outer")
    new = F.least("old", "offer")
    return both.select("node_id", new.alias("distance"),
                       (F.col("old").isNull() | (F.col("offer") < F.col("old"))).alias("changed"))


def offers(moved: DataFrame, edges: DataFrame) -> DataFrame:
    """The least distance that ``moved`` nodes offer to each node they point to."""
    return (moved.join(edges, moved.node_id == edges.src)
            .groupBy(F.col("dst").alias("node_id")).agg(F.min(F.col("distance") + 1).alias("distance")))


def better_offers(offered: DataFrame, known: DataFrame) -> DataFrame:
    """The ``offered`` distances below every distance in ``known``.

    Known distances are first reduced to the nodes with an offer.  Few offers
    are broadcast for that, so a round that changes little leaves all other
    distances where they lie.
    """
    asked = known.join(offered.select("node_id"), "node_id", "left_semi").toDF("known", "best")
    return offered.join(asked, (F.col("node_id") == F.col("known")) & (F.col("best") <= F.col("distance")), "left_anti")


@dataclass
class HopRun:
    """Where a run's rounds lie, from round 0 (the start distances) on."""
    paths: list[str]

    @property
    def rounds(self) -> int:
        return len(self.paths) - 1


def _saved_rounds(spark: SparkSession, state_dir: str) -> list[str]:
    """The complete attempts of rounds 0, 1, 2 and so on, up to the first that is missing."""
    names, found = set(list_children(spark, state_dir)), []
    while f"round={len(found)}" in names:
        path = committed_attempt(spark, f"{state_dir}/round={len(found)}", _DONE)
        if path is None:
            break
        found.append(path)
    return found


def _write_counting(df: DataFrame, path: str, schema: str, **metrics) -> tuple[DataFrame, dict]:
    """Write ``df`` and return it re-read, with aggregate metrics observed
    during the same job (no second pass over the data)."""
    obs = Observation()
    df.observe(obs, *[m.alias(k) for k, m in metrics.items()]).write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path), obs.get


def _written_edges(edges: DataFrame, state_dir: str) -> DataFrame:
    path = attempt_path(f"{state_dir}/edges")
    edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint")).write.parquet(path)
    return edges.sparkSession.read.schema("src bigint, dst bigint").parquet(path)


def hop_distances(spark: SparkSession, edges: DataFrame, starts: DataFrame,
                  state_dir: str | None = None, max_rounds: int | None = None,
                  on_round: Callable[[int, DataFrame, DataFrame], None] | None = None,
                  known: DataFrame | None = None) -> HopRun:
    """Relax distances from ``starts`` until a round changes nothing.

    ``starts``: ``(node_id, distance)`` start distances (several sources and
    non-zero starts allowed).  A round is one job: the previous round's
    changed nodes are joined to the edges, and the offers that beat every
    distance written so far are the next round.  The round that changes
    nothing is recorded too.  If ``state_dir`` already holds complete rounds
    the run resumes after the last one; ``max_rounds`` stops early (an
    interrupted run, for instance).  ``on_round(r, dist, changed)`` is called
    for each round computed in this call.  ``known`` holds ``(node_id,
    distance)`` of an earlier run, which only lower distances replace: after
    new edges, a run that starts from the nodes they improve writes just what
    changes.
    """
    state_dir = state_dir or scratch_path(spark, "hops")
    read = spark.read.schema(_DISTANCE)
    paths = _saved_rounds(spark, state_dir)
    if paths:
        moved = read.parquet(paths[-1])
        if len(paths) > 1 and moved.isEmpty():
            return HopRun(paths)
    else:
        paths = [attempt_path(f"{state_dir}/round=0")]
        starts.select("node_id", F.col("distance").cast("bigint")).write.parquet(paths[0])
        write_marker(spark, f"{paths[0]}/{_DONE}")
        moved = read.parquet(paths[0])
    edges = _written_edges(edges, state_dir)
    while max_rounds is None or len(paths) <= max_rounds:
        offered = materialize(offers(moved, edges), "offers")
        before = read.parquet(*paths)
        better = better_offers(offered, before if known is None else before.union(known.select("node_id", "distance")))
        path = attempt_path(f"{state_dir}/round={len(paths)}")
        moved, stats = _write_counting(better, path, _DISTANCE, changes=F.count(F.lit(1)))
        write_marker(spark, f"{path}/{_DONE}")
        paths.append(path)
        if on_round is not None:
            on_round(len(paths) - 1, final_distances(spark, HopRun(paths)), moved)
        if not stats["changes"]:
            break
    return HopRun(paths)


def final_distances(spark: SparkSession, run: HopRun) -> DataFrame:
    """``(node_id, distance)`` after the last round of a run."""
    return spark.read.schema(_DISTANCE).parquet(*run.paths).groupBy("node_id").agg(F.min("distance").alias("distance"))


def distance_rounds(spark: SparkSession, run: HopRun, nodes: DataFrame) -> DataFrame:
    """``(iteration, node_id, distance, changed)`` for rounds 1..R and every node.

    All rounds are read as one table.  A node's few changes are folded into
    an array first, and each round then takes the least distance so far.
    """
    number = F.regexp_extract(F.col("_metadata.file_path"), r"/round=(\d+)/attempt=", 1).cast("int")
    changes = (spark.read.schema(_DISTANCE).parquet(*run.paths).select("node_id", "distance", number.alias("round"))
               .groupBy("node_id").agg(F.collect_list(F.struct("round", "distance")).alias("changes")))
    so_far = F.filter("changes", lambda c: c["round"] <= F.col("iteration"))
    return (nodes.join(changes, "node_id", "left")
            .withColumn("iteration", F.explode(F.filter(F.sequence(F.lit(0), F.lit(run.rounds)), lambda i: i > 0)))
            .select("iteration", "node_id", F.array_min(F.transform(so_far, lambda c: c["distance"])).alias("distance"),
                    F.coalesce(F.exists("changes", lambda c: c["round"] == F.col("iteration")), F.lit(False)).alias("changed")))


# ---------------------------------------------------------------- paths

_LEVEL = "node_id bigint, parent bigint, place bigint"


@dataclass
class PathSearch:
    """The levels of a breadth-first search: ``(node_id, parent, place)`` of the nodes at each number of hops."""
    paths: list[str]

    @property
    def hops(self) -> int:
        return len(self.paths) - 1


def lexmin_path_search(spark: SparkSession, edges: DataFrame, source: int, target: int | None = None,
                       state_dir: str | None = None, max_hops: int | None = None) -> PathSearch:
    """Breadth-first search from ``source`` that finds each node's least shortest path
    (element-wise numeric order of node ids).

    Paths to one level all have the same length, so the least path to a node
    comes from the in-neighbour whose own path is least.  Each level is
    sorted by (place of the parent, id), and a node's place in that order is
    all that the next level compares; no row carries a path.  Stops when
    ``target`` is reached, when a level is empty, or after ``max_hops`` levels.
    """
    state_dir = state_dir or scratch_path(spark, "paths")
    edges = _written_edges(edges, state_dir)
    read = spark.read.schema(_LEVEL)
    paths = [f"{state_dir}/level=0"]
    spark.range(1).select(F.lit(source).cast("bigint").alias("node_id"), F.lit(None).cast("bigint").alias("parent"),
                          F.lit(0).cast("bigint").alias("place")).write.parquet(paths[0])
    level, reached = read.parquet(paths[0]), target == source
    while not reached and (max_hops is None or len(paths) <= max_hops):
        seen = read.parquet(*paths).select(F.col("node_id").alias("dst"))
        least = (level.select(F.col("node_id").alias("src"), "place").join(edges, "src")
                 .groupBy("dst").agg(F.min(F.struct("place", "src")).alias("before"))
                 .join(seen, "dst", "left_anti"))
        # Ids that rise with the sorted order; written once, so they stay as they are.
        ordered = (least.orderBy("before.place", "dst")
                   .select(F.col("dst").alias("node_id"), F.col("before.src").alias("parent"),
                           F.monotonically_increasing_id().alias("place")))
        hit = F.lit(False) if target is None else F.col("node_id") == F.lit(target)
        path = f"{state_dir}/level={len(paths)}"
        level, stats = _write_counting(ordered, path, _LEVEL, nodes=F.count(F.lit(1)), hits=F.sum(hit.cast("long")))
        if not stats["nodes"]:
            break
        paths.append(path)
        reached = bool(stats["hits"])
    return PathSearch(paths)


def path_rows(spark: SparkSession, found: PathSearch, target: int | None = None, node_col: str = "node_id") -> DataFrame:
    """``(hop, node)`` rows of the path to ``target``, none if it wasn't reached.

    By default the target is the node with most hops (ties: least id).  The
    walk back looks up one node in one level per hop, with the filter pushed
    to the files.
    """
    read = spark.read.schema(_LEVEL)
    if target is None:
        target = read.parquet(found.paths[-1]).agg(F.min("node_id")).first()[0]
    walk: list[int] = []
    node = target
    for hop in range(found.hops, -1, -1):
        row = read.parquet(found.paths[hop]).where(F.col("node_id") == F.lit(node)).select("parent").first()
        if row is not None:
            walk.append(node)
            node = row[0]
        elif walk:
            raise RuntimeError(f"level {hop} doesn't hold node {node}")
    return spark.createDataFrame(list(enumerate(reversed(walk))), f"hop int, {node_col} bigint")
