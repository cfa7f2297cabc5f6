"""One-dimensional k-means of accounts by follower count.

The data are first folded into ``(value, weight)`` rows — one per distinct
follower count — and persisted.  Each Lloyd round is then a single
aggregation over that table: every row is assigned to its nearest centroid by
an expression over an array of k centroids (no join, no shuffle of rows), and Spark's
partial aggregation sends only k partial sums per partition to the final
stage.  Only the k new centroids come back to the driver.

Rules of the classic program, kept here:

* centroid i (1-based) starts at ``500 (i-1) (i+2)``: 0, 2000, 5000, ...;
* a value goes to the centroid of least absolute difference, ties to the
  lowest id;
* the new centroid is the mean truncated toward zero (``mean="truncate"``) or
  the exact mean (``mean="exact"``);
* an empty cluster drops to 0 (``on_empty="zero"``) or keeps its centroid
  (``on_empty="keep"``);
* the run stops after the first round in which every cluster has values and
  no centroid moves by more than ``tol``, or after ``max_iter`` rounds.

Sums are exact: values are summed as DECIMAL(38, 0), so truncated means match
integer arithmetic even for counts near the 64-bit limit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def seed_centroids(k: int = 10) -> list[float]:
    """Start centroid of id i (1..k): ``500 (i-1) (i+2)``."""
    return [float(500 * (i - 1) * (i + 2)) for i in range(1, k + 1)]


def nearest_cluster(value: str | Column, centroids: Sequence[float], exact: bool = False) -> Column:
    """Id (1-based, int) of the centroid nearest to ``value``; ties to the lowest id.

    The centroids are one array literal, so every round has the same generated
    code and Spark compiles it once.
    """
    # Whole-number centroids are compared exactly, without 64-bit overflow.
    kind, number = ("double", float) if exact else ("decimal(20,0)", int)
    v = (F.col(value) if isinstance(value, str) else value).cast(kind)
    known = F.array(*[F.lit(number(c)).cast(kind) for c in centroids])
    distances = F.transform(known, lambda c, i: F.struct(F.abs(v - c).alias("distance"), (i + 1).alias("id")))
    return F.array_min(distances)["id"].cast("int")


def centroid_of(cluster_id: str | Column, centroids: Sequence[float]) -> Column:
    """The centroid value for a cluster id, as a literal lookup."""
    cid = F.col(cluster_id) if isinstance(cluster_id, str) else cluster_id
    return F.element_at(F.array(*[F.lit(float(c)) for c in centroids]), cid)


def weighted_values(values: DataFrame, col: str = "followers") -> DataFrame:
    """Fold a value column into ``(v, w)``: distinct non-null values and counts."""
    return (values.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("w")))


def _trunc_div(total: Decimal, count: int) -> int:
    q = abs(int(total)) // count
    return q if total >= 0 else -q


@dataclass
class KMeansRound:
    iteration: int
    centroids: list[float]
    sizes: list[int]
    converged: bool


@dataclass
class KMeansResult:
    centroids: list[float]
    sizes: list[int]
    rounds: list[KMeansRound] = field(default_factory=list)
    # Centroids the last round assigned values with (its sizes count those).
    assigned_with: list[float] = field(default_factory=list)

    @property
    def converged(self) -> bool:
        return bool(self.rounds) and self.rounds[-1].converged


def _round_sums(vw: DataFrame, runs: dict, exact: bool) -> dict:
    """One aggregation for several runs: {(run, cluster): (sum, count)}."""
    keys = list(runs)
    if len(keys) == 1:
        key = keys[0]
        assigned = vw.select(F.lit(0).alias("run"), nearest_cluster("v", runs[key], exact).alias("cid"), "v", "w")
    else:
        choices = F.array(*[F.struct(F.lit(i).alias("run"), nearest_cluster("v", runs[key], exact).alias("cid"))
                            for i, key in enumerate(keys)])
        assigned = vw.select(F.explode(choices).alias("c"), "v", "w").select("c.run", "c.cid", "v", "w")
    agg = assigned.groupBy("run", "cid").agg(
        F.sum(F.col("v").cast("decimal(38,0)") * F.col("w")).alias("s"),
        F.sum("w").alias("n"))
    out = {}
    for r in agg.collect():
        out[(keys[r["run"]], r["cid"])] = (r["s"], int(r["n"]))
    return out


def _step(old: list[float], sums: dict, key, mean: str, on_empty: str) -> tuple[list[float], list[int]]:
    new, sizes = [], []
    for cid in range(1, len(old) + 1):
        s, n = sums.get((key, cid), (Decimal(0), 0))
        sizes.append(n)
        if n == 0:
            new.append(old[cid - 1] if on_empty == "keep" else 0.0)
        elif mean == "exact":
            new.append(float(Decimal(s) / Decimal(n)))
        else:
            new.append(float(_trunc_div(Decimal(s), n)))
    return new, sizes


def _converged(old, new, sizes, tol) -> bool:
    return all(n > 0 for n in sizes) and all(abs(b - a) <= tol for a, b in zip(old, new))


def kmeans_runs(vw: DataFrame, starts: dict, max_iter: int = 50, tol: float = 0.005,
                mean: str = "truncate", on_empty: str = "zero",
                on_round: Callable[[object, KMeansRound], None] | None = None,
                first_iteration: int = 1) -> dict:
    """Run several independent k-means runs together, one aggregation per round.

    ``starts`` maps a run key to its start centroids.  Runs that converge
    drop out of later rounds.  ``on_round(key, round)`` is called after every
    round of every run (for history files or checkpoints).
    """
    exact = mean == "exact"
    cur = {k: list(v) for k, v in starts.items()}
    results = {k: KMeansResult(list(v), [0] * len(v)) for k, v in starts.items()}
    active = dict(cur)
    it = first_iteration
    sums: dict = {}
    settled: set = set()
    while active and it <= max_iter:
        # Centroids that a round left as they were give the same sums again.
        moving = {key: v for key, v in active.items() if key not in settled}
        if moving:
            sums = {k: v for k, v in sums.items() if k[0] in settled} | _round_sums(vw, moving, exact)
        still = {}
        for key, old in active.items():
            new, sizes = _step(old, sums, key, mean, on_empty)
            conv = _converged(old, new, sizes, tol)
            rnd = KMeansRound(it, new, sizes, conv)
            res = results[key]
            res.centroids, res.sizes, res.assigned_with = new, sizes, list(old)
            res.rounds.append(rnd)
            if on_round is not None:
                on_round(key, rnd)
            if not conv:
                still[key] = new
            if new == old:
                settled.add(key)
        active = still
        it += 1
    return results


def kmeans(vw: DataFrame, centroids: Sequence[float] | None = None, k: int = 10, **kw) -> KMeansResult:
    """A single k-means run over ``(v, w)`` rows (see ``kmeans_runs``)."""
    start = list(centroids) if centroids is not None else seed_centroids(k)
    return kmeans_runs(vw, {0: start}, **kw)[0]


def persisted_values(values: DataFrame, col: str = "followers") -> DataFrame:
    """``weighted_values`` persisted for the iterations (memory, spilling to disk)."""
    return weighted_values(values, col).persist(StorageLevel.MEMORY_AND_DISK)


def centroid_rows(spark: SparkSession, centroids: Sequence[float], sizes: Sequence[int]) -> DataFrame:
    """``(cluster_id, centroid, size)`` rows for a final clustering."""
    schema = T.StructType([T.StructField("cluster_id", T.IntegerType()),
                           T.StructField("centroid", T.DoubleType()),
                           T.StructField("size", T.LongType())])
    rows = [(i + 1, float(c), int(n)) for i, (c, n) in enumerate(zip(centroids, sizes))]
    return spark.createDataFrame(rows, schema)


def history_rows(spark: SparkSession, rounds: Sequence[KMeansRound]) -> DataFrame:
    """``(iteration, cluster_id, centroid, size)`` for every round and cluster."""
    schema = T.StructType([T.StructField("iteration", T.IntegerType()),
                           T.StructField("cluster_id", T.IntegerType()),
                           T.StructField("centroid", T.DoubleType()),
                           T.StructField("size", T.LongType())])
    rows = [(r.iteration, i + 1, float(c), int(n))
            for r in rounds for i, (c, n) in enumerate(zip(r.centroids, r.sizes))]
    return spark.createDataFrame(rows, schema)


def cluster_costs(vw: DataFrame, assigned_with: dict, finals: dict) -> dict:
    """Per (run, cluster): sum of squared distances from the values the last
    round assigned to the cluster (using ``assigned_with``) to its final
    centroid (``finals``), so cost and size describe the same values."""
    keys = list(assigned_with)
    choices = []
    for i, k in enumerate(keys):
        cid = nearest_cluster("v", assigned_with[k])
        choices.append(F.struct(F.lit(i).alias("run"), cid.alias("cid"), centroid_of(cid, finals[k]).alias("c")))
    rows = (vw.select(F.explode(F.array(*choices)).alias("x"), "v", "w")
            .groupBy("x.run", "x.cid")
            .agg(F.sum(F.col("w") * F.pow(F.col("v").cast("double") - F.col("x.c"), 2)).alias("cost"))
            .collect())
    return {(keys[r["run"]], r["cid"]): float(r["cost"]) for r in rows}
