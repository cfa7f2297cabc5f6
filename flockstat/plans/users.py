"""Jobs over account exports and profiles: loading, k-means segments.

Follower k-means follows the classic batch program: k = 10 clusters of
follower counts, fixed start centroids ``500 (i-1) (i+2)``, nearest centroid
by absolute difference (ties to the lowest id), truncated means, empty
clusters reset to 0, at most 50 rounds.  Variants change one rule each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flockstat.operators import clustering as km
from flockstat.plans.posts import tag_occurrences
from flockstat.operators.frequency import count_occurrences
from flockstat.session import attempt_path, committed_attempt, list_children, scratch_path, write_marker
from flockstat.sources import lines as L
from flockstat.sources.tables import read_table


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.load_users(read_table(spark, tables_dir, "user_lines"))


def load_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the ``name,followers`` exports; unparsable counts dropped."""
    return _loaded(spark, tables_dir)


def user_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines the loader drops, with the reason."""
    return L.user_line_rejects(read_table(spark, tables_dir, "user_lines"))


def _values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return km.persisted_values(_loaded(spark, tables_dir), "followers")


def _fit(spark: SparkSession, tables_dir: str, **kw) -> km.KMeansResult:
    vw = _values(spark, tables_dir)
    try:
        return km.kmeans(vw, **kw)
    finally:
        vw.unpersist()


def follower_kmeans(spark: SparkSession, tables_dir: str, k: int = 10, max_iter: int = 50,
                    tol: float = 0.005, output_dir: str | None = None) -> DataFrame:
    """Final centroids and sizes of follower k-means.

    With ``output_dir``, each round's centroids of non-empty clusters are also
    written as ``cluster_id<TAB>centroid`` lines to ``output_dir/round=<i>``.
    """
    on_round = None
    if output_dir is not None:
        from flockstat.sources.sinks import key_value_lines

        def on_round(_key, rnd):
            rows = [(i + 1, c) for i, (c, n) in enumerate(zip(rnd.centroids, rnd.sizes)) if n > 0]
            df = spark.createDataFrame(rows, "cluster_id int, centroid double")
            key_value_lines(df.coalesce(1), ["cluster_id", "centroid"]).write.text(f"{output_dir}/round={rnd.iteration}")
    res = _fit(spark, tables_dir, k=k, max_iter=max_iter, tol=tol, on_round=on_round)
    return km.centroid_rows(spark, res.centroids, res.sizes)


def kmeans_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroid and size of every cluster after every round."""
    res = _fit(spark, tables_dir)
    return km.history_rows(spark, res.rounds)


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept export line with its nearest start centroid."""
    seeds = km.seed_centroids(10)
    return _loaded(spark, tables_dir).select(
        "file_name", "line_no", "followers", km.nearest_cluster("followers", seeds).alias("cluster_id"))


def _one_round(spark: SparkSession, tables_dir: str):
    seeds = km.seed_centroids(10)
    res = _fit(spark, tables_dir, centroids=seeds, max_iter=1)
    return seeds, res


def kmeans_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round from the start centroids: new centroids and sizes."""
    _, res = _one_round(spark, tables_dir)
    return km.centroid_rows(spark, res.centroids, res.sizes)


def centroid_shift(spark: SparkSession, tables_dir: str, tol: float = 0.005) -> DataFrame:
    """How far each centroid moves in one round from the start centroids."""
    seeds, res = _one_round(spark, tables_dir)
    rows = [(i + 1, float(o), float(n), float(n - o), bool(s > 0 and abs(n - o) <= tol))
            for i, (o, n, s) in enumerate(zip(seeds, res.centroids, res.sizes))]
    return spark.createDataFrame(
        rows, "cluster_id int, old_centroid double, new_centroid double, shift double, converged boolean")


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept export line with its final cluster and centroid."""
    res = _fit(spark, tables_dir)
    cid = km.nearest_cluster("followers", res.centroids)
    return (_loaded(spark, tables_dir)
            .withColumn("cluster_id", cid)
            .withColumn("centroid", km.centroid_of("cluster_id", res.centroids)))


def kmeans_exact_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower k-means with exact means."""
    res = _fit(spark, tables_dir, mean="exact")
    return km.centroid_rows(spark, res.centroids, res.sizes)


def kmeans_keep_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower k-means where an empty cluster keeps its centroid."""
    res = _fit(spark, tables_dir, on_empty="keep")
    return km.centroid_rows(spark, res.centroids, res.sizes)


def kmeans_k_sweep(spark: SparkSession, tables_dir: str, ks: range = range(2, 11)) -> DataFrame:
    """Follower k-means for every k in ``ks``, all runs sharing each round's scan.

    ``cost`` is the sum of squared distances from the values counted in
    ``size`` (those the last round assigned to the cluster) to the cluster's
    final centroid.
    """
    vw = _values(spark, tables_dir)
    try:
        results = km.kmeans_runs(vw, {k: km.seed_centroids(10)[:k] for k in ks})
        costs = km.cluster_costs(vw, {k: r.assigned_with for k, r in results.items()},
                                 {k: r.centroids for k, r in results.items()})
    finally:
        vw.unpersist()
    rows = [(k, i + 1, float(c), int(n), costs.get((k, i + 1), 0.0))
            for k, r in results.items() for i, (c, n) in enumerate(zip(r.centroids, r.sizes))]
    return spark.createDataFrame(rows, "k int, cluster_id int, centroid double, size bigint, cost double")


# ---------------------------------------------------------------- resumable

def kmeans_resumable(spark: SparkSession, tables_dir: str, state_dir: str,
                     stop_after: int | None = None, max_iter: int = 50, tol: float = 0.005) -> DataFrame | None:
    """Follower k-means that saves the centroids of every round and resumes.

    Round ``i`` is saved as a fresh attempt below ``state_dir/round=<i>`` (a
    small Parquet table) and then committed by a marker file; on restart the run continues from
    the last committed round, so no completed round is recomputed.  With
    ``stop_after`` the run stops after that round (as an interruption would)
    and returns None unless it has finished.
    """
    schema = "cluster_id int, centroid double, size bigint, converged boolean"
    saved = {int(n.split("=", 1)[1]): committed_attempt(spark, f"{state_dir}/{n}", "_COMPLETE")
             for n in list_children(spark, state_dir) if n.startswith("round=")}
    done = sorted(r for r, path in saved.items() if path is not None)
    if done:
        last = done[-1]
        rows = spark.read.parquet(saved[last]).orderBy("cluster_id").collect()
        cents = [r["centroid"] for r in rows]
        sizes = [int(r["size"]) for r in rows]
        finished = bool(rows[0]["converged"]) or last >= max_iter
    else:
        last, cents, sizes, finished = 0, km.seed_centroids(10), [0] * 10, False
    if not finished:
        def save(_key, rnd):
            rows = [(i + 1, c, n, rnd.converged) for i, (c, n) in enumerate(zip(rnd.centroids, rnd.sizes))]
            path = attempt_path(f"{state_dir}/round={rnd.iteration}")
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
            write_marker(spark, f"{path}/_COMPLETE")
        limit = max_iter if stop_after is None else min(max_iter, stop_after)
        vw = _values(spark, tables_dir)
        try:
            res = km.kmeans_runs(vw, {0: cents}, max_iter=limit, tol=tol, on_round=save,
                                 first_iteration=last + 1)[0]
        finally:
            vw.unpersist()
        if res.rounds:
            cents, sizes = res.centroids, res.sizes
            finished = res.converged or res.rounds[-1].iteration >= max_iter
        if not finished:
            return None
    return km.centroid_rows(spark, cents, sizes)


def kmeans_resume(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Follower k-means run through its resumable form (fresh state by default)."""
    return kmeans_resumable(spark, tables_dir, state_dir or scratch_path(spark, "kmeans"))


# ---------------------------------------------------------------- profiles

def profile_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user_id, cluster_id)`` of the profiles with a follower count, clustered on those counts."""
    users = read_table(spark, tables_dir, "users").where("followers is not null").select("user_id", "followers")
    vw = km.persisted_values(users, "followers")
    try:
        res = km.kmeans(vw)
    finally:
        vw.unpersist()
    return users.select("user_id", km.nearest_cluster("followers", res.centroids).alias("cluster_id"))


def segment_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag occurrences per follower segment of the posting account.

    Accounts are clustered on their profile follower counts.  Hashtags are
    first counted per (author, hashtag), which folds the heavy automated
    account into few rows, and only then joined to the authors' segments.
    """
    segments = profile_segments(spark, tables_dir)
    per_user = count_occurrences(
        tag_occurrences(spark, tables_dir, "hashtags", ["user_id"], name="hashtag"), ["user_id", "hashtag"])
    return (per_user.join(segments, "user_id")
            .groupBy("cluster_id", "hashtag").agg(F.sum("n").cast("bigint").alias("n")))


def latest_follower_counts(updates: DataFrame) -> DataFrame:
    """Per account, the follower count of its latest non-delete event with one,
    leaving out accounts whose latest event is a delete."""
    order = F.struct("changed_at", "update_id")
    last_any = updates.groupBy("user_id").agg(F.max_by("op", order).alias("last_op"))
    counts = (updates.where((F.col("op") != "delete") & F.col("followers").isNotNull())
              .groupBy("user_id").agg(F.max_by("followers", order).alias("followers")))
    return (counts.join(last_any, "user_id")
            .where(F.col("last_op") != "delete").select("user_id", "followers"))


def segment_new_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest follower counts from the change feed scored against the segments."""
    res = _fit(spark, tables_dir)
    latest = latest_follower_counts(read_table(spark, tables_dir, "user_updates"))
    cid = km.nearest_cluster("followers", res.centroids)
    return latest.select("user_id", "followers", cid.alias("cluster_id")).withColumn(
        "centroid", km.centroid_of("cluster_id", res.centroids))


def follower_quantiles_approx(spark: SparkSession, tables_dir: str,
                              probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate follower percentiles of the profiles (Greenwald-Khanna sketch).

    For each p the result is a value whose rank (1-based, ascending) is close
    to p N.  ``percentile_approx`` answers with the value at rank
    ceil(p' N) give or take N / accuracy, so asking for
    p' = (round(p N) - 1/2) / N centres the answer on the nearest whole rank:
    the rank error is at most 1/2 + N / accuracy.  N comes from a count of
    the non-null values first, a pass that reads one column.
    """
    users = read_table(spark, tables_dir, "users").where(F.col("followers").isNotNull()).select("followers")
    n = users.count()
    if n == 0:
        return spark.createDataFrame([], "p double, followers bigint")
    asked = [(min(n, max(1, round(p * n))) - 0.5) / n for p in probabilities]
    q = users.agg(F.percentile_approx("followers", asked, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "followers")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col("followers").cast("bigint"))


def follower_segments_random_init(spark: SparkSession, tables_dir: str, k: int = 10,
                                  restarts: int = 5, seed: int = 7) -> DataFrame:
    """Follower k-means from random data-chosen centroids, best of several restarts.

    Uses Spark ML's k-means (``initMode="random"``) on the distinct follower
    values weighted by their counts, and keeps the restart with the lowest
    training cost.  Returns ``(cluster_id, centroid, size, cost, seed)``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vw = _values(spark, tables_dir)
    try:
        data = VectorAssembler(inputCols=["v"], outputCol="features").transform(
            vw.select(F.col("v").cast("double").alias("v"), F.col("w").cast("double").alias("w")))
        best = None
        for s in range(seed, seed + restarts):
            model = KMeans(k=k, initMode="random", seed=s, maxIter=50, tol=0.005, weightCol="w").fit(data)
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, s, model)
        cost, s, model = best
        centers = sorted(float(c[0]) for c in model.clusterCenters())
        assigned = data.select(km.nearest_cluster("v", centers, exact=True).alias("cluster_id"), "v", "w")
        stats = {r["cluster_id"]: (int(r["size"]), float(r["cost"])) for r in assigned.groupBy("cluster_id").agg(
            F.sum("w").alias("size"),
            F.sum(F.col("w") * F.pow(F.col("v") - km.centroid_of("cluster_id", centers), 2)).alias("cost")).collect()}
    finally:
        vw.unpersist()
    rows = [(i + 1, c, stats.get(i + 1, (0, 0.0))[0], stats.get(i + 1, (0, 0.0))[1], s)
            for i, c in enumerate(centers)]
    return spark.createDataFrame(rows, "cluster_id int, centroid double, size bigint, cost double, seed int")


def write_user_line_rejects(spark: SparkSession, tables_dir: str, quarantine_path: str) -> None:
    """Write the rejected export lines to a quarantine table (Parquet)."""
    user_line_rejects(spark, tables_dir).write.parquet(quarantine_path)


def write_kmeans_history(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write every round's centroids, partitioned by iteration."""
    kmeans_history(spark, tables_dir).write.partitionBy("iteration").parquet(output_path)
