"""Follower k-means: hand-derived cases, a brute-force check, resume."""

from flockstat.operators import clustering as km
from flockstat.plans import users
from flockstat.sources import lines as L


def _lines(spark, texts):
    return spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no long, line string")


def test_user_line_parsing(spark):
    # Made-up export lines: header, padding, extra fields, bad counts.
    texts = ["name,followers", "a,1", "b, 2 ", "c,1000,extra", "d,3000", "e,3001", "f", "g,", "h,1.5", "",
             "i,+7", "j,-3", "k,99999999999999999999", "l,1.2k", "m,\t12\r"]
    loaded = users.L.load_users(_lines(spark, texts)).orderBy("line_no").collect()
    assert [(r.user_name, r.followers) for r in loaded] == [
        ("a", 1), ("b", 2), ("c", 1000), ("d", 3000), ("e", 3001), ("i", 7), ("j", -3), ("m", 12)]
    rejects = L.user_line_rejects(_lines(spark, texts)).count()
    assert rejects + len(loaded) == len(texts)


def _fit(spark, values, seeds, **kw):
    vw = km.weighted_values(spark.createDataFrame([(v,) for v in values], "followers long"))
    return km.kmeans(vw, seeds, **kw)


def test_truncation_and_ties(spark):
    res = _fit(spark, [1, 2, 1000, 3000, 3001], [0.0, 2000.0])
    assert res.rounds[0].centroids == [334.0, 3000.0]
    assert res.centroids == [334.0, 3000.0] and len(res.rounds) == 2 and res.converged


def test_empty_clusters_reset_to_zero(spark):
    res = _fit(spark, [10, 20, 900], [0.0, 2000.0, 5000.0])
    assert res.rounds[0].centroids == [310.0, 0.0, 0.0]
    assert res.centroids == [900.0, 15.0, 0.0] and len(res.rounds) == 50 and not res.converged


def brute_force_kmeans(values, seeds, max_iter=50, tol=0.005, with_assignment=False):
    cents = list(seeds)
    sizes = [0] * len(cents)
    used = list(cents)
    for _ in range(max_iter):
        used = list(cents)
        groups = [[] for _ in cents]
        for v in values:
            best = min(range(len(cents)), key=lambda i: (abs(v - cents[i]), i))
            groups[best].append(v)
        new = []
        for g in groups:
            if not g:
                new.append(0.0)
            else:
                s = sum(g)
                q = abs(s) // len(g)
                new.append(float(q if s >= 0 else -q))
        sizes = [len(g) for g in groups]
        done = all(sizes) and all(abs(a - b) <= tol for a, b in zip(cents, new))
        cents = new
        if done:
            break
    return (cents, sizes, used) if with_assignment else (cents, sizes)


def test_follower_kmeans_matches_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.01"
    values = [r.followers for r in users.load_users(spark, tables).collect()]
    cents, sizes = brute_force_kmeans(values, km.seed_centroids(10))
    got = users.follower_kmeans(spark, tables).orderBy("cluster_id").collect()
    assert [r.centroid for r in got] == cents
    assert [r.size for r in got] == sizes


def test_resume_equals_uninterrupted(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    state = f"{scratch}/kmeans"
    assert users.kmeans_resumable(spark, tables, state, stop_after=3) is None
    resumed = users.kmeans_resumable(spark, tables, state).orderBy("cluster_id").collect()
    whole = users.follower_kmeans(spark, tables).orderBy("cluster_id").collect()
    assert resumed == whole


def test_k_sweep_runs_share_rounds(spark, data_root):
    tables = f"{data_root}/sf0.001"
    sweep = users.kmeans_k_sweep(spark, tables, ks=range(2, 5))
    values = [r.followers for r in users.load_users(spark, tables).collect()]
    for k in (2, 3, 4):
        cents, sizes, used = brute_force_kmeans(values, km.seed_centroids(10)[:k], with_assignment=True)
        got = sweep.where(f"k = {k}").orderBy("cluster_id").collect()
        assert [r.centroid for r in got] == cents and [r.size for r in got] == sizes
        costs = [0.0] * k
        for v in values:
            best = min(range(k), key=lambda i: (abs(v - used[i]), i))
            costs[best] += (v - cents[best]) ** 2
        for r, c in zip(got, costs):
            assert abs(r.cost - c) <= 1e-6 * max(1.0, c)
