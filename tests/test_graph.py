"""Adjacency loading, hop distances, histories and paths."""

import glob
import os

from collections import deque

from pyspark.sql import functions as F

from flockstat.operators import graph as G
from flockstat.plans import graph
from flockstat.sources import lines as L


def _lines(spark, texts):
    return spark.createDataFrame([("g", i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no long, line string")


F4 = ["1 0 2:3:", "2 125 4:", "3 125 4:", "4 125 1:", "5 125 6:", "6\t125\t5", ""]


def test_distances_rounds_and_paths(spark, scratch):
    parsed = L.parse_graph_lines(_lines(spark, F4))
    edges = L.graph_edges_from_lines(parsed)
    changes = []
    run = G.hop_distances(spark, edges, L.start_distances(parsed), state_dir=f"{scratch}/h",
                          on_round=lambda r, d, c: changes.append(c.count()))
    assert changes == [2, 1, 0]
    final = dict(L.graph_node_ids(parsed).join(G.final_distances(spark, run), "node_id", "left").collect())
    assert final == {1: 0, 2: 1, 3: 1, 4: 2, 5: None, 6: None}
    found = G.lexmin_path_search(spark, edges, 1, 4, state_dir=f"{scratch}/p")
    assert [r.node_id for r in G.path_rows(spark, found, 4).orderBy("hop").collect()] == [1, 2, 4]
    found = G.lexmin_path_search(spark, edges, 1, 5, state_dir=f"{scratch}/q")
    assert G.path_rows(spark, found, 5).count() == 0


def test_several_sources_and_stale_distances(spark, scratch):
    parsed = L.parse_graph_lines(_lines(spark, ["1 0 2:", "2 125 3:", "3 7 1:", "4 5 5:", "5 125 4:"]))
    run = G.hop_distances(spark, L.graph_edges_from_lines(parsed), L.start_distances(parsed),
                          state_dir=f"{scratch}/h")
    assert dict(G.final_distances(spark, run).collect()) == {1: 0, 2: 1, 3: 2, 4: 5, 5: 6}


def test_odd_lines_load(spark):
    loaded = {r.node_id: (r.distance, r.neighbors) for r in L.load_graph(L.parse_graph_lines(
        _lines(spark, ["7 125", "8 125 :", "9 3 7:7:9", "9 125 8:"]))).collect()}
    assert loaded == {7: (None, []), 8: (None, []), 9: (3, [7, 8, 9])}


def _bfs(edges, starts):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, []).append(d)
    dist = dict(starts)
    # Relax in order of distance (unit weights, several sources with offsets).
    frontier = sorted(dist.items(), key=lambda kv: kv[1])
    queue = deque(frontier)
    while queue:
        u, du = queue.popleft()
        if dist[u] != du:
            continue
        for v in adj.get(u, []):
            if v not in dist or du + 1 < dist[v]:
                dist[v] = du + 1
                queue.append((v, du + 1))
                queue = deque(sorted(queue, key=lambda kv: kv[1]))
    return dist


def test_hop_distances_match_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.01"
    edges = [(r.src, r.dst) for r in graph.graph_edges(spark, tables).collect()]
    parsed = L.parse_graph_lines(spark.read.parquet(f"{tables}/graph_lines.parquet"))
    starts = {r.node_id: r.distance for r in L.start_distances(parsed).collect()}
    want = _bfs(edges, starts)
    got = {r.node_id: r.distance for r in graph.graph_hop_distances(spark, tables).collect()}
    assert {k: v for k, v in got.items() if v is not None} == want
    hist = graph.distance_history(spark, tables)
    last = hist.agg(F.max("iteration")).first()[0]
    assert hist.where(F.col("iteration") == last).where("changed").count() == 0


def test_resume_ignores_partial_round(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    state = f"{scratch}/resume"
    graph.graph_hop_distances_resume(spark, tables, state_dir=state, max_rounds=2)
    # A round that was being written when the run stopped: no commit marker.
    partial = f"{state}/round=3/attempt=stopped"
    spark.range(3).write.parquet(partial)
    resumed = sorted(graph.graph_hop_distances_resume(spark, tables, state_dir=state).collect())
    assert resumed == sorted(graph.graph_hop_distances(spark, tables).collect())
    # The partial attempt is ignored, not removed; round 3 was written afresh.
    assert os.path.isdir(partial)
    assert len(glob.glob(f"{state}/round=3/attempt=*/_COMPLETE")) == 1


def _lexmin_path(edges, source, target):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, []).append(d)
    best = {source: [source]}
    level = [source]
    while level and target not in best:
        nxt = {}
        for u in level:
            for v in adj.get(u, []):
                if v in best:
                    continue
                cand = best[u] + [v]
                if v not in nxt or cand < nxt[v]:
                    nxt[v] = cand
        best.update(nxt)
        level = list(nxt)
    return best.get(target, [])
