"""Graph measures against plain Python versions.  All graphs that tests build are made up."""

import heapq
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from flockstat.operators import communities as community_operators
from flockstat.operators import network as network_operators
from flockstat.operators import sketches
from flockstat.operators.communities import communities
from flockstat.operators.network import core_numbers, reachable_pairs, weighted_distances
from flockstat.plans import network
from flockstat.plans.posts import mention_graph_edges
from flockstat.session import materialize


def _reached(edges):
    """Ordered pairs within 1, 2, 3 and so on edges."""
    ahead = defaultdict(set)
    for a, b in edges:
        ahead[a].add(b)
    counts = defaultdict(int)
    for start in {n for e in edges for n in e}:
        seen, level, hops = {start}, {start}, 0
        while level:
            level = {b for a in level for b in ahead[a]} - seen
            seen |= level
            hops += 1
            counts[hops] += len(level)
    total, sums = 0, []
    for hops in sorted(counts):
        total += counts[hops]
        sums.append(total)
    return sums


def _cores(pairs):
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    cores, k = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        k = max(k, len(near[node]))
        cores[node] = k
        for other in near.pop(node):
            near[other].discard(node)
    return cores


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_degrees_of_separation(spark, data_root, size):
    tables = f"{data_root}/{size}"
    follows = spark.read.parquet(f"{tables}/follows.parquet").collect()
    exact = _reached({(r.followee_id, r.follower_id) for r in follows if r.followee_id != r.follower_id})
    found = network.degrees_of_separation(spark, tables).collect()
    assert [r.hops for r in found] == list(range(1, len(found) + 1)) and found == sorted(found, key=lambda r: r.pairs)
    enough = next(h for h, n in enumerate(exact, 1) if n >= 0.99 * exact[-1])
    assert len(found) >= enough and all(abs(r.pairs - n) <= 0.1 * n for r, n in zip(found, exact))


def test_long_chains_are_counted_exactly(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)] + [(3, 3), (0, 1)], "src long, dst long")
    assert reachable_pairs(edges) == [sum(12 - k for k in range(h)) for h in range(1, 13)]
    assert reachable_pairs(edges.limit(0)) == []


def test_a_sketch_is_not_sent_along_every_edge(spark, monkeypatch):
    stored = {}

    def keep(df, label):
        stored[label] = materialize(df, label)
        return stored[label]

    monkeypatch.setattr(network_operators, "materialize", keep)
    edges = spark.range(1, 5_001).selectExpr("0L as src", "id as dst")
    [pairs] = reachable_pairs(edges)
    assert abs(pairs - 5_000) <= 50
    parts = stored["nodes-behind"]
    assert parts.count() <= spark.sparkContext.defaultParallelism
    assert parts.selectExpr("sum(size(nodes))").first()[0] == 5_000


def test_sketches_estimate_small_and_large_sets():
    draws = random.Random(5)
    for n in (1, 10, 1_000, 5_000, 100_000):
        registers = np.zeros((1, 2_048), np.uint8)
        for value in (draws.getrandbits(64) for _ in range(n)):
            registers[0, value & 2_047] = max(registers[0, value & 2_047], 54 - (value >> 11).bit_length())
        assert abs(sketches.estimates(registers)[0] - n) <= 0.08 * n


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_follow_cores(spark, data_root, size):
    tables = f"{data_root}/{size}"
    follows = spark.read.parquet(f"{tables}/follows.parquet").collect()
    pairs = {(min(r.followee_id, r.follower_id), max(r.followee_id, r.follower_id)) for r in follows if r.followee_id != r.follower_id}
    assert {r.user_id: r.core for r in network.follow_cores(spark, tables).collect()} == _cores(pairs)


def test_cores_of_a_star_and_a_clique(spark):
    pairs = [(0, i) for i in range(1, 40)] + [(a, b) for a in range(100, 105) for b in range(a + 1, 105)] + [(0, 100)]
    assert dict(core_numbers(spark.createDataFrame(pairs, "low long, high long")).collect()) == _cores(pairs)
    assert core_numbers(spark.createDataFrame([], "low long, high long")).collect() == []


def _nearest(edges, source):
    ahead = defaultdict(list)
    for a, b, length in edges:
        ahead[a].append((b, length))
    best, waiting = {}, [(0.0, source)]
    while waiting:
        distance, node = heapq.heappop(waiting)
        if node not in best:
            best[node] = distance
            for other, length in ahead[node]:
                heapq.heappush(waiting, (distance + length, other))
    return best


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_closest_accounts(spark, data_root, size):
    tables = f"{data_root}/{size}"
    strength, mentioned = defaultdict(int), defaultdict(int)
    for a, b, n in mention_graph_edges(spark, tables).collect():
        mentioned[b] += n
        if a != b:
            strength[a, b] += n
            strength[b, a] += n
    want = _nearest([(a, b, 1 / n) for (a, b), n in strength.items()], min(mentioned, key=lambda u: (-mentioned[u], u)))
    found = dict(network.closest_accounts_by_mentions(spark, tables).collect())
    assert found.keys() == want.keys() and all(math.isclose(found[u], d, rel_tol=1e-9) for u, d in want.items())


@pytest.mark.parametrize("width", [0.01, 0.5, 100.0])
def test_weighted_distances(spark, width):
    made = random.Random(2)
    edges = [(made.randrange(15), made.randrange(15), made.uniform(0.05, 2)) for _ in range(40)]
    found = dict(weighted_distances(spark.createDataFrame(edges, "src long, dst long, length double"), 3, width).collect())
    want = _nearest(edges, 3)
    assert found.keys() == want.keys() and all(math.isclose(found[n], d) for n, d in want.items())


def _modularity(pairs, placed):
    inside, ends = defaultdict(int), defaultdict(int)
    for a, b in pairs:
        ends[placed[a]] += 1
        ends[placed[b]] += 1
        inside[placed[a]] += placed[a] == placed[b]
    return sum(inside[c] / len(pairs) - (n / (2 * len(pairs))) ** 2 for c, n in ends.items())


def _one_by_one(pairs):
    """Accounts move in ascending id to the neighbour's community that raises modularity most, until none moves."""
    near = defaultdict(list)
    for a, b in pairs:
        near[a].append(b)
        near[b].append(a)
    placed, total, moved = {n: n for n in near}, {n: len(near[n]) for n in near}, True
    while moved:
        moved = False
        for node in sorted(near):
            total[placed[node]] -= len(near[node])
            links = defaultdict(int, {placed[node]: 0})
            for other in near[node]:
                links[placed[other]] += 1
            score = {c: n - len(near[node]) * total[c] / (2 * len(pairs)) for c, n in links.items()}
            best = min(score, key=lambda c: (-score[c], c))
            if score[best] > score[placed[node]] + 1e-12:
                placed[node], moved = best, True
            total[placed[node]] += len(near[node])
    return placed


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_follow_communities(spark, data_root, size):
    tables = f"{data_root}/{size}"
    follows = spark.read.parquet(f"{tables}/follows.parquet").where("follower_id <> followee_id").collect()
    pairs = {(min(r.followee_id, r.follower_id), max(r.followee_id, r.follower_id)) for r in follows}
    rows = network.follow_communities(spark, tables).collect()
    found = {r.user_id: r.community_id for r in rows}
    assert len(rows) == len(found) and found.keys() == {n for p in pairs for n in p}
    assert all(c <= n and found[c] == c for n, c in found.items())
    assert _modularity(pairs, found) >= 0.95 * _modularity(pairs, _one_by_one(pairs))


def test_communities_of_cliques_in_a_ring(spark):
    cliques = [(10 * c + a, 10 * c + b) for c in range(6) for a in range(5) for b in range(a + 1, 5)]
    ring = [(10 * c + 4, 10 * ((c + 1) % 6)) for c in range(6)]
    pairs = [(min(p), max(p)) for p in cliques + ring]
    found, levels = communities(spark.createDataFrame(pairs, "low long, high long"))
    found = dict(found.collect())
    assert found == {n: n // 10 * 10 for p in pairs for n in p}
    assert levels == sorted(levels) and math.isclose(levels[-1], _modularity(pairs, found))


def test_communities_of_a_star_and_of_nothing(spark):
    star = spark.createDataFrame([(0, n) for n in range(1, 30)], "low long, high long")
    assert set(dict(communities(star)[0].collect()).values()) == {0}
    rows, levels = communities(star.limit(0))
    assert rows.collect() == [] and levels == []


@pytest.mark.parametrize("job, module", [(network.follow_cores, network_operators), (network.follow_communities, community_operators),
                                         ])
def test_rounds_send_no_node_table_to_every_task(spark, data_root, monkeypatch, job, module):
    plans = []

    def stored(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label)

    monkeypatch.setattr(module, "materialize", stored)
    assert job(spark, f"{data_root}/sf0.001").count() > 0
    assert any("ShuffledHashJoin" in plan for plan in plans) and not any("BroadcastHashJoin" in plan for plan in plans)
