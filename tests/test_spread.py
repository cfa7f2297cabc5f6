"""Spread, influence and component jobs against plain Python versions."""

from collections import defaultdict

import numpy as np
import pytest

from flockstat.plans import graph, posts, users
from flockstat.sources.sinks import read_output


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _follows(spark, tables):
    rows = spark.read.parquet(f"{tables}/follows.parquet").select("follower_id", "followee_id").collect()
    return {(a, b) for a, b in rows if a != b}


def test_components(spark, tables):
    least = {r.node_id: r.node_id for r in graph.load_graph(spark, tables).collect()}
    edges = [tuple(r) for r in graph.graph_edges(spark, tables).collect()]
    least |= {n: n for e in edges for n in e if n not in least}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= low < max(least[a], least[b])
            least[a] = least[b] = low
    assert {r.node_id: r.component_id for r in graph.graph_components(spark, tables).collect()} == least


def _spread(tweets, follows):
    parent, followers = {t: r.retweet_of_id for t, r in tweets.items()}, defaultdict(set)
    for a, b in follows:
        followers[b].add(a)
    groups = defaultdict(list)
    for t, p in parent.items():
        node, steps, seen = t, 0, set()
        while parent.get(node) is not None and node not in seen:
            seen.add(node)
            node, steps = parent[node], steps + 1
        if p is not None and node not in seen:
            groups[node].append((steps, tweets[t]))
    found = {}
    for root, rows in groups.items():
        accounts = {r.user_id for _, r in rows}
        author = tweets[root].user_id if root in tweets else None
        reach = set().union(*(followers[u] for u in accounts | {author}))
        found[root] = (author, len(rows), max(s for s, _ in rows), len(accounts), max(r.created_at for _, r in rows), len(reach))
    return found


def test_text_folder(spark, scratch):
    # Made-up posts.
    for name, text in (("a.txt", "The cat #Go @bob\nthe cat\n"), ("b.txt", "The cat #Go @bob\n\nx#y http://t.co/ab12")):
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)
    stops = spark.createDataFrame([("the", "all"), ("#", "pairs")], "word string, scope string")
    found = posts.text_folder_token_reports(spark, scratch, stops, f"{scratch}/out")
    assert {tuple(r) for r in found.collect()} == {
        ("words", "cat", 3), ("words", "#Go", 2), ("words", "@bob", 2), ("words", "x#y", 1),
        ("hashtags", "#Go", 2), ("hashtags", "#y", 1), ("mentions", "@bob", 2)}
    assert [r.value for r in read_output(spark, f"{scratch}/out", "hashtags_sorted").collect()] == ["1\t#y", "2\t#Go"]
