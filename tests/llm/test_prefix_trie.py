"""The trie of conversations against one built from plain dictionaries.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flockstat.llm.prefix_trie import list_digests, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(conversations):
    """(conv_id, depth, parent, conversations, children, leaves, saved characters) of every node."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), children[node], leaves[node], saved[node])
                  for node, ids in members.items())


def conversations(seed):
    made = random.Random(seed)
    found = {}
    for i in range(60):
        start = made.choice([*found.values(), []])[:made.randrange(12)]
        found[i * 3] = start + [(made.choice(["user", "assistant"]), made.choice(["", "hi", "ä🙂", "well, well"])) for _ in range(made.randrange(1, 8))]
    return found | {1000: found[9], 2000: found[9], 3000: []}


@pytest.mark.parametrize("longest", [1024, 4, 3, 1])
def test_trie_equals_one_of_dictionaries(spark, longest):
    made = conversations(longest)
    rows = [(c, i, role, text) for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(random.Random(1).sample(rows, len(rows)) + [(None, 1, "user", "no id")], SCHEMA).withColumn("name", F.lit("clash"))
    nodes, ends = prefix_trie(turns, spark.createDataFrame([(c,) for c in [*made, None]], "conv_id long"), longest)
    found = nodes.select("conv_id", "depth", F.coalesce("parent_conv_id", F.lit(-1)), "n_convs", "n_children", "n_leaves", "saved_chars")
    assert sorted(map(tuple, found.collect())) == expected(made)
    place = {r.name: (r.conv_id, r.depth) for r in nodes.collect()}
    for conv_id, name in ends.select("conv_id", "name").collect():
        same = [c for c, t in made.items() if t[:len(made[conv_id])] == made[conv_id]]
        assert place[name] == (min(same), len(made[conv_id]))


def test_odd_turns(spark):
    rows = [(1, None, None, "first"), (1, 2, "user", None), (1, 2, "user", None), (2, 7, "", "first"), (2, 9, "user", "")]
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in nodes.collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1)]
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == ends.collect() == []


def test_digests_of_long_lists(spark):
    rows = [(i % 3 if i % 4 else 0, i) for i in range(300)] + [(None, 1), (5, None)]
    found = dict(list_digests(spark.createDataFrame(rows, "k long, v long"), "k", "v", run=7).collect())
    assert found == {k: hashlib.sha256(",".join(str(v) for a, v in sorted(rows[:300], key=lambda r: r[1]) if a == k).encode()).hexdigest() for k in range(3)}
