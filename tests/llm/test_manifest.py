"""The hash tree against one built in plain Python.  All rows are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flockstat.llm import manifest

FIELDS = ["doc_id", "source", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, fanout):
    """The root of ``nodes`` and the siblings on each node's path."""
    sides, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k - k % fanout:k - k % fanout + fanout]
            sides[i].append((run[:k % fanout], run[k % fanout + 1:]))
        nodes = [digest("".join(nodes[k:k + fanout])) for k in range(0, len(nodes), fanout)]
        at = [k // fanout for k in at]
    return nodes[0], sides


def expected(rows, fanout):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row), row[0]))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([x[2] for x in sorted(groups[s], key=lambda x: x[:3])], fanout) for s in names}
    root, above = climb([trees[s][0] for s in names], fanout)
    found = []
    for s, over in zip(names, above):
        for (_, _, node, doc_id), sides in zip(sorted(groups[s], key=lambda x: x[:3]), trees[s][1]):
            proof = digest("".join("".join(a + b) for a, b in sides + over))
            found.append((doc_id, node, trees[s][0], root, proof))
    return sorted(found, key=str)


@pytest.mark.parametrize("fanout, levels", [(16, 3), (2, 2), (3, 1)])
def test_tree_equals_one_built_in_python(spark, fanout, levels):
    rows = [(i, "large" if i % 3 else f"s{i % 7}", f"text {i}") for i in range(90)]
    rows += [(None, None, None), (None, "large", ""), (2**60 + 1, "große", "ä"), (7, "large", "again"), (5, "large", "text 5"), (500, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("root", F.lit("clash"))
    received = F.when(F.col("doc_id") % 4 == 0, F.lit("0" * 64)).otherwise(manifest.row_digest(FIELDS))
    found = manifest.prove_rows(docs, "source", "doc_id", manifest.row_digest(FIELDS), received, keep=["doc_id", "root"],
                                proofs=True, blocks=manifest.Blocks(fanout, levels)).collect()
    assert sorted((r[:5] for r in found), key=str) == expected(rows, fanout)
    for r in found:
        changed = r.doc_id is not None and r.doc_id % 4 == 0
        assert r.verified == (not changed) == (r.folded_root == r.root)
        assert manifest.fold(r.leaf, [(s.left, s.right) for s in r.sides]) == r.root


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "a", "only")], "doc_id long, source string, text string")
    (row,) = manifest.prove_rows(docs, "source", "doc_id", manifest.row_digest(FIELDS)).collect()
    assert row.leaf == row.subroot == row.root == leaf((1, "a", "only")) and row.proof_sha256 == digest("") and row.verified
    assert manifest.prove_rows(docs.limit(0), "source", "doc_id", manifest.row_digest(FIELDS)).collect() == []
