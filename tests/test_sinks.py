"""Text outputs: formats, order, and round trips through the loaders."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from flockstat.sources import lines as L
from flockstat.sources import sinks


def _read_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as fh:
            out.append(fh.read().splitlines())
    return out


def test_counts_round_trip(spark, scratch):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "token string, n long")
    flat = [ln for part in _read_lines(sinks.write_sorted_counts(counts, f"{scratch}/sorted")) for ln in part]
    assert flat == ["1\tc", "2\ta", "2\tb"]
    back = L.load_saved_counts(L.read_lines(spark, sinks.write_counts(counts, f"{scratch}/counts")))
    assert sorted((r.token, r.n) for r in back.collect()) == [("a", 2), ("b", 2), ("c", 1)]


def test_bad_saved_count_fails(spark):
    bad = spark.createDataFrame([("f", 1, "tok\t12x")], "file_name string, line_no long, line string")
    with pytest.raises(Exception):
        L.load_saved_counts(bad).collect()


def test_real_distance_of_the_unreached_value_is_written(spark, scratch):
    nodes = spark.createDataFrame([(1, 125, [2])], "node_id long, distance long, neighbors array<long>")
    sinks.write_graph(nodes, f"{scratch}/graph")
    assert [ln for part in _read_lines(f"{scratch}/graph") for ln in part] == ["1\t125 2:"]


def test_graph_round_trip(spark, scratch):
    nodes = spark.createDataFrame([(1, 0, [2, 3]), (2, None, []), (3, 4, [1])],
                                  "node_id long, distance long, neighbors array<long>")
    sinks.write_graph(nodes, f"{scratch}/g")
    back = L.load_graph(L.parse_graph_lines(L.read_lines(spark, f"{scratch}/g")))
    assert sorted(back.collect()) == sorted(nodes.collect())


def test_stripe_text(spark, scratch):
    stripes = spark.createDataFrame([("cat", {"dog": 0.5, "#a": 0.5}), ("owl", {})],
                                    "word string, stripe map<string,double>")
    flat = sorted(ln for part in _read_lines(sinks.write_stripes(stripes, f"{scratch}/s")) for ln in part)
    assert flat == ["cat\t#a,0.5;dog,0.5;", "owl\t"]
    assert stripes.select(F.lit(1)).count() == 2
