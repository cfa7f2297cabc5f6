"""Joins on a key that holds most rows are split over tasks, and small rounds leave known rows unshuffled."""

import re

import pytest
from flockstat.operators import graph
from flockstat.session import materialize

SMALL_LIMITS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}


@pytest.fixture
def small_limits(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL_LIMITS}
    for k, v in SMALL_LIMITS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def _plan_that_ran(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_rounds_do_not_shuffle_known_distances(spark):
    known = materialize(spark.range(50_000).selectExpr("id as node_id", "id % 7 as distance"), "known")
    offers = materialize(spark.createDataFrame([(3, 9), (4, 1), (60_000, 5)], "node_id long, distance long"), "offers")
    better = graph.better_offers(offers, known)
    assert sorted(map(tuple, better.collect())) == [(4, 1), (60_000, 5)]
    plan = _plan_that_ran(better).split("== Initial Plan ==")[0]
    assert not re.search(r"Exchange hashpartitioning", plan)
