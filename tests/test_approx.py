"""Approximate jobs against exact counts: each estimate stays within its bound."""

import pytest
from pyspark.sql import functions as F
from flockstat.plans import posts, users

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SCALES)
def test_hashtag_users_within_five_percent(spark, data_root, sf):
    tables = f"{data_root}/{sf}"
    exact = {r.hashtag: r.users for r in posts.hashtag_users(spark, tables).collect()}
    est = {r.hashtag: r.users_est for r in posts.approx_hashtag_users(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for tag, n in exact.items():
        assert abs(est[tag] - n) <= 0.05 * n + 1, (tag, n, est[tag])


@pytest.mark.parametrize("sf", SCALES)
def test_distinct_words_within_two_percent(spark, data_root, sf):
    tables = f"{data_root}/{sf}"
    exact = posts.word_counts(spark, tables).count()
    est = posts.approx_distinct_words(spark, tables).first().words_est
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("sf", SCALES)
def test_top_hashtags_report_every_heavy_one(spark, data_root, sf):
    tables = f"{data_root}/{sf}"
    counts = {r.token: r.n for r in posts.hashtag_counts(spark, tables).collect()}
    total = sum(counts.values())
    got = {r.hashtag: r.est for r in posts.approx_top_hashtags(spark, tables).collect()}
    for tag, n in counts.items():
        if n >= 0.01 * total:
            assert tag in got
        if n < 0.005 * total:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - counts[tag]) <= 0.001 * total


@pytest.mark.parametrize("sf", SCALES + ["sf0.1"])
def test_follower_quantiles_have_ranks_near_target(spark, data_root, sf):
    tables = f"{data_root}/{sf}"
    values = sorted(r.followers for r in spark.read.parquet(f"{tables}/users.parquet")
                    .where(F.col("followers").isNotNull()).select("followers").collect())
    n = len(values)
    rows = users.follower_quantiles_approx(spark, tables).collect()
    assert sorted(r.p for r in rows) == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(values) if v == r.followers]
        assert ranks, r
        target = r.p * n
        # Some rank holding the value lies within 0.001 N of p N.
        assert ranks[0] - 0.001 * n <= target + 1e-9 and ranks[-1] + 0.001 * n >= target - 1e-9, (r, n)
