"""Physical plans of the main jobs: no Python per row, no Cartesian products,
filters and column pruning reach the scan."""

import pytest

from flockstat.plans import  posts, users


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [posts.word_counts, posts.top_words, posts.hashtag_users,
                                 posts.top_mentioned_accounts,
                                 users.assign_clusters])
def test_no_python_or_cartesian(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(posts.word_counts(spark, f"{data_root}/sf0.001"))
    scan = [ln for ln in plan.splitlines() if "tweets.parquet" in ln][0]
    assert "ReadSchema: struct<tweet_id:bigint,received_at:timestamp,text:string>" in scan
