"""Whole programs that write outputs: layouts, existing outputs and reruns."""

import glob
import os

import pytest

from pyspark.sql import functions as F

from flockstat.plans import feed, graph, posts, saved_counts, users
from flockstat.sources import sinks


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as fh:
            out.extend(fh.read().splitlines())
    return out


def test_token_program_writes_six_outputs(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    posts.token_frequency_reports(spark, tables, f"{scratch}/tokens")
    out = sinks.latest_output(spark, f"{scratch}/tokens")
    words = dict(ln.split("\t") for ln in _lines(f"{out}/words"))
    assert {k: int(v) for k, v in words.items()} == {r.token: r.n for r in posts.word_counts(spark, tables).collect()}
    ranked = [ln.split("\t") for ln in _lines(f"{out}/hashtags_sorted")]
    assert [(int(n), t) for n, t in ranked] == sorted((int(n), t) for n, t in ranked)
    assert len(ranked) == posts.hashtag_counts(spark, tables).count()
    assert os.path.isdir(f"{out}/mentions") and os.path.isdir(f"{out}/mentions_sorted")


def test_second_run_replaces_all_outputs(spark, scratch):
    old, new = (spark.createDataFrame([(r, w, 1) for r in ("words", "hashtags", "mentions")], "report string, token string, n long") for w in ("old", "new"))
    posts.write_token_reports(old, scratch)
    first = sinks.latest_output(spark, scratch)
    failing = new.withColumn("token", F.when(F.col("report") == "mentions", F.raise_error(F.lit("stopped"))).otherwise(F.col("token")))
    with pytest.raises(Exception, match="stopped"):
        posts.write_token_reports(failing, scratch)
    assert sinks.latest_output(spark, scratch) == first
    assert [r.value for r in sinks.read_output(spark, scratch, "words").collect()] == ["old\t1"]
    posts.write_token_reports(new, scratch)
    for name in ("words", "hashtags", "mentions"):
        assert [r.value for r in sinks.read_output(spark, scratch, name).collect()] == ["new\t1"]
        assert [r.value for r in sinks.read_output(spark, scratch, f"{name}_sorted").collect()] == ["1\tnew"]


@pytest.mark.parametrize("job, ranked", [(posts.word_counts, False), (posts.hashtag_counts, False), (posts.mention_counts, False), (posts.words_by_frequency, True),
                                         (posts.hashtags_by_frequency, True), (posts.mentions_by_frequency, True), (saved_counts.sort_saved_counts, True)],
                         ids=lambda x: getattr(x, "__name__", ""))
def test_single_jobs_write_their_lines_again(spark, data_root, scratch, job, ranked):
    for size in ("odd", "sf0.001"):
        rows = job(spark, f"{data_root}/{size}", f"{scratch}/lines").collect()
        lines = _lines(sinks.latest_output(spark, f"{scratch}/lines"))
        want = [f"{r.n}\t{r.token}" if ranked else f"{r.token}\t{r.n}" for r in rows]
        assert lines == want if ranked else sorted(lines) == sorted(want)


def test_totals_upsert_rerun_is_stable(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    path = f"{scratch}/totals"
    first = sorted(saved_counts.upsert_totals(
        spark, path, saved_counts.update_counts_with_new_posts(spark, tables)).collect())
    second = sorted(saved_counts.upsert_totals(
        spark, path, saved_counts.update_counts_with_new_posts(spark, tables)).collect())
    assert first == second == sorted(saved_counts.read_totals(spark, path).collect())


def test_profile_merge_rerun_changes_nothing(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    state = f"{scratch}/profiles"
    once = sorted(feed.merge_profile_changes(spark, tables, state).collect())
    twice = sorted(feed.merge_profile_changes(spark, tables, state).collect())
    assert once == twice == sorted(feed.users_current_upsert(spark, tables).collect())


def test_ingest_rerun_adds_nothing(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    table = f"{scratch}/posts"
    n1 = feed.ingest_tweets(spark, tables, table)
    n2 = feed.ingest_tweets(spark, tables, table)
    stored = spark.read.parquet(table)
    assert n2 == 0 and stored.count() == n1 == stored.select("tweet_id").distinct().count()
    assert "created_date" in stored.columns


def test_ingest_after_a_stop_during_commit(spark, data_root, scratch):
    tables, table = f"{data_root}/sf0.001", f"{scratch}/posts"
    # Posts were published, but the run stopped before its marker was written.
    feed.tweet_ingest(spark, tables).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .partitionBy("created_date").parquet(table)
    assert feed.ingest_tweets(spark, tables, table) == 0
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("tweet_id").distinct().count()


def test_histories_partitioned_by_iteration(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    users.write_kmeans_history(spark, tables, f"{scratch}/km")
    graph.write_distance_history(spark, tables, f"{scratch}/dh")
    assert glob.glob(f"{scratch}/km/iteration=1") and glob.glob(f"{scratch}/dh/iteration=1")
    rounds = spark.read.parquet(f"{scratch}/km").select("iteration").distinct().count()
    assert rounds == users.kmeans_history(spark, tables).select("iteration").distinct().count()


def test_per_round_outputs(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    users.follower_kmeans(spark, tables, output_dir=f"{scratch}/centroids")
    graph.graph_hop_distances(spark, tables, output_dir=f"{scratch}/rounds")
    assert glob.glob(f"{scratch}/centroids/round=1/part-*")
    first = _lines(f"{scratch}/rounds/round=1")
    assert first and all("\t" in ln for ln in first)
