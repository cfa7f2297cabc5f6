"""Feed ingestion, delivery quality and the account change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from flockstat.operators import changes
from flockstat.plans.posts import utc_date
from flockstat.session import list_children
from flockstat.sources.tables import TWEET_COLUMNS, first_deliveries, read_table


def tweet_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean post table: first delivery of each post plus its UTC created_date."""
    posts = first_deliveries(read_table(spark, tables_dir, "tweets"))
    return posts.withColumn("created_date", utc_date("created_at"))


def ingest_tweets(spark: SparkSession, tables_dir: str, table_path: str) -> int:
    """Append the feed's new posts to a post table partitioned by created_date.

    Posts already in the table are skipped (anti-join on tweet_id) whenever
    it holds any files, so neither a rerun on the same input nor a restart
    after a stop during the commit adds a post twice.  Returns the number of
    posts appended, counted while they are written.
    """
    fresh = tweet_ingest(spark, tables_dir)
    if any(name.startswith("created_date=") for name in list_children(spark, table_path)):
        have = spark.read.parquet(table_path).select("tweet_id")
        fresh = fresh.join(have, "tweet_id", "left_anti")
    appended = Observation()
    fresh.observe(appended, F.count(F.lit(1)).alias("n")).write.mode("append").partitionBy("created_date").parquet(table_path)
    return appended.get["n"]


def feed_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of posting: deliveries, posts, redeliveries, late posts, deleted bodies."""
    tweets = read_table(spark, tables_dir, "tweets").select("tweet_id", "created_at", "received_at", "text")
    by_post = Window.partitionBy("tweet_id")
    first = by_post.orderBy(F.col("received_at").asc(), F.col("text").asc_nulls_last())
    posts = (tweets.withColumn("_copies", F.count(F.lit(1)).over(by_post))
             .withColumn("_rank", F.row_number().over(first))
             .where(F.col("_rank") == 1))
    late = (F.unix_micros("received_at") - F.unix_micros("created_at")) > F.lit(3_600_000_000)
    return (posts.groupBy(utc_date("created_at").alias("day"))
            .agg(F.sum("_copies").cast("bigint").alias("deliveries"),
                 F.count(F.lit(1)).alias("posts"),
                 F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_posts"),
                 F.sum(F.when(F.col("text").isNull(), 1).otherwise(0)).cast("bigint").alias("null_text_posts"))
            .select("day", "deliveries", "posts", (F.col("deliveries") - F.col("posts")).alias("redelivered"),
                    "late_posts", "null_text_posts"))


def users_current_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's current state after applying the whole change feed."""
    users = read_table(spark, tables_dir, "users").select("user_id", *changes.FIELDS)
    events = read_table(spark, tables_dir, "user_updates")
    summary = changes.merge_summaries(changes.base_rows(users).unionByName(changes.event_rows(events)))
    return changes.current_profiles(summary)


__all__ = ["TWEET_COLUMNS", "tweet_ingest", "ingest_tweets", "feed_delivery_report", "users_current_upsert"]


def merge_profile_changes(spark: SparkSession, tables_dir: str, state_path: str) -> DataFrame:
    """Merge the change feed into a stored profile table keyed by user_id.

    The stored table holds the mergeable per-account summaries (see
    ``operators.changes``) as committed versions below ``state_path``; the
    current profiles are derived from the latest one.  Merging the same
    events again yields the same summaries, so a rerun changes nothing.
    """
    from flockstat.plans.saved_counts import _committed_versions, version_path
    from flockstat.session import attempt_path

    versions = _committed_versions(spark, state_path)
    if versions:
        prev = spark.read.parquet(version_path(spark, state_path, versions[-1]))
    else:
        users = read_table(spark, tables_dir, "users").select("user_id", *changes.FIELDS)
        prev = changes.base_rows(users)
    events = read_table(spark, tables_dir, "user_updates")
    merged = changes.merge_summaries(prev.select(*changes.SUMMARY_COLUMNS).unionByName(changes.event_rows(events)))
    nxt = (versions[-1] + 1) if versions else 1
    path = attempt_path(f"{state_path}/v={nxt}")
    merged.write.parquet(path)
    from flockstat.session import write_marker
    write_marker(spark, f"{path}/_COMMITTED")
    return changes.current_profiles(spark.read.parquet(path))
