"""Readers for the capture's tables and the first-delivery view of the feed.

Tables are Parquet; ``tables_dir`` is a folder holding ``<name>.parquet``.
Readers return lazy DataFrames, so the optimizer prunes columns and pushes
filters into the scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TWEET_COLUMNS = [
    "tweet_id", "user_id", "created_at", "received_at",
    "lang", "client", "retweet_of_id", "text",
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the capture."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def first_deliveries(tweets: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per tweet_id: the delivered copy with the least received_at,
    then the least text (null text last), then the other columns in table order.

    The feed redelivers some posts, immediately or much later.  This keeps the
    first delivery of each post.  It shuffles once on tweet_id; Spark inserts a
    per-partition top-1 (``WindowGroupLimit``) before the exchange, so copies
    that meet in one input split are dropped before they cross the network.
    ``columns`` selects what to keep besides tweet_id (default: all), which
    lets the scan read only those columns.
    """
    keep = [c for c in (columns or TWEET_COLUMNS) if c != "tweet_id"]
    # Columns after the last one kept can't change what is returned.
    others = [c for c in TWEET_COLUMNS if c not in ("tweet_id", "received_at", "text")]
    ties = others[:max((others.index(c) + 1 for c in keep if c in others), default=0)]
    needed = ["tweet_id"] + sorted({*keep, *ties, "received_at", "text"})
    order = Window.partitionBy("tweet_id").orderBy(*[F.col(c).asc_nulls_last() for c in ("received_at", "text", *ties)])
    ranked = tweets.select(*needed).withColumn("_delivery", F.row_number().over(order))
    return ranked.where(F.col("_delivery") == 1).select("tweet_id", *keep)


def read_posts(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The feed's posts, one row per tweet_id (first delivery)."""
    return first_deliveries(read_table(spark, tables_dir, "tweets"), columns)
