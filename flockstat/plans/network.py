"""How the follow graph and the mention graph are knit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.operators.communities import communities
from flockstat.operators.network import core_numbers, reachable_pairs, triangle_counts, undirected, weighted_distances
from flockstat.plans.follows import spread_edges
from flockstat.plans.posts import mention_graph_edges
from flockstat.session import materialize
from flockstat.sources.tables import read_table


def _contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts of which either follows the other."""
    return undirected(spread_edges(read_table(spark, tables_dir, "follows")))


def degrees_of_separation(spark: SparkSession, tables_dir: str, precision: int = 11) -> DataFrame:
    """About how many ordered pairs of accounts lie within each number of follow hops, until no more pairs are reached."""
    pairs = reachable_pairs(spread_edges(read_table(spark, tables_dir, "follows")), precision)
    return spark.createDataFrame(list(enumerate(pairs, 1)), "hops int, pairs bigint")


def follow_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account its contacts, the pairs of them that are contacts too, and their share of all such pairs."""
    found = triangle_counts(_contacts(spark, tables_dir))
    possible = F.col("degree") * (F.col("degree") - 1) / 2
    return found.select(F.col("node").alias("user_id"), F.col("degree").alias("neighbors"), "triangles",
                        F.when(F.col("degree") > 1, F.col("triangles") / possible).alias("clustering"))


def follow_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each account sits in densely connected parts of the follow graph."""
    return core_numbers(_contacts(spark, tables_dir)).select(F.col("node").alias("user_id"), F.col("core").cast("int").alias("core"))


def follow_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The community of each account: a group with many follows inside and few to the rest, named by its least id."""
    found, _ = communities(_contacts(spark, tables_dir))
    return found.select(F.col("node").alias("user_id"), F.col("community").alias("community_id"))


def closest_accounts_by_mentions(spark: SparkSession, tables_dir: str, source: int | None = None) -> DataFrame:
    """Distances over chains of mentions, in which an edge is the shorter the more two accounts mention each other.

    By default from the account with most mentions (ties: least id).
    """
    mentions = materialize(mention_graph_edges(spark, tables_dir), "mention-edges")
    if source is None:
        most = mentions.groupBy("mentioned_id").agg(F.sum("n").alias("n")).orderBy(F.col("n").desc(), "mentioned_id").first()
        if most is None:
            return spark.createDataFrame([], "user_id bigint, distance double")
        source = most[0]
    both = mentions.select("author_id", "mentioned_id", "n").union(mentions.select("mentioned_id", "author_id", "n")).toDF("src", "dst", "n")
    edges = both.where("src <> dst").groupBy("src", "dst").agg((F.lit(1.0) / F.sum("n")).alias("length"))
    return weighted_distances(edges, source).withColumnRenamed("node", "user_id")
