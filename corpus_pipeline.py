"""The training-text pipeline: from raw documents to token ids.

``STAGES`` lists the stages in order.  Each takes the documents that the stage
before kept and returns those it keeps, with its changes made; the last
returns token ids.  ``run`` applies them to the ``documents`` table and writes
what each stage returns below the checkpoint folder, so a later failure never
repeats an earlier stage.

Rows without a ``doc_id`` pass through the stages that compare documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm.bpe import WORD_TOKENIZER, encode_texts
from flockstat.llm.decontamination import remove_item_passages
from flockstat.llm.jaccard_join import BROADCAST_IDS, similar_classes
from flockstat.llm.passage_dedup import remove_repeated_passages
from flockstat.llm.quality_rules import apply_quality_rules
from flockstat.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return apply_quality_rules(docs, only_kept=True).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that are near-copies of each other, keep the one with the smallest id.

    Of rows with the same id and text one stays; an id's different texts all stay.
    """
    copies = materialize(similar_classes(docs).where("component_id <> doc_id").select("doc_id"), "near-copies")
    if copies.count() <= BROADCAST_IDS:
        copies = F.broadcast(copies)
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    several = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    number = several.count()
    if not number:
        return kept
    if number <= BROADCAST_IDS:
        several = F.broadcast(several)
    once = kept.join(several, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(several, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; ``n_chars`` follows the text."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items and drop documents that are mostly such text."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return remove_item_passages(docs, items).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-copies", keep_one_of_each_class),
    ("repeated passages", remove_shared_passages),
    ("benchmark passages", remove_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the token ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
