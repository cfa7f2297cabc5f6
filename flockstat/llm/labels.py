"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


#: Bytes of text in a sample that models are fitted to on one machine.
SAMPLE_BYTES = 32_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, learn_from: Column, most_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` documents, half of either label where there are enough.

    Of these, whole texts are taken in an order that doesn't depend on them,
    up to ``most_bytes`` in all, so memory doesn't follow their length.

    ``learn_from`` says which rows of ``labels`` may be used.  The sample is
    the same in every run.  Only its ids are sent to all tasks.
    """
    usable = labels.where(learn_from & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    halves = [usable.where(F.col("label") == value).orderBy(order, "doc_id").limit(rows // 2) for value in (0, 1)]
    chosen = halves[0].union(halves[1])
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    # At most ``rows`` documents, so one task can add up their lengths.
    so_far = F.sum(F.octet_length("text").cast("long")).over(Window.orderBy(order, "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    return texts.withColumn("bytes so far", so_far).where(F.col("bytes so far") <= most_bytes).orderBy(order, "doc_id").select("text", "label")
