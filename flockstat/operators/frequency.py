"""Occurrence counts and rankings.

Counting is ``explode`` followed by a grouped count: Spark aggregates each
partition before the shuffle, so a hot token costs one row per partition on
the wire, whatever its frequency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_values(df: DataFrame, array_col: str | Column, name: str = "token",
                   keep: list[str] | None = None) -> DataFrame:
    """One row per array element (repeats kept), with the ``keep`` columns."""
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    return df.select(*(keep or []), F.explode(arr).alias(name))


def count_occurrences(values: DataFrame, keys: list[str] | str = "token") -> DataFrame:
    """Occurrences per distinct key: ``keys..., n bigint``."""
    keys = [keys] if isinstance(keys, str) else keys
    return values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def by_frequency(counts: DataFrame, key: str = "token") -> DataFrame:
    """``(n, key)`` ordered by n ascending, then key in binary order.

    This is a global sort: Spark range-partitions on (n, key) so the output is
    ordered across partitions, with no single-task bottleneck.
    """
    return counts.select("n", key).orderBy(F.col("n").asc(), F.col(key).asc())


def top_k(counts: DataFrame, k: int, key: str = "token", rank_col: str = "rank") -> DataFrame:
    """The k rows with greatest n (ties by key ascending), ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most k rows per partition; the ranking window then sees only
    those k rows.
    """
    order = [F.col("n").desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in counts.columns])


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``.

    A ``row_number() <= k`` filter lets Spark run a partial top-k in every
    input partition before the shuffle, so even a hot group sends at most k
    rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def heavy_hitters_by_scalar(counts: DataFrame, keys: list[str], share: float,
                            total: Column | None = None) -> DataFrame:
    """Rows whose n is at least ``share`` of the total n, reported with est = n.

    The counts are exact: partial aggregation already shrinks the shuffle to
    one row per distinct key and partition, so a sketch would save little,
    and exact counts meet any error bound.  The total is a scalar subquery,
    by default over ``counts``; a caller that knows a cheaper way to get the
    same total passes it as ``total``.
    """
    if total is None:
        total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select(*keys, F.col("n").alias("est"))
