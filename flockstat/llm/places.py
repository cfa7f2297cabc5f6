"""Places of rows within groups, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockstat.session import materialize


def add_places(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``place``, a row's number within its group from 0 in ascending ``order``, and ``size``, the group's row count.

    Rows are sorted over ranges, so a large group spreads over many tasks; a
    place is the row's number in its range plus the counts of earlier ranges.
    Nulls come first.  Equal rows get places next to each other.  Group
    columns must not be null.  ``rows`` is read twice, so store it first where
    it is costly.
    """
    by = [*group, *order]
    sort = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    sort = materialize(sort.withColumn("range", F.spark_partition_id()).withColumn("line", F.monotonically_increasing_id()), "sorted-rows")
    ranges = sort.groupBy(*group, "range").agg(F.min("line").alias("first line"), F.count("*").alias("lines"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*group, "range", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first line")).alias("shift"),
                           F.sum("lines").over(whole).alias("size"))
    return sort.join(ranges, [*group, "range"]).withColumn("place", F.col("line") + F.col("shift")).select(*rows.columns, "place", "size")
