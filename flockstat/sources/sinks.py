"""Text outputs of the batch programs, written with Spark's text writer.

A rerun replaces earlier output without deleting anything: every run writes a
new folder ``run=<number>-<id>`` below the output path and marks it when all of
it is there.  ``read_output`` and ``latest_output`` take the newest marked run,
so readers see the new lines only, never a mixture, and after a run that failed
still those of the run before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.session import list_children, path_exists, write_marker

UNREACHED = 125
_DONE = "_COMPLETE"


def _runs(spark: SparkSession, path: str) -> list[str]:
    """Names of all runs below ``path``, complete or not, oldest first."""
    return sorted(name for name in list_children(spark, path) if name.startswith("run="))


def write_outputs(outputs: dict[str, DataFrame], path: str) -> str:
    """Write one or more outputs as a new run below ``path`` and return the run's folder.

    ``outputs`` are DataFrames of lines by subfolder name; the name ``""``
    puts an output into the run's folder itself.  All of them replace the
    earlier ones at once, when the last is written.
    """
    path = path.rstrip("/")
    spark = next(iter(outputs.values())).sparkSession
    runs = _runs(spark, path)
    number = 1 + int(runs[-1][len("run="):].partition("-")[0]) if runs else 1
    run = f"{path}/run={number:09d}-{uuid.uuid4().hex}"
    for name, lines in outputs.items():
        lines.write.text(f"{run}/{name}".rstrip("/"))
    write_marker(spark, f"{run}/{_DONE}")
    return run


def latest_output(spark: SparkSession, path: str, name: str = "") -> str | None:
    """The folder of the newest complete output ``name`` below ``path``, or None."""
    path = path.rstrip("/")
    complete = [run for run in _runs(spark, path) if path_exists(spark, f"{path}/{run}/{_DONE}")]
    return f"{path}/{complete[-1]}/{name}".rstrip("/") if complete else None


def read_output(spark: SparkSession, path: str, name: str = "") -> DataFrame:
    """The lines (``value``) of the newest complete output ``name`` below ``path``; none if there is no output."""
    folder = latest_output(spark, path, name)
    return spark.createDataFrame([], "value string") if folder is None else spark.read.text(folder)


def _as_text(c: str) -> F.Column:
    return F.col(c).cast("string")


def key_value_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """``c1<TAB>c2...`` lines, one per row."""
    return df.select(F.concat_ws("\t", *[_as_text(c) for c in columns]).alias("value"))


def count_lines(counts: DataFrame, key: str = "token") -> DataFrame:
    """``token<TAB>n`` lines."""
    return key_value_lines(counts, [key, "n"])


def sorted_count_lines(counts: DataFrame, key: str = "token") -> DataFrame:
    """``n<TAB>token`` lines, n ascending then token; ordered across part files."""
    return key_value_lines(counts.select("n", key).orderBy(F.col("n").asc(), F.col(key).asc()), ["n", key])


def pair_report_lines(report: DataFrame, files: int = 2) -> DataFrame:
    """``word,neighbor<TAB>value`` lines for at most ``files`` files.

    Rows are hash-partitioned by word, so all of a word's rows share a file;
    within a file the order is word, the ``*`` marginal row, then neighbours
    in binary order (``#`` sorts before ``*`` in ASCII, hence the flag).
    """
    return (report.repartition(files, "word")
            .sortWithinPartitions(F.col("word"), (F.col("neighbor") != "*"), F.col("neighbor"))
            .select(F.concat(F.col("word"), F.lit(","), F.col("neighbor"), F.lit("\t"),
                             F.col("value").cast("string")).alias("value")))


def pair_list_lines(lists: DataFrame, files: int = 2) -> DataFrame:
    """The lines of ``pair_report_lines`` from one row per word: (word, total, neighbors in binary order).

    All lines of a word are one text, made before the words are brought
    together, so the few tasks that write the files sort words and not pairs.
    """
    lines = F.transform("neighbors", lambda e: F.concat("word", F.lit(","), e["neighbor"], F.lit("\t"), e["value"].cast("string")))
    first = F.concat("word", F.lit(",*\t"), F.col("total").cast("string"))
    texts = lists.select("word", F.array_join(F.concat(F.array(first), lines), "\n").alias("value"))
    return texts.repartition(files, "word").sortWithinPartitions("word").select("value")


def stripe_list_lines(lists: DataFrame) -> DataFrame:
    """The lines of ``stripe_lines`` from one row per word: (word, total, neighbors in binary order)."""
    entries = F.transform("neighbors", lambda e: F.concat(e["neighbor"], F.lit(","), e["value"].cast("string"), F.lit(";")))
    return lists.select(F.concat("word", F.lit("\t"), F.array_join(entries, "")).alias("value"))


def stripe_text(stripe: str) -> F.Column:
    """``k,v;k,v;`` with entries by key ascending; an empty map gives ``""``."""
    entries = F.array_sort(F.map_entries(F.col(stripe)))
    parts = F.transform(entries, lambda e: F.concat(e["key"], F.lit(","), e["value"].cast("string"), F.lit(";")))
    return F.array_join(parts, "")


def stripe_lines(stripes: DataFrame) -> DataFrame:
    """``word<TAB>k,v;k,v;`` lines."""
    return stripes.select(F.concat(F.col("word"), F.lit("\t"), stripe_text("stripe")).alias("value"))


def write_counts(counts: DataFrame, path: str, key: str = "token") -> str:
    """Replace the output at ``path`` by ``token<TAB>n`` lines."""
    return write_outputs({"": count_lines(counts, key)}, path)


def write_sorted_counts(counts: DataFrame, path: str, key: str = "token") -> str:
    """Replace the output at ``path`` by ``n<TAB>token`` lines, n ascending then token."""
    return write_outputs({"": sorted_count_lines(counts, key)}, path)


def write_pair_report(report: DataFrame, path: str, files: int = 2) -> str:
    """Replace the output at ``path`` by sorted ``word,neighbor<TAB>value`` lines in at most ``files`` files."""
    return write_outputs({"": pair_report_lines(report, files)}, path)


def write_stripes(stripes: DataFrame, path: str) -> str:
    """Replace the output at ``path`` by ``word<TAB>k,v;k,v;`` lines."""
    return write_outputs({"": stripe_lines(stripes)}, path)


def write_graph(nodes: DataFrame, path: str, unreached: int = UNREACHED) -> None:
    """Write ``id<TAB>distance n1:n2:`` lines to a new folder; a null distance is written as ``unreached``.

    A real distance of that value is written as it is.  Where the files are
    read back, choose a value that no path reaches.
    """
    dist = F.coalesce(F.col("distance"), F.lit(unreached))
    adj = F.array_join(F.transform("neighbors", lambda n: F.concat(n.cast("string"), F.lit(":"))), "")
    nodes.select(F.concat(F.col("node_id").cast("string"), F.lit("\t"), dist.cast("string"),
                          F.lit(" "), adj).alias("value")).write.text(path)
