"""Loaders for the raw line-oriented exports.

* user exports: ``name,followers`` lines;
* adjacency snapshots: ``node distance n1:n2:...:`` lines;
* saved counts: ``token<TAB>count`` lines.

Each loader takes a DataFrame of ``(file_name, line_no, line)`` rows, so it
works equally on a table of lines or on files read with ``read_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.functions.parse import fields, strict_int, strict_long, strip_control, try_long

UNREACHED = 125


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``(file_name, line_no, line)`` rows.

    Line numbers come from a per-file window over the position in the file;
    files are the unit of order, so this shuffles by file name.
    """
    from pyspark.sql import Window

    raw = (spark.read.text(path)
           .select(F.input_file_name().alias("file_name"),
                   F.monotonically_increasing_id().alias("_pos"),
                   F.col("value").alias("line")))
    w = Window.partitionBy("file_name").orderBy("_pos")
    return raw.select("file_name", F.row_number().over(w).cast("bigint").alias("line_no"), "line")


# ---------------------------------------------------------------- users

def _user_fields(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), ",", -1)
    return lines.select(
        "file_name", "line_no", "line",
        F.get(parts, 0).alias("_name"),
        F.get(parts, 1).alias("_raw_count"),
    ).withColumn("_count_text", strip_control("_raw_count")) \
     .withColumn("_followers", try_long("_count_text"))


def load_users(lines: DataFrame) -> DataFrame:
    """Typed users ``(file_name, line_no, user_name, followers)``.

    The name is the text before the first comma; the count is the second
    comma-separated field, stripped of surrounding blanks and control
    characters, and must be a base-10 64-bit integer.  Lines that fail this
    are dropped (see ``user_line_rejects``).  There is no quoting.
    """
    parsed = _user_fields(lines)
    return parsed.where(F.col("_followers").isNotNull()).select(
        "file_name", "line_no", F.col("_name").alias("user_name"), F.col("_followers").alias("followers"))


def user_line_rejects(lines: DataFrame) -> DataFrame:
    """The lines ``load_users`` drops, with a short reason."""
    parsed = _user_fields(lines)
    t = F.col("_count_text")
    reason = (F.when(F.trim(F.col("line")) == "", "blank line")
              .when(F.col("_raw_count").isNull(), "no comma")
              .when(t == "", "empty count")
              .when(F.lower(t) == "followers", "header line")
              .when(t.rlike(r"^[+-]?[0-9]+$"), "count does not fit 64 bits")
              .when(t.rlike(r"^[+-]?[0-9]*\.[0-9]*$"), "decimal count")
              .otherwise("count is not an integer"))
    return parsed.where(F.col("_followers").isNull()).select(
        "file_name", "line_no", "line", reason.alias("reason"))


# ---------------------------------------------------------------- graph

def parse_graph_lines(lines: DataFrame, unreached: int | None = UNREACHED) -> DataFrame:
    """One row per non-blank adjacency line.

    Columns: file_name, line_no, node_id, distance (null for the ``unreached``
    sentinel), neighbors (array<bigint>, empty pieces ignored, as written).
    Non-numeric ids or distances fail the job.
    """
    f = fields("line", " \\t")
    parsed = lines.select("file_name", "line_no", f.alias("_f")).where(F.size("_f") > 0)
    dist = strict_long(F.get(F.col("_f"), 1), "distance")
    if unreached is not None:
        dist = F.when(dist == F.lit(unreached), F.lit(None).cast("bigint")).otherwise(dist)
    pieces = F.filter(F.split(F.coalesce(F.get(F.col("_f"), 2), F.lit("")), ":", -1), lambda p: p != "")
    neighbors = F.transform(pieces, lambda p: strict_long(p, "neighbour id"))
    return parsed.select(
        "file_name", "line_no",
        strict_long(F.get(F.col("_f"), 0), "node id").alias("node_id"),
        F.when(F.size("_f") > 1, dist).alias("distance"),
        neighbors.alias("neighbors"),
    )


def graph_edges_from_lines(parsed: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)``; self-edges kept."""
    return (parsed.select(F.col("node_id").alias("src"), F.explode("neighbors").alias("dst"))
            .distinct())


def load_graph(parsed: DataFrame) -> DataFrame:
    """One row per node: least start distance, sorted distinct out-neighbours.

    Nodes seen only as a neighbour get a null distance and no neighbours.
    Lines of one node are merged: distances by minimum, adjacency by union.
    """
    edges = graph_edges_from_lines(parsed)
    out = edges.groupBy(F.col("src").alias("node_id")).agg(
        F.array_sort(F.collect_list("dst")).alias("neighbors"))
    starts = parsed.groupBy("node_id").agg(F.min("distance").alias("distance"))
    dangling = edges.select(F.col("dst").alias("node_id")).distinct()
    ids = starts.select("node_id").unionByName(dangling).distinct()
    return (ids.join(starts, "node_id", "left").join(out, "node_id", "left")
            .select("node_id", "distance",
                    F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors")))


def start_distances(parsed: DataFrame) -> DataFrame:
    """``(node_id, distance)`` for nodes with a start distance (least over lines)."""
    return (parsed.where(F.col("distance").isNotNull())
            .groupBy("node_id").agg(F.min("distance").alias("distance")))


def graph_node_ids(parsed: DataFrame) -> DataFrame:
    """Every node id seen as a line's node or as a neighbour."""
    mine = parsed.select("node_id")
    theirs = parsed.select(F.explode("neighbors").alias("node_id"))
    return mine.unionByName(theirs).distinct()


# ---------------------------------------------------------------- counts

def load_saved_counts(lines: DataFrame) -> DataFrame:
    """Saved ``token<TAB>count`` lines as ``(file_name, line_no, token, n)``.

    A line is kept if it splits into exactly two fields on runs of space, tab,
    CR, LF and FF.  The count must then be a base-10 32-bit integer, or the
    job fails.
    """
    f = fields("line", " \\t\\r\\n\\f")
    parsed = lines.select("file_name", "line_no", f.alias("_f")).where(F.size("_f") == 2)
    return parsed.select("file_name", "line_no",
                         F.get(F.col("_f"), 0).alias("token"),
                         strict_int(F.get(F.col("_f"), 1), "count").alias("n"))
