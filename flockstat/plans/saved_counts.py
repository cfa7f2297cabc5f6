"""Jobs over saved ``token<TAB>count`` outputs of earlier count runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.plans.posts import word_counts
from flockstat.sources import lines as L
from flockstat.sources.sinks import key_value_lines, write_outputs
from flockstat.sources.tables import read_table


def load_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed saved count lines as typed rows."""
    return L.load_saved_counts(read_table(spark, tables_dir, "count_lines"))


def sort_saved_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Saved count lines ranked by count, least first (then token, file, line).

    With ``output_dir``, ``n<TAB>token`` lines in this order replace the output there.
    """
    ranked = (load_saved_counts(spark, tables_dir).select("n", "token", "file_name", "line_no")
              .orderBy("n", "token", "file_name", "line_no"))
    if output_dir is not None:
        write_outputs({"": key_value_lines(ranked, ["n", "token"])}, output_dir)
    return ranked


def merge_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total per token over all saved batches."""
    return (load_saved_counts(spark, tables_dir).groupBy("token")
            .agg(F.sum("n").cast("bigint").alias("n")))


def add_counts(saved: DataFrame, new: DataFrame) -> DataFrame:
    """Per token, saved total (0 if none) plus new count (0 if none).

    Both sides are aggregated to one row per token first; the union and a
    second aggregation then merge them without a join.
    """
    return (saved.select("token", "n").unionByName(new.select("token", "n"))
            .groupBy("token").agg(F.sum("n").cast("bigint").alias("n")))


def update_counts_with_new_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved totals plus the word counts of the current posts."""
    return add_counts(merge_saved_counts(spark, tables_dir), word_counts(spark, tables_dir))


def upsert_totals(spark: SparkSession, totals_path: str, counts: DataFrame) -> DataFrame:
    """Write ``counts`` as the new version of a totals table keyed by token.

    The table is versioned: each call writes a fresh attempt below
    ``<totals_path>/v=<n+1>`` and then commits it with a marker, and readers
    take the last committed version, so an interrupted write is never seen
    and never has to be removed.  Callers pass the full
    new totals (saved totals plus what is being added), which makes a rerun
    with the same inputs write the same table.
    """
    from flockstat.session import write_marker

    from flockstat.session import attempt_path

    versions = _committed_versions(spark, totals_path)
    nxt = (versions[-1] + 1) if versions else 1
    path = attempt_path(f"{totals_path}/v={nxt}")
    counts.select("token", "n").write.parquet(path)
    write_marker(spark, f"{path}/_COMMITTED")
    return spark.read.parquet(path)


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame | None:
    """The last committed version of a totals table, or None."""
    versions = _committed_versions(spark, totals_path)
    return spark.read.parquet(version_path(spark, totals_path, versions[-1])) if versions else None


def _committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers ``v=<n>`` below ``path`` with a committed attempt."""
    from flockstat.session import list_children

    return sorted(int(n.split("=", 1)[1]) for n in list_children(spark, path)
                  if n.startswith("v=") and version_path(spark, path, int(n.split("=", 1)[1])) is not None)


def version_path(spark: SparkSession, path: str, version: int) -> str | None:
    """The committed attempt folder of version ``version`` below ``path``."""
    from flockstat.session import committed_attempt

    return committed_attempt(spark, f"{path}/v={version}", "_COMMITTED")
