"""Session-level helpers: shared checkpoint folder and scratch locations.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` or by writing
a table under the folder named by ``spark.checkpoint.dir``.  On a cluster that
folder must be shared storage, so the library never invents one there; only a
local-mode session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the base checkpoint folder, registering it with the context.

    The value of ``spark.checkpoint.dir`` wins.  Without it, a local-mode
    session gets a temporary folder; any other master raises, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder)"
            )
        root = sc.getCheckpointDir() or tempfile.mkdtemp(prefix="flockstat-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/flockstat/{label}-{uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem object and Path for ``path`` (any scheme)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def write_marker(spark: SparkSession, path: str, content: str = "") -> None:
    """Create a small file that appears with its whole content, to serve as a commit marker."""
    fs, jpath = hadoop_fs(spark, path)
    _, partial = hadoop_fs(spark, f"{path.rpartition('/')[0]}/_partial-{uuid.uuid4().hex}")
    out = fs.create(partial, False)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(partial, jpath) and not fs.exists(jpath):
        raise OSError(f"can't write {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def attempt_path(base: str) -> str:
    """A fresh folder below ``base`` for one attempt at writing a version.

    Versioned state (rounds, batches, totals) is never overwritten: a retry
    after a failure writes a new attempt next to the partial one, and readers
    take an attempt that carries the commit marker.  So nothing written by an
    earlier run is ever removed.
    """
    return f"{base.rstrip('/')}/attempt={uuid.uuid4().hex}"


def committed_attempt(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """An attempt folder below ``base`` holding ``marker``, or None.

    Every committed attempt of one version holds the same rows (the version
    is a function of committed inputs), so any of them may be read.
    """
    for name in sorted(list_children(spark, base)):
        if name.startswith("attempt=") and path_exists(spark, f"{base}/{name}/{marker}"):
            return f"{base}/{name}"
    return None


def materialize(df, label: str):
    """Write ``df`` once below the checkpoint root and return it read back.

    Used where one intermediate feeds several branches of a plan: Spark does
    not share work between branches unless their exchanges are identical, so
    an expensive shared input is computed once and re-read instead.  The
    written table also cuts the lineage, so losing an executor later does
    not recompute it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def not_broadcast(df):
    """``df`` for a join in a loop over a large graph.

    Files of one short row per node look small enough to be sent whole through
    the driver to every executor, which each round would repeat.  With this
    hint both sides are dealt over the tasks instead.
    """
    return df.hint("shuffle_hash")
