"""Session helpers: shared folders for job outputs, and file listings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    On a cluster this is the folder the deployment names in
    ``spark.checkpoint.dir`` (visible to every executor), or one set on the
    context.  A local session without either gets a fresh local folder; on a
    cluster that is an error, since executors could not see it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    # Unset: the session's own checkpoint folder (a subfolder Spark makes
    # under a fresh local folder the first time) serves every later call.
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventmap-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root for one run.

    Nothing is created here; writers create it.  Returned DataFrames read
    such folders lazily, so runs leave them in place.
    """
    return f"{shared_root(spark)}/eventmap/{label}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path`` and the path object, for listings."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the entries that match a Hadoop glob (no file contents read)."""
    fs, jpath = hadoop_fs(spark, pattern)
    statuses = fs.globStatus(jpath)
    if statuses is None:
        return []
    return sorted(s.getPath().getName() for s in statuses)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back: the work is done once, survives
    lost executors, and the planner knows the table's real size."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
