"""Session-level helpers: where jobs write, and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast. Dimensions (hundreds of labels) and rate
# snapshots (one row per currency) sit far below it; anything bigger is left to Spark's
# planner and adaptive execution, which then shuffles instead.
BROADCAST_ROW_LIMIT = 100_000


# Tables already counted, so one load that joins the same small table several times counts it
# once. Held weakly: an entry goes when its frame does.
_COUNTED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` holds at most ``limit`` rows (one small counting job per frame)."""
    known = _COUNTED.get(df)
    if known is None or known[0] != limit:
        known = (limit, df.limit(limit + 1).count() <= limit)
        _COUNTED[df] = known
    return known[1]


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, source: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``limit`` rows.

    ``source`` may name the table ``df`` was projected from (no more rows than it), so the
    check of one stored table serves every projection of it. The check is meant for tables
    read from storage (rate snapshots, label seeds); when the table is larger the frame is
    returned unhinted and a join on it becomes a shuffle join. Small frames derived inside a
    job are left to adaptive execution, which broadcasts a join side once its measured
    shuffle output is small.
    """
    return F.broadcast(df) if is_small(source if source is not None else df, limit) else df


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints that jobs write as they run.

    It is the session's checkpoint directory (``spark.checkpoint.dir``), which a cluster
    points at shared storage. Only a local-mode session without one gets a fresh
    temporary folder, set as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="surveystar-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = sc.getCheckpointDir()
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    root = work_root(spark)
    return _join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def lasting_dir(spark: SparkSession, name: str, source: str) -> str:
    """A folder that later sessions find again, for what jobs keep about the tables at ``source``.

    It lies under ``spark.checkpoint.dir``; without that setting it lasts as long as the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or work_root(spark)
    return _join(root, f"{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}")


# Where each stored frame lies, so that ``discard`` removes exactly what ``stored`` wrote.
_STORED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system it lies on, as Hadoop objects."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as a Parquet table under the work root and return the table.

    This cuts the lineage: the rows are computed once, every executor can read them, and a
    lost executor costs no recomputation of earlier steps. The files go when the session's
    JVM ends, or earlier through ``discard``.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    where, fs = hadoop_path(spark, path)
    df.write.parquet(path)
    fs.deleteOnExit(where)
    table = spark.read.schema(df.schema).parquet(path)
    _STORED[table] = path
    return table


def discard(df: DataFrame) -> None:
    """Remove the files of a table that ``stored`` wrote; nothing may read it afterwards."""
    path = _STORED.pop(df, None)
    if path is not None:
        where, fs = hadoop_path(df.sparkSession, path)
        fs.delete(where, True)


def _join(root: str, leaf: str) -> str:
    if "://" in root or root.startswith("file:"):
        return root.rstrip("/") + "/" + leaf
    return os.path.join(root, leaf)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the Parquet tables stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(_join(folder, f"{name}.parquet"))

