"""Session-level settings the operators rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, streaming progress, saved models and job outputs live under it,
    so every executor can reach them and a lost executor loses nothing.  Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="tillsight-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Unlike a checkpoint, the copy knows its real size, which matters where many steps follow.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def input_fingerprint(spark: SparkSession, paths: list[str], settings: str = "") -> str:
    """A short digest of settings and of input paths with their sizes and modification times.

    Used to key results cached in the shared folder to the data and settings they came from.
    """
    import hashlib

    parts = [settings]
    for path in paths:
        p, fs = _fs_path(spark, path)
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            status = fs.getFileStatus(p)
            parts.append(f"{path}|{summary.getLength()}|{status.getModificationTime()}")
        else:
            parts.append(f"{path}|missing")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]
