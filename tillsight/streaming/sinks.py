"""Versioned table sink for micro-batch upserts.

Each micro-batch writes a complete new version of the table to
``{path}/v={batch_id}`` and marks it committed.  A batch builds on the latest
committed version older than itself, so when Structured Streaming replays a
batch after a failure, the replay overwrites the same version and nothing is
counted twice; together with the query's checkpoint, a restart neither loses
nor repeats rows.  Readers take the latest committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_MARK = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the committed versions under ``path``, ascending."""
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix(f"/{_MARK}")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_before(spark: SparkSession, path: str, batch_id: int) -> int | None:
    older = [v for v in committed_versions(spark, path) if v < batch_id]
    return older[-1] if older else None


def read_version(spark: SparkSession, path: str, version: int | None, schema: str) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v={version}")


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The latest committed version (an empty frame before the first batch)."""
    versions = committed_versions(spark, path)
    return read_version(spark, path, versions[-1] if versions else None, schema)


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one version and mark it committed (overwriting a replayed batch)."""
    spark = df.sparkSession
    target = f"{path}/v={batch_id}"
    df.write.mode("overwrite").parquet(target)
    p, fs = _fs(spark, f"{target}/{_MARK}")
    fs.create(p, True).close()


def upsert_by_key(current: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key did not change, plus all ``changed`` rows."""
    return current.join(changed.select(*keys), keys, "left_anti").unionByName(changed)
