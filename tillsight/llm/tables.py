"""Tables the operators write between steps, so later steps never recompute them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The copy outlives lost executors and cuts the plan: what follows reads files.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
