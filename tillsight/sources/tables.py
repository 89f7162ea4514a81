"""Readers for the stored tables (Parquet) and the shared transaction preparation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TXN_LINES = "txn_lines"
CSV_DROPS = "csv_drops"
SCORE_REQUESTS = "score_requests"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_txn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TXN_LINES)


def spend_columns(df: DataFrame) -> list[str]:
    """Every column whose name ends in ``_spend`` (any case), except a total."""
    return [c for c in df.columns if c.lower().endswith("_spend") and c.lower() != "total_spend"]


def revenue_column(df: DataFrame) -> Column:
    """Revenue of a line as the sales reports define it.

    An existing ``total_spend`` column wins; otherwise every ``*_spend`` column
    is added with nulls as 0.  The result stays decimal when the inputs are, so
    sums do not depend on partition order.
    """
    if "total_spend" in df.columns:
        return F.col("total_spend")
    cols = spend_columns(df)
    if not cols:
        raise ValueError("no total_spend or *_spend columns found")
    total = None
    for name in cols:
        term = F.coalesce(F.col(name), F.lit(0))
        total = term if total is None else total + term
    return total


def strict_total_column(df: DataFrame, lenient: bool = False) -> Column:
    """Online plus offline spend of a line, null when either is null.

    With ``lenient`` an absent channel column counts as 0.  An existing
    ``total_spend`` column wins.
    """
    if "total_spend" in df.columns:
        return F.col("total_spend")
    parts = []
    for name in ("online_spend", "offline_spend"):
        if name in df.columns:
            parts.append(F.col(name))
        elif lenient:
            parts.append(F.lit(0))
        else:
            raise ValueError(f"column {name} missing")
    return parts[0] + parts[1]
