"""Cohort retention: of the customers who first bought in a month, how many buy again later.

A customer's cohort is the calendar month of their first dated purchase.  For
each cohort and each later month with any activity from it, the table counts
the cohort's customers with a dated purchase in that month.  Lines without a
date or customer are left out, as they cannot be placed in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Active customers per (cohort month, months since the cohort month).

    Columns: cohort_month date, months_since int (0 is the cohort month
    itself), customers bigint, cohort_size bigint, retention double
    (customers / cohort_size).

    Lines collapse to distinct (customer, month) pairs map-side first, so a
    customer with a large share of the lines becomes at most one row per
    month before anything is keyed by customer.
    """
    active = (
        tx.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("customer_id", F.trunc("transaction_date", "month").alias("month"))
        .distinct()
    )
    # A customer's window holds one row per active month.
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    counts = (
        active.select("month", cohort.alias("cohort_month"))
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )
    # Every cohort customer is active in month 0, so that row is the cohort size.
    sizes = Window.partitionBy("cohort_month")
    cohort_size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(sizes)
    return counts.select(
        "cohort_month",
        "months_since",
        "customers",
        cohort_size.alias("cohort_size"),
        (F.col("customers") / cohort_size).alias("retention"),
    )


# Reference SQL (DuckDB) over a ``txn_lines`` view.
COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m
  FROM txn_lines WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
c AS (SELECT m, min(m) OVER (PARTITION BY customer_id) AS cohort FROM active),
g AS (
  SELECT cohort AS cohort_month, CAST(date_diff('month', cohort, m) AS INT) AS months_since,
         CAST(count(*) AS BIGINT) AS customers
  FROM c GROUP BY cohort, m)
SELECT g.cohort_month, g.months_since, g.customers, s.customers AS cohort_size,
       g.customers / s.customers AS retention
FROM g JOIN g AS s ON s.cohort_month = g.cohort_month AND s.months_since = 0
"""
