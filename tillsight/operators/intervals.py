"""Days between a customer's consecutive sales: per segment, and customers overdue by their own rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.rfm import RFM_SEGMENTS_SQL, rfm_segments, whole_days


def sale_intervals(tx: DataFrame) -> DataFrame:
    """One row per pair of consecutive sales: customer_id and whole ``days`` between them.

    A customer's sale is a distinct transaction id with its earliest date.  Sales are put in
    order month by month and the months are then joined end to end, so a customer with a
    large share of all sales is spread over many tasks.
    """
    sales = (
        tx.dropna(subset=["customer_id", "transaction_id", "transaction_date"])
        .groupBy("customer_id", "transaction_id")
        .agg(F.min("transaction_date").alias("at"))
        .withColumn("month", F.trunc("at", "month"))
    )
    in_month = Window.partitionBy("customer_id", "month").orderBy("at")
    within = sales.select("customer_id", F.lag("at").over(in_month).alias("before"), "at")
    months = sales.groupBy("customer_id", "month").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("customer_id").orderBy("month"))
    across = months.select("customer_id", earlier.alias("before"), "at")
    pairs = within.unionByName(across).where(F.col("before").isNotNull())
    return pairs.select("customer_id", whole_days(F.col("before"), F.col("at")).cast("long").alias("days"))


def purchase_intervals(tx: DataFrame) -> DataFrame:
    """Per segment: customers with an interval, intervals, and their mean and quartiles in days.

    A segment without an interval has counts of 0 and nulls.
    """
    gaps = sale_intervals(tx).groupBy("customer_id", "days").agg(F.count(F.lit(1)).alias("n"))
    rows = rfm_segments(tx).select("customer_id", "segment").join(gaps, "customer_id", "left")
    # Days are few different numbers, which the exact percentile counts instead of keeping rows.
    quartiles = F.percentile("days", F.array(*map(F.lit, (0.25, 0.5, 0.75))), F.coalesce("n", F.lit(1)))
    out = rows.groupBy("segment").agg(
        F.count_distinct(F.when(F.col("days").isNotNull(), F.col("customer_id"))).alias("customers"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("intervals"),
        (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_days"),
        quartiles.alias("q"),
    )
    return out.select(
        "segment", "customers", "intervals", "mean_days",
        F.get("q", F.lit(0)).alias("q25_days"), F.get("q", F.lit(1)).alias("median_days"), F.get("q", F.lit(2)).alias("q75_days"),
    )


def overdue_customers(tx: DataFrame) -> DataFrame:
    """Customers whose time since the last purchase exceeds every interval they ever had.

    Columns: customer_id, segment, monetary, recency, intervals (their number), usual_days
    (the median interval) and longest_days.
    """
    gaps = sale_intervals(tx).groupBy("customer_id", "days").agg(F.count("*").alias("n"))
    rhythm = gaps.groupBy("customer_id").agg(
        F.sum("n").alias("intervals"), F.percentile("days", 0.5, F.col("n")).alias("usual_days"), F.max("days").alias("longest_days")
    )
    late = rfm_segments(tx).join(rhythm, "customer_id").where(F.col("recency") > F.col("longest_days"))
    return late.select("customer_id", "segment", "monetary", "recency", "intervals", "usual_days", "longest_days")


# Reference SQL (DuckDB) over a txn_lines view.
_GAPS_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL.strip()}),
sales AS (SELECT customer_id, transaction_id, min(transaction_date) AS sold FROM txn_lines
          WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL AND transaction_date IS NOT NULL
          GROUP BY ALL),
pairs AS (SELECT customer_id, sold, lag(sold) OVER (PARTITION BY customer_id ORDER BY sold) AS earlier FROM sales),
gaps AS (SELECT customer_id, datesub('day', earlier, sold) AS days FROM pairs WHERE earlier IS NOT NULL)
"""

PURCHASE_INTERVALS_SQL = f"""{_GAPS_SQL}
SELECT segment, count(DISTINCT g.customer_id) AS customers, count(days) AS intervals, avg(days) AS mean_days,
       quantile_cont(days, 0.25) AS q25_days, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.75) AS q75_days
FROM seg LEFT JOIN gaps g USING (customer_id) GROUP BY segment
"""

OVERDUE_CUSTOMERS_SQL = f"""{_GAPS_SQL}
, r AS (SELECT customer_id, count(*) AS intervals, quantile_cont(days, 0.5) AS usual_days, max(days) AS longest_days
        FROM gaps GROUP BY 1)
SELECT customer_id, segment, monetary, recency, intervals, usual_days, longest_days
FROM seg JOIN r USING (customer_id) WHERE recency > longest_days
"""
