"""Segment migration: how customers move between named segments month by month.

Every calendar month from the first to the last dated sale gives a snapshot at
the start of the following month.  At each snapshot a customer who has bought
by then is scored from the dated lines before it with the same rules as the
main customer table (recency and monetary quintiles, frequency by unique
rank), and named by the same segment rules.  Consecutive snapshots are then
matched per customer; a customer whose first dated sale falls in the later
month comes from ``New``.  Lines without a date or customer cannot be placed
in time and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.ranking import ordered_index
from tillsight.operators.rfm import QUINTILE_PROBS, segment_of, whole_days
from tillsight.sources.tables import strict_total_column

NEW_CUSTOMER = "New"


def monthly_customer_metrics(tx: DataFrame) -> DataFrame:
    """Recency, frequency and monetary of every customer at every month-end snapshot.

    Columns: month (date, first day of the month), customer_id, recency bigint,
    frequency bigint, monetary double.  One row per customer for each month
    from the month of their first dated sale to the table's last month.

    Lines are reduced per (customer, month) and per (customer, sale) before
    anything is keyed by customer alone, so a customer with a large share of
    the lines reaches the running totals as at most one row per month.  A
    sale counts from the month of its first line.
    """
    dated = tx.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    month = F.trunc("transaction_date", "month")
    total = strict_total_column(tx)
    per_month = dated.groupBy("customer_id", month.alias("month")).agg(
        F.max("transaction_date").alias("last_purchase"),
        F.sum(total).alias("spend"),
    )
    per_sale = (
        dated.where(F.col("transaction_id").isNotNull())
        .groupBy("customer_id", "transaction_id")
        .agg(F.min(month).alias("month"))
    )
    new_sales = per_sale.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("new_sales"))
    last_month = dated.select(F.max(month)).scalar()
    kinds = {f.name: f.dataType for f in per_month.schema.fields}

    def empty(name: str):
        return F.lit(None).cast(kinds.get(name, "bigint")).alias(name)

    rows = per_month.select("customer_id", "month", "last_purchase", "spend", empty("new_sales")).unionByName(
        new_sales.select("customer_id", "month", empty("last_purchase"), empty("spend"), "new_sales")
    )
    active = rows.groupBy("customer_id", "month").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("spend").alias("spend"),
        F.sum("new_sales").alias("new_sales"),
    )
    # A customer's window holds one row per month with a sale, however many lines they have.
    by_month = Window.partitionBy("customer_id").orderBy("month")
    upto = by_month.rowsBetween(Window.unboundedPreceding, 0)
    totals = active.select(
        "customer_id",
        "month",
        F.max("last_purchase").over(upto).alias("last_purchase"),
        F.coalesce(F.sum("new_sales").over(upto), F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce(F.sum("spend").over(upto), F.lit(0)).cast("double").alias("monetary"),
        F.add_months(F.lead("month").over(by_month), -1).alias("until"),
    )
    # Totals stay as they are until the next month with a sale.  The months between are filled
    # in last, so that no step before has to hold them.
    months = F.sequence("month", F.coalesce("until", last_month), F.expr("INTERVAL 1 MONTH"))
    filled = totals.withColumn("month", F.explode(months))
    snapshot = F.add_months(F.col("month"), 1).cast("timestamp_ntz")
    return filled.select(
        "month",
        "customer_id",
        whole_days(F.col("last_purchase"), snapshot).cast("bigint").alias("recency"),
        "frequency",
        "monetary",
    )


def monthly_segments(metrics_by_month: DataFrame) -> DataFrame:
    """Score and name every customer at each snapshot month, all months at once.

    ``metrics_by_month`` is :func:`monthly_customer_metrics`.  The recency
    score counts the month's recency quintile cuts a customer exceeds; as in
    the main table a value exceeds an interpolated cut exactly when it exceeds
    the lower order statistic, which comes from a running count over the
    month's distinct recency values (whole days, so a month has at most as
    many as the table spans days).  The frequency score bins each customer's
    unique rank by (frequency, customer_id) within the month, numbered by the
    bucketed global index with the month as its group.

    Columns: month, customer_id, r_score, f_score, segment.
    """
    scored = metrics_by_month.where(F.col("recency").isNotNull()).select(
        "month", "customer_id", "recency", "frequency"
    )
    scored = scored.checkpoint(eager=True)
    n_rows = scored.count()
    sizes = scored.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    by_day = scored.groupBy("month", "recency").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy("month").orderBy("recency").rowsBetween(Window.unboundedPreceding, 0)
    # One row per month: its size and the lower order statistic under each cut.
    cuts = (
        by_day.withColumn("end", F.sum("c").over(upto))
        .join(sizes, "month")
        .groupBy("month")
        .agg(
            F.max("n").alias("n"),
            *[
                F.min(F.when(F.col("end") > F.floor(F.lit(p) * (F.col("n") - 1)), F.col("recency"))).alias(f"cut{i}")
                for i, p in enumerate(QUINTILE_PROBS)
            ],
        )
    )
    ranked = ordered_index(
        scored,
        [("frequency", True), ("customer_id", True)],
        partition_cols=["month"],
        index_col="rank",
        n_rows=n_rows,
    )
    # The cuts table has one row per calendar month: safe to broadcast.
    joined = ranked.join(F.broadcast(cuts), "month")
    r_score = F.lit(5)
    f_score = F.lit(1)
    for i in range(len(QUINTILE_PROBS)):
        r_score = r_score - F.when(F.col("recency") > F.col(f"cut{i}"), 1).otherwise(0)
        f_score = f_score + F.when(F.lit(5) * (F.col("rank") - 1) > F.lit(i + 1) * (F.col("n") - 1), 1).otherwise(0)
    return joined.select(
        "month",
        "customer_id",
        r_score.cast("int").alias("r_score"),
        f_score.cast("int").alias("f_score"),
        segment_of(r_score, f_score).alias("segment"),
    )


def segment_migration(segments_by_month: DataFrame) -> DataFrame:
    """Customers moving from one segment to another between consecutive snapshots.

    Columns: from_month, to_month (dates), from_segment (a segment or 'New'),
    to_segment, customers bigint, share double (of the customers in
    from_segment at from_month, or of the new customers, who moved to
    to_segment).  The first month has no earlier snapshot and starts no row.
    """
    # Read twice (each month and the month before): materialize it once.
    segments_by_month = segments_by_month.checkpoint(eager=True)
    first_month = segments_by_month.select(F.min("month")).scalar()
    prev = segments_by_month.select(
        "customer_id", F.add_months("month", 1).alias("month"), F.col("segment").alias("from_segment")
    )
    moves = (
        segments_by_month.where(F.col("month") > first_month)
        .join(prev, ["customer_id", "month"], "left")
        .groupBy(
            F.add_months("month", -1).alias("from_month"),
            F.col("month").alias("to_month"),
            F.coalesce("from_segment", F.lit(NEW_CUSTOMER)).alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )
    # The grouped table has at most months × 10 × 9 rows.
    origin = Window.partitionBy("from_month", "from_segment")
    return moves.select(
        "from_month",
        "to_month",
        "from_segment",
        "to_segment",
        "customers",
        (F.col("customers") / F.sum("customers").over(origin)).alias("share"),
    )


# Reference SQL (DuckDB) over a ``txn_lines`` view.
SEGMENT_MIGRATION_SQL = """
WITH dated AS (
  SELECT customer_id, transaction_id, transaction_date, online_spend + offline_spend AS total,
         CAST(date_trunc('month', transaction_date) AS DATE) AS m
  FROM txn_lines WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
bounds AS (SELECT min(m) AS lo, max(m) AS hi FROM dated),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
metrics AS (
  SELECT months.month, d.customer_id,
         floor(epoch_us(CAST(months.month + INTERVAL 1 MONTH AS TIMESTAMP) - max(d.transaction_date))
               / 86400000000) AS recency,
         count(DISTINCT d.transaction_id) AS frequency
  FROM months JOIN dated d ON d.m <= months.month
  GROUP BY months.month, d.customer_id),
c AS (SELECT month, quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS rq, count(*) AS n FROM metrics GROUP BY month),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY frequency, customer_id) AS rk FROM metrics),
sc AS (
  SELECT r.month, r.customer_id,
    5 - ((recency > rq[1])::INT + (recency > rq[2])::INT + (recency > rq[3])::INT + (recency > rq[4])::INT) AS r_score,
    1 + ((5 * (rk - 1) > 1 * (n - 1))::INT + (5 * (rk - 1) > 2 * (n - 1))::INT
         + (5 * (rk - 1) > 3 * (n - 1))::INT + (5 * (rk - 1) > 4 * (n - 1))::INT) AS f_score
  FROM r JOIN c USING (month)),
seg AS (
  SELECT month, customer_id, CASE
    WHEN r_score = 5 AND f_score = 5 THEN 'High-Value Loyalists'
    WHEN f_score = 5 AND r_score >= 4 THEN 'Loyal'
    WHEN r_score = 5 AND f_score = 4 THEN 'Potential Loyalists'
    WHEN r_score = 5 AND f_score <= 3 THEN 'Recent Customers'
    WHEN r_score = 4 AND f_score >= 3 THEN 'Promising'
    WHEN r_score = 3 AND f_score = 3 THEN 'Need Attention'
    WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
    WHEN r_score <= 2 AND f_score <= 2 THEN 'Hibernating'
    ELSE 'Others' END AS segment
  FROM sc),
moves AS (
  SELECT CAST(cur.month - INTERVAL 1 MONTH AS DATE) AS from_month, cur.month AS to_month,
         coalesce(prev.segment, 'New') AS from_segment, cur.segment AS to_segment
  FROM seg cur LEFT JOIN seg prev
    ON prev.customer_id = cur.customer_id AND CAST(prev.month + INTERVAL 1 MONTH AS DATE) = cur.month
  WHERE cur.month > (SELECT lo FROM bounds)),
g AS (
  SELECT from_month, to_month, from_segment, to_segment, CAST(count(*) AS BIGINT) AS customers
  FROM moves GROUP BY from_month, to_month, from_segment, to_segment)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_month, from_segment) AS share FROM g
"""
