"""Recency, frequency and monetary (RFM) customer tables, scores and segments.

The snapshot is one day after the latest sale in the whole table.  Per
customer: recency is the whole days from the last purchase to the snapshot,
frequency the distinct sales, monetary the summed spend.  Scores are quintiles
(1 to 5) and the recency and frequency scores name the segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import exact_quantiles, interpolate, ordered_index
from tillsight.session import stored
from tillsight.sources.tables import strict_total_column

QUINTILE_PROBS = (0.2, 0.4, 0.6, 0.8)

# Segment names by recency score, each for the frequency scores 1 to 5.
SEGMENTS = {
    1: ["Hibernating", "Hibernating", "At Risk", "At Risk", "At Risk"],
    2: ["Hibernating", "Hibernating", "At Risk", "At Risk", "At Risk"],
    3: ["Others", "Others", "Need Attention", "Others", "Others"],
    4: ["Others", "Others", "Promising", "Promising", "Loyal"],
    5: ["Recent Customers", "Recent Customers", "Recent Customers", "Potential Loyalists", "High-Value Loyalists"],
}


def snapshot_of(tx: DataFrame, date_col: str = "transaction_date") -> Column:
    """Latest non-null sale date of the whole table plus one day (scalar subquery)."""
    return tx.select((F.max(date_col) + F.expr("INTERVAL 1 DAY")).alias("snapshot")).scalar()


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to an ``end`` not before it, whatever the session's time zone."""
    return F.date_part(F.lit("DAY"), end - start)


def customer_aggregates(tx: DataFrame, lenient: bool = False) -> DataFrame:
    """One row per non-null customer with the raw purchase aggregates.

    Columns: customer_id, last_purchase, first_purchase, frequency, monetary
    (decimal, a line with a null channel adds nothing), online_sum (decimal).
    The single distinct aggregate is planned per (customer, sale) first, so a
    customer with a huge share of the lines is spread over many tasks.
    """
    total = strict_total_column(tx, lenient=lenient)
    online = F.col("online_spend") if "online_spend" in tx.columns else F.lit(0)
    return (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("last_purchase"),
            F.min("transaction_date").alias("first_purchase"),
            F.count_distinct("transaction_id").alias("frequency"),
            F.coalesce(F.sum(total), F.lit(0)).alias("monetary"),
            F.coalesce(F.sum(online), F.lit(0)).alias("online_sum"),
        )
    )


def rfm_metrics(tx: DataFrame) -> DataFrame:
    """Recency, frequency and monetary of every customer.

    Columns: customer_id bigint, recency bigint (null without a dated line),
    frequency bigint, monetary double.
    """
    snap = snapshot_of(tx)
    agg = customer_aggregates(tx)
    return agg.select(
        "customer_id",
        whole_days(F.col("last_purchase"), snap).cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    )


def customer_features(tx: DataFrame) -> DataFrame:
    """The six model features of every customer, all doubles.

    recency, frequency, monetary as in :func:`rfm_metrics`; avg_order_value =
    monetary / frequency; tenure_days from the first purchase to the snapshot;
    online_ratio = online spend / monetary when monetary > 0, else 0.
    """
    snap = snapshot_of(tx)
    agg = customer_aggregates(tx, lenient=True)
    monetary = F.col("monetary").cast("double")
    frequency = F.col("frequency").cast("double")
    return agg.select(
        "customer_id",
        whole_days(F.col("last_purchase"), snap).cast("double").alias("recency"),
        frequency.alias("frequency"),
        monetary.alias("monetary"),
        F.when(frequency != 0, monetary / frequency).alias("avg_order_value"),
        whole_days(F.col("first_purchase"), snap).cast("double").alias("tenure_days"),
        F.when(monetary > 0, F.col("online_sum").cast("double") / monetary)
        .otherwise(F.lit(0.0))
        .alias("online_ratio"),
    )


def scored_customers(metrics: DataFrame) -> DataFrame:
    """Customers that can be scored: those with a recency."""
    return metrics.where(F.col("recency").isNotNull())


def quintile_cuts(scored: DataFrame, columns=("recency", "frequency", "monetary")):
    """Exact interpolated quintile cuts, as {metric: [(lower, upper, frac)] * 4}."""
    return exact_quantiles(scored, list(columns), QUINTILE_PROBS)


def rfm_quintile_cuts(tx: DataFrame, scored: DataFrame | None = None) -> DataFrame:
    """The four quintile cuts of recency, frequency and monetary over scored customers.

    Columns: metric, q20, q40, q60, q80 (doubles).  No rows without customers.
    ``scored`` are the scored customers of ``tx``, if they are stored already; the cuts take
    several passes over them.
    """
    if scored is None:
        scored = stored(scored_customers(rfm_metrics(tx)), "scored_customers")
    cuts = quintile_cuts(scored)
    rows = [
        (m, *[interpolate(lo, hi, fr) for lo, hi, fr in cuts[m]])
        for m in ("recency", "frequency", "monetary")
        if cuts[m]
    ]
    spark = tx.sparkSession
    return spark.createDataFrame(
        rows, "metric string, q20 double, q40 double, q60 double, q80 double"
    )


def frequency_rank(scored: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Unique rank 1…n by frequency ascending, ties by customer_id ascending."""
    return ordered_index(
        scored,
        [("frequency", True), ("customer_id", True)],
        index_col="rank",
        n_rows=n_rows,
    ).withColumn("rank", F.col("rank").cast("bigint"))


def _score_above(value: Column, lowers: list[float]) -> Column:
    """Number of cuts a value exceeds.

    A value exceeds an interpolated cut between two neighbouring order
    statistics exactly when it exceeds the lower one, so comparing with the
    lower order statistic is exact and free of rounding at the cut.
    """
    total = F.lit(0)
    for lo in lowers:
        total = total + F.when(value > F.lit(lo), 1).otherwise(0)
    return total


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Score every scored customer 1 to 5 on recency, frequency and monetary.

    R and M bin the values at the quintile cuts (right-closed, so a value on a
    cut takes the lower score; R reversed so the most recent get 5).  F bins the
    unique frequency rank, so equal frequencies may get different scores.
    The customer table is checkpointed once, since it feeds several passes.
    """
    scored = scored_customers(metrics).select("customer_id", "recency", "frequency", "monetary")
    scored = scored.checkpoint(eager=True)
    n = scored.count()
    if n == 0:
        return scored.select(
            "*",
            F.lit(None).cast("int").alias("r_score"),
            F.lit(None).cast("int").alias("f_score"),
            F.lit(None).cast("int").alias("m_score"),
        )
    cuts = quintile_cuts(scored, ("recency", "monetary"))
    rec_lo = [lo for lo, _, _ in cuts["recency"]]
    mon_lo = [lo for lo, _, _ in cuts["monetary"]]
    ranked = frequency_rank(scored, n_rows=n)
    f_score = F.lit(1)
    for i in range(1, 5):
        f_score = f_score + F.when(
            F.lit(5) * (F.col("rank") - 1) > F.lit(i * (n - 1)), 1
        ).otherwise(0)
    return ranked.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        (F.lit(5) - _score_above(F.col("recency"), rec_lo)).cast("int").alias("r_score"),
        f_score.cast("int").alias("f_score"),
        (F.lit(1) + _score_above(F.col("monetary"), mon_lo)).cast("int").alias("m_score"),
    )


def segment_of(r: Column, f: Column) -> Column:
    """Named segment of a recency and a frequency score, looked up in SEGMENTS."""
    table = F.array(*[F.array(*map(F.lit, SEGMENTS[score])) for score in sorted(SEGMENTS)])
    return F.element_at(F.element_at(table, r.cast("int")), f.cast("int"))


def rfm_segments(tx: DataFrame) -> DataFrame:
    """The main customer table: metrics, scores and named segment per scored customer."""
    scores = rfm_scores(rfm_metrics(tx))
    return scores.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score")))


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Number of customers in each named segment present."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))


def approx_rfm_quintile_cuts(tx: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Quintile cuts from Spark's approximate percentile, for very many customers.

    Each cut is a value some customer holds whose rank lies within
    ``relative_error`` × n of the exact position, computed in one pass with
    bounded memory per task.
    """
    scored = scored_customers(rfm_metrics(tx))
    accuracy = max(1, int(round(1.0 / relative_error)))
    probs = F.array(*[F.lit(p) for p in QUINTILE_PROBS])
    row = scored.select(
        *[
            F.percentile_approx(F.col(m).cast("double"), probs, accuracy).alias(m)
            for m in ("recency", "frequency", "monetary")
        ]
    )
    stacked = row.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("q")) for m in ("recency", "frequency", "monetary")]
            )
        ).alias("s")
    )
    return stacked.where(F.col("s.q").isNotNull()).select(
        F.col("s.metric").alias("metric"),
        *[F.col("s.q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(QUINTILE_PROBS)],
    )


def standardized_rfm(segments: DataFrame) -> DataFrame:
    """Z-scores of recency, frequency and monetary with the population deviation.

    A constant column standardizes to 0.  The means and deviations are one
    aggregate row, applied to every customer as literals.
    """
    cols = ("recency", "frequency", "monetary")
    stats = segments.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
    ).first()
    out = [F.col("customer_id")]
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            out.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            out.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(f"z_{c}"))
    return segments.select(*out)


# Reference SQL (DuckDB) for the customer tables over a ``txn_lines`` view.
RFM_METRICS_SQL = """
WITH snap AS (SELECT max(transaction_date) + INTERVAL 1 DAY AS s FROM txn_lines)
SELECT customer_id,
       CAST(floor(epoch_us((SELECT s FROM snap) - max(transaction_date)) / 86400000000) AS BIGINT) AS recency,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS frequency,
       CAST(coalesce(sum(online_spend + offline_spend), 0) AS DOUBLE) AS monetary
FROM txn_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_FEATURES_SQL = """
WITH snap AS (SELECT max(transaction_date) + INTERVAL 1 DAY AS s FROM txn_lines),
agg AS (
  SELECT customer_id,
         floor(epoch_us((SELECT s FROM snap) - max(transaction_date)) / 86400000000) AS recency,
         CAST(count(DISTINCT transaction_id) AS DOUBLE) AS frequency,
         CAST(coalesce(sum(online_spend + offline_spend), 0) AS DOUBLE) AS monetary,
         floor(epoch_us((SELECT s FROM snap) - min(transaction_date)) / 86400000000) AS tenure_days,
         CAST(coalesce(sum(online_spend), 0) AS DOUBLE) AS online_sum
  FROM txn_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CAST(recency AS DOUBLE) AS recency, frequency, monetary,
       CASE WHEN frequency <> 0 THEN monetary / frequency END AS avg_order_value,
       CAST(tenure_days AS DOUBLE) AS tenure_days,
       CASE WHEN monetary > 0 THEN online_sum / monetary ELSE 0.0 END AS online_ratio
FROM agg
"""

_SCORED_SQL = RFM_METRICS_SQL.strip()

RFM_QUINTILE_CUTS_SQL = f"""
WITH m AS ({_SCORED_SQL}), s AS (SELECT * FROM m WHERE recency IS NOT NULL)
SELECT 'recency' AS metric, quantile_cont(recency, 0.2) AS q20, quantile_cont(recency, 0.4) AS q40,
       quantile_cont(recency, 0.6) AS q60, quantile_cont(recency, 0.8) AS q80 FROM s HAVING count(*) > 0
UNION ALL
SELECT 'frequency', quantile_cont(frequency, 0.2), quantile_cont(frequency, 0.4),
       quantile_cont(frequency, 0.6), quantile_cont(frequency, 0.8) FROM s HAVING count(*) > 0
UNION ALL
SELECT 'monetary', quantile_cont(monetary, 0.2), quantile_cont(monetary, 0.4),
       quantile_cont(monetary, 0.6), quantile_cont(monetary, 0.8) FROM s HAVING count(*) > 0
"""

FREQUENCY_RANK_SQL = f"""
WITH m AS ({_SCORED_SQL})
SELECT customer_id, frequency,
       CAST(row_number() OVER (ORDER BY frequency, customer_id) AS BIGINT) AS rank
FROM m WHERE recency IS NOT NULL
"""

RFM_SCORES_SQL = f"""
WITH m AS ({_SCORED_SQL}),
s AS (SELECT * FROM m WHERE recency IS NOT NULL),
c AS (SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS rq,
             quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS mq,
             count(*) AS n FROM s),
r AS (SELECT s.*, row_number() OVER (ORDER BY frequency, customer_id) AS rk FROM s)
SELECT customer_id, recency, frequency, monetary,
  CAST(5 - ((recency > rq[1])::INT + (recency > rq[2])::INT + (recency > rq[3])::INT + (recency > rq[4])::INT) AS INT) AS r_score,
  CAST(1 + ((5 * (rk - 1) > 1 * (n - 1))::INT + (5 * (rk - 1) > 2 * (n - 1))::INT
          + (5 * (rk - 1) > 3 * (n - 1))::INT + (5 * (rk - 1) > 4 * (n - 1))::INT) AS INT) AS f_score,
  CAST(1 + ((monetary > mq[1])::INT + (monetary > mq[2])::INT + (monetary > mq[3])::INT + (monetary > mq[4])::INT) AS INT) AS m_score
FROM r, c
"""

RFM_SEGMENTS_SQL = f"""
WITH sc AS ({RFM_SCORES_SQL.strip()})
SELECT *, {[SEGMENTS[score] for score in sorted(SEGMENTS)]}[r_score][f_score] AS segment
FROM sc
"""

SEGMENT_SIZES_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL.strip()})
SELECT segment, CAST(count(*) AS BIGINT) AS customers FROM seg GROUP BY segment
"""

STANDARDIZED_RFM_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL.strip()}),
st AS (SELECT avg(recency) mr, stddev_pop(recency) sr, avg(frequency) mf, stddev_pop(frequency) sf,
              avg(monetary) mm, stddev_pop(monetary) sm FROM seg)
SELECT customer_id,
  CASE WHEN sr > 0 THEN (recency - mr) / sr ELSE 0.0 END AS z_recency,
  CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0.0 END AS z_frequency,
  CASE WHEN sm > 0 THEN (monetary - mm) / sm ELSE 0.0 END AS z_monetary
FROM seg, st
"""
