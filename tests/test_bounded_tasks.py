"""No task gets more than its share of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillsight.operators.cleaning import clean_transactions
from tillsight.operators.migration import monthly_customer_metrics
from tillsight.operators.ranking import add_buckets, ordered_index
from tillsight.operators.tax_return import taxed_lines

LINES = """customer_id long, transaction_id long, transaction_date timestamp_ntz, location string, latitude string,
    longitude string, coupon_status string, gst double, online_spend decimal(18,2), offline_spend decimal(18,2)"""


def _plan(df) -> str:
    """The physical plan, last step first."""
    return df._jdf.queryExecution().sparkPlan().toString()


def test_ranking_cuts_middling_tables_too(spark):
    rows = spark.range(150_000).select((F.col("id") * 7919 % 150_000).alias("v"))
    assert add_buckets(rows, [("v", True)], 150_000)[1] > 1
    ranked = ordered_index(rows, [("v", True)], index_col="r")
    assert ranked.count() == 150_000 and ranked.where("r <> v + 1").isEmpty()


def test_lines_are_dealt_out_before_copies_are_looked_for(spark):
    lines = spark.createDataFrame([], LINES)
    for df in (clean_transactions(lines), taxed_lines(lines)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_cleaned_lines_of_a_sale_travel_together(spark):
    sale = [(1, 7, "2024-01-01", "North"), (1, 7, "2024-01-01", "North"), (1, 7, "2024-01-01", " North"), (None, None, None, None), (None, None, None, None)]
    texts = spark.createDataFrame(sale, "customer_id long, transaction_id long, transaction_date string, location string")
    lines = texts.select(*[(F.col(c) if c in texts.columns else F.lit(None)).cast(kind).alias(c) for c, kind in spark.createDataFrame([], LINES).dtypes])
    cleaned = clean_transactions(lines)
    exchange = [step for step in cleaned._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in step]
    assert len(exchange) == 1 and "location" not in exchange[0] and "transaction_id" in exchange[0]
    got = sorted((r.customer_id or 0, r.location or "", r.copies) for r in cleaned.collect())
    assert got == [(0, "", 2), (1, "North", 1), (1, "North", 2)]


def test_quiet_months_are_filled_in_last(spark):
    plan = _plan(monthly_customer_metrics(spark.createDataFrame([], LINES)))
    assert plan.index("Generate") < plan.index("Aggregate")
