"""The sales tax to declare, by calendar month and tax rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import month_year


def taxed_lines(tx: DataFrame) -> DataFrame:
    """Each distinct line once, with its ``month_year``, ``rate``, ``taxable`` value and what it ``lacks``.

    A line delivered again is equal in every column.  Rates above 1 are percents.  ``lacks``
    names the missing parts of a line that can't be declared and is null for the others.
    """
    rate = F.when(F.abs("gst") < F.lit(float("inf")), F.when(F.col("gst") > 1, F.col("gst") / 100).otherwise(F.col("gst")))
    # Few lines have copies, so looking for them before lines are dealt out would only fill memory.
    lines = tx.repartition(*tx.columns).distinct().withColumns({
        "month_year": month_year(), "rate": F.round(rate, 4), "taxable": F.col("online_spend") + F.col("offline_spend"),
    })
    needed = {"transaction_date": "date", "rate": "rate", "taxable": "taxable value"}
    lacks = F.concat_ws(", ", *[F.when(F.col(c).isNull(), name) for c, name in needed.items()])
    return lines.withColumn("lacks", F.when(lacks != "", lacks))


def tax_return(lines: DataFrame) -> DataFrame:
    """Lines, taxable value and tax of each month and rate, from ``taxed_lines`` that lack nothing."""
    sums = lines.where("lacks IS NULL").groupBy("month_year", "rate").agg(F.count("*").alias("lines"), F.sum("taxable").cast("double").alias("taxable"))
    return sums.withColumn("tax", F.col("taxable") * F.col("rate"))


# Reference SQL (DuckDB) over a txn_lines view.
TAX_RETURN_SQL = """
WITH once AS (SELECT DISTINCT * FROM txn_lines),
rated AS (SELECT strftime(transaction_date, '%Y-%m') AS month_year, online_spend + offline_spend AS value,
                 CASE WHEN isfinite(gst) THEN round(CASE WHEN gst > 1 THEN gst / 100 ELSE gst END, 4) END AS rate FROM once)
SELECT month_year, rate, count(*) AS lines, CAST(sum(value) AS DOUBLE) AS taxable, CAST(sum(value) AS DOUBLE) * rate AS tax
FROM rated WHERE month_year IS NOT NULL AND rate IS NOT NULL AND value IS NOT NULL GROUP BY month_year, rate
"""
