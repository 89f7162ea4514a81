"""Products bought in the same sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(tx: DataFrame) -> DataFrame:
    """Pairs of products that share a sale, with how much more often than chance.

    ``lift`` is 1 when two products meet as often as if buyers chose each on its own.
    ``product_a`` sorts before ``product_b`` by code points.  Repeated lines and quantities
    change nothing.
    """
    named = tx.where(F.col("transaction_id").isNotNull() & F.col("product_description").isNotNull())
    items = named.select("transaction_id", F.col("product_description").alias("product")).distinct()
    a, b = items.withColumnRenamed("product", "product_a"), items.withColumnRenamed("product", "product_b")
    pairs = (
        a.join(b, "transaction_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("sales_both"))
    )
    sales = items.groupBy("product").agg(F.count("*").alias("n"))
    of_a, of_b = (sales.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"sales_{x}")) for x in "ab")
    total = items.select("transaction_id").distinct().count()
    chance = F.col("sales_a").cast("double") * F.col("sales_b")
    return pairs.join(of_a, "product_a").join(of_b, "product_b").select(
        "product_a", "product_b", "sales_both", "sales_a", "sales_b", (F.col("sales_both") * total / chance).alias("lift")
    )


# Reference SQL (DuckDB) over a txn_lines view.
BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT transaction_id AS t, product_description AS p FROM txn_lines
           WHERE transaction_id IS NOT NULL AND product_description IS NOT NULL),
s AS (SELECT p, count(*) AS n FROM i GROUP BY p),
c AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM i x JOIN i y ON x.t = y.t AND x.p < y.p GROUP BY ALL)
SELECT a AS product_a, b AS product_b, c.n AS sales_both, sa.n AS sales_a, sb.n AS sales_b,
       c.n * (SELECT count(DISTINCT t) FROM i) / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM c JOIN s sa ON sa.p = a JOIN s sb ON sb.p = b
"""
