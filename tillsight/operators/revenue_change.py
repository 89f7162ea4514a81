"""Each town's change in yearly revenue, by customers won, regained, kept and lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.sources.tables import revenue_column

GROUPS = ("new", "returned", "kept", "lost")


def revenue_change(tx: DataFrame) -> DataFrame:
    """Customers and revenue of each town's four customer groups, against the year before.

    A customer counts anew in every town.  In a year they are ``new`` on their first lines
    in the town, ``kept`` if they also bought there the year before, ``returned`` if only
    earlier, and ``lost`` if they bought the year before but not in the year.  A town's year
    is listed when the town has lines in it and in the year before, always with all four
    groups.  Lines without customer, town or date are left out.

    Lines are summed by town, customer and year first, so no customer has more rows than years.
    """
    lines = tx.where("customer_id IS NOT NULL AND location IS NOT NULL AND transaction_date IS NOT NULL")
    yearly = lines.groupBy("location", "customer_id", F.year("transaction_date").alias("year")).agg(F.sum(revenue_column(tx)).alias("revenue"))

    history = Window.partitionBy("location", "customer_id").orderBy("year")
    last, following = F.lag("year").over(history), F.lead("year").over(history)
    seen = yearly.select(
        "*", last.alias("last"), following.alias("following"), F.lag("revenue").over(history).alias("last_revenue")
    )
    kept = F.col("last") == F.col("year") - 1
    bought = F.struct(
        "year",
        F.when(kept, "kept").when(F.col("last").isNotNull(), "returned").otherwise("new").alias("customer_group"),
        "revenue",
        F.when(kept, F.col("last_revenue")).alias("previous"),
    )
    stayed_away = F.struct(
        (F.col("year") + 1).alias("year"), F.lit("lost").alias("customer_group"), F.lit(None).cast(yearly.schema["revenue"].dataType).alias("revenue"),
        F.col("revenue").alias("previous"),
    )
    back_next_year = F.coalesce(F.col("following") == F.col("year") + 1, F.lit(False))
    moves = seen.select("location", F.inline(F.when(back_next_year, F.array(bought)).otherwise(F.array(bought, stayed_away))))

    def of(group: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("customer_group") == group, value)), F.lit(0))

    towns = moves.groupBy("location", "year").agg(
        *[F.struct(of(g, F.lit(1)).alias("customers"), of(g, F.col("revenue")).alias("revenue"), of(g, F.col("previous")).alias("previous")).alias(g) for g in GROUPS]
    )
    both_years = towns.where("new.customers + returned.customers + kept.customers > 0 AND kept.customers + lost.customers > 0")
    rows = both_years.select("location", "year", F.explode(F.array(*[F.struct(F.lit(g).alias("customer_group"), F.col(g).alias("t")) for g in GROUPS])).alias("g"))
    return rows.select(
        "location",
        "year",
        "g.customer_group",
        F.col("g.t.customers").cast("bigint").alias("customers"),
        F.col("g.t.revenue").cast("double").alias("revenue"),
        F.col("g.t.previous").cast("double").alias("previous_revenue"),
        (F.col("g.t.revenue") - F.col("g.t.previous")).cast("double").alias("change"),
    )


REVENUE_CHANGE_SQL = """
WITH yearly AS (
    SELECT location, customer_id, year(transaction_date) AS y, sum(coalesce(online_spend, 0) + coalesce(offline_spend, 0)) AS r
    FROM txn_lines
    WHERE customer_id IS NOT NULL AND location IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
), town_years AS (
    SELECT DISTINCT a.location, a.y AS year
    FROM (SELECT DISTINCT location, y FROM yearly) a JOIN (SELECT DISTINCT location, y FROM yearly) b ON a.location = b.location AND b.y = a.y - 1
), customers AS (
    SELECT t.location, t.year, customer_id, bool_or(y = year) AS bought, bool_or(y = year - 1) AS bought_before, bool_or(y < year) AS known,
           coalesce(sum(r) FILTER (y = year), 0) AS revenue, coalesce(sum(r) FILTER (y = year - 1), 0) AS previous
    FROM town_years t JOIN yearly ON yearly.location = t.location AND y <= year
    GROUP BY ALL
), grouped AS (
    SELECT *, CASE WHEN bought AND bought_before THEN 'kept' WHEN bought AND known THEN 'returned' WHEN bought THEN 'new' WHEN bought_before THEN 'lost' END AS customer_group
    FROM customers
)
SELECT t.location, CAST(t.year AS INT) AS year, g.customer_group, count(customer_id) AS customers,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue, CAST(coalesce(sum(previous), 0) AS DOUBLE) AS previous_revenue,
       CAST(coalesce(sum(revenue - previous), 0) AS DOUBLE) AS change
FROM town_years t CROSS JOIN (VALUES ('new'), ('returned'), ('kept'), ('lost')) g(customer_group)
LEFT JOIN grouped c ON c.location = t.location AND c.year = t.year AND c.customer_group = g.customer_group
GROUP BY ALL
"""
