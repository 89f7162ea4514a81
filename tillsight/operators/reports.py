"""Sales reports over transaction lines: towns, channels, calendar, coupons, tax, products.

Every report is one aggregate with partial (map-side) aggregation, so a hot
town or customer collapses to one row per task before the shuffle.  Rankings
over small dimensions (towns, categories, weekdays) run on the aggregated rows;
top-k lists use ``orderBy().limit()`` or a per-group window, which Spark
plans as a partial top-k before the exchange.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import (
    WEEKDAYS,
    coupon_harmonized,
    coupon_strict,
    finite_double,
    month_year,
    round_half_even,
    strip_ws,
    weekday_name,
    weektype,
)
from tillsight.operators.ranking import exact_quantiles, ordered_index
from tillsight.session import stored
from tillsight.sources.tables import revenue_column


def _dbl(c: Column) -> Column:
    return c.cast("double")


def _sum0(c: str | Column) -> Column:
    """Sum that is 0, not null, over a group whose values are all null."""
    return F.coalesce(F.sum(c), F.lit(0))


def with_revenue(tx: DataFrame) -> DataFrame:
    """Add ``revenue``: the report revenue of each line (nulls as 0, decimal)."""
    return tx.withColumn("revenue", revenue_column(tx))


def _dimension(spark, values: list[str], name: str) -> DataFrame:
    """A one-column frame of fixed labels with their order (for example weekdays)."""
    arr = F.array(*[F.struct(F.lit(i + 1).alias("ord"), F.lit(v).alias(name)) for i, v in enumerate(values)])
    return spark.range(1).select(F.explode(arr).alias("d")).select("d.ord", f"d.{name}")


# ---------------------------------------------------------------- towns


def location_category_units(tx: DataFrame) -> DataFrame:
    """Units sold per town and category as a full grid, empty cells 0.

    The lines are added up once per (town, category).  The grid is made from that small
    table: every town with every category, which are exactly the rows of the result.
    """
    lines = tx.where(F.col("location").isNotNull() & F.col("product_category").isNotNull())
    pairs = lines.groupBy("location", "product_category").agg(_sum0("quantity").cast("bigint").alias("units"))
    pairs = stored(pairs, "town_categories")
    grid = pairs.select("location").distinct().crossJoin(pairs.select("product_category").distinct())
    return grid.join(pairs, ["location", "product_category"], "left").select(
        "location", "product_category", F.coalesce("units", F.lit(0).cast("bigint")).alias("units")
    )


def channel_by_location(tx: DataFrame) -> DataFrame:
    """Online and offline spend per town, ranked by online spend descending."""
    agg = (
        tx.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(_sum0("online_spend").alias("online"), _sum0("offline_spend").alias("offline"))
    )
    # One row per town: a small dimension, ranked in one window.
    w = Window.orderBy(F.col("online").desc(), F.col("location").asc())
    return agg.select(
        "location",
        _dbl(F.col("online")).alias("online"),
        _dbl(F.col("offline")).alias("offline"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def location_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per town in ascending order (the fallback when no map can be drawn)."""
    agg = with_revenue(tx).where(F.col("location").isNotNull()).groupBy("location").agg(
        _sum0("revenue").alias("revenue")
    )
    w = Window.orderBy(F.col("revenue").asc(), F.col("location").asc())
    return agg.select(
        "location", _dbl(F.col("revenue")).alias("revenue"), F.row_number().over(w).cast("int").alias("rank")
    )


def with_coordinates(tx: DataFrame) -> DataFrame:
    """Coordinates as finite doubles; lines lacking either, or a town, are dropped."""
    return (
        tx.withColumn("latitude", finite_double("latitude"))
        .withColumn("longitude", finite_double("longitude"))
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("location").isNotNull())
    )


def geo_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per (town, latitude, longitude) with marker radius and label."""
    agg = (
        with_revenue(with_coordinates(tx))
        .groupBy("location", "latitude", "longitude")
        .agg(_dbl(_sum0("revenue")).alias("revenue"))
    )
    return agg.select(
        "location",
        "latitude",
        "longitude",
        "revenue",
        F.greatest(F.lit(3.0), F.lit(3.0) * F.log10(F.col("revenue") + 1)).alias("radius"),
        F.concat(F.col("location"), F.lit(": "), F.format_number(F.col("revenue"), 0), F.lit(" $")).alias("label"),
    )


def geo_center(tx: DataFrame) -> DataFrame:
    """Unweighted mean coordinates of the map rows (each town row counts once)."""
    return geo_revenue(tx).agg(F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon"))


def has_coordinates(tx: DataFrame) -> bool:
    """Whether any line has a town and both coordinates readable as numbers."""
    if "latitude" not in tx.columns or "longitude" not in tx.columns:
        return False
    return len(with_coordinates(tx.select("location", "latitude", "longitude")).take(1)) > 0


# ---------------------------------------------------------------- calendar


def monthly_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per month, and the part from lines whose raw coupon status is ``Used``."""
    return (
        with_revenue(tx)
        .where(F.col("transaction_date").isNotNull())
        .groupBy(month_year().alias("month_year"))
        .agg(
            _dbl(F.sum("revenue")).alias("revenue"),
            _dbl(F.sum(F.when(F.col("coupon_status") == "Used", F.col("revenue")))).alias("coupon_revenue"),
        )
    )


def _channel_measures(grouped) -> DataFrame:
    return grouped.agg(_sum0("online_spend").alias("online"), _sum0("offline_spend").alias("offline"))


def _with_ratios(df: DataFrame) -> DataFrame:
    total = F.col("online") + F.col("offline")
    return (
        df.withColumn("online", _dbl(F.col("online")))
        .withColumn("offline", _dbl(F.col("offline")))
        .withColumn("total", _dbl(total))
        .withColumn(
            "online_ratio",
            F.when(F.col("total") != 0, round_half_even(F.col("online") / F.col("total"), 3)),
        )
        .withColumn(
            "offline_ratio",
            F.when(F.col("total") != 0, round_half_even(F.col("offline") / F.col("total"), 3)),
        )
    )


def channel_by_weektype(tx: DataFrame) -> DataFrame:
    """Online and offline spend on weekdays against weekends, with channel shares."""
    agg = _channel_measures(tx.groupBy(weektype().alias("weektype")))
    dim = _dimension(tx.sparkSession, ["Weekday", "Weekend"], "weektype")
    out = dim.join(F.broadcast(agg), "weektype", "left").orderBy("ord")
    return _with_ratios(out).select("weektype", "online", "offline", "total", "online_ratio", "offline_ratio")


def channel_by_weekday(tx: DataFrame) -> DataFrame:
    """Online and offline spend for each day of the week; an absent day has nulls."""
    agg = _channel_measures(
        tx.where(F.col("transaction_date").isNotNull()).groupBy(weekday_name().alias("weekday"))
    )
    dim = _dimension(tx.sparkSession, WEEKDAYS, "weekday")
    out = dim.join(F.broadcast(agg), "weekday", "left").orderBy("ord")
    return _with_ratios(out).select("weekday", "online", "offline", "total", "online_ratio", "offline_ratio")


def used_coupons_by_weekday(tx: DataFrame) -> DataFrame:
    """Lines with a used coupon (``used`` or ``applied``) per day of the week, 0 when none."""
    used = F.lower(strip_ws("coupon_status")).isin("used", "applied")
    agg = (
        tx.where(F.col("transaction_date").isNotNull() & used)
        .groupBy(weekday_name().alias("weekday"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dim = _dimension(tx.sparkSession, WEEKDAYS, "weekday")
    return (
        dim.join(F.broadcast(agg), "weekday", "left")
        .orderBy("ord")
        .select("weekday", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    )


# ---------------------------------------------------------------- categories and coupons


def category_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per product category with its share of the total and its rank."""
    agg = (
        with_revenue(tx)
        .where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(_sum0("revenue").alias("revenue"))
    )
    # One row per category: a small dimension.
    everything = Window.partitionBy()
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_category").asc())
    total = F.sum("revenue").over(everything)
    return agg.select(
        "product_category",
        _dbl(F.col("revenue")).alias("revenue"),
        F.when(total != 0, _dbl(F.col("revenue")) / _dbl(total)).alias("share"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def coupon_by_gender(tx: DataFrame) -> DataFrame:
    """Lines per gender by strict coupon status (exact ``Used``/``Clicked``, else not used)."""
    status = coupon_strict()
    return (
        tx.where(F.col("gender").isNotNull())
        .groupBy("gender")
        .agg(
            F.count_if(status == "Not Used").cast("bigint").alias("not_used"),
            F.count_if(status == "Clicked").cast("bigint").alias("clicked"),
            F.count_if(status == "Used").cast("bigint").alias("used"),
        )
    )


def coupon_distribution(tx: DataFrame) -> DataFrame:
    """Share of lines per harmonized coupon status."""
    agg = tx.groupBy(coupon_harmonized().alias("coupon_status")).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    w = Window.orderBy(F.col("n").desc(), F.col("coupon_status").asc())
    return agg.select(
        "coupon_status",
        F.col("n").cast("bigint").alias("n"),
        round_half_even(F.lit(100.0) * F.col("n") / F.sum("n").over(everything), 1).alias("pct"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


# ---------------------------------------------------------------- tax and delivery


def _four_stats(tx: DataFrame, column: str, suffix: str) -> DataFrame:
    """Min, exact median, mean and max of one column as a one-row frame."""
    values = tx.select(_dbl(F.col(column)).alias("v")).where(F.col("v").isNotNull())
    median = exact_quantiles(values, ["v"], [0.5])["v"]
    med = None
    if median:
        lo, hi, frac = median[0]
        med = lo + (hi - lo) * frac
    return values.agg(
        F.min("v").alias(f"min_{suffix}"),
        F.lit(med).cast("double").alias(f"median_{suffix}"),
        F.avg("v").alias(f"mean_{suffix}"),
        F.max("v").alias(f"max_{suffix}"),
    )


def gst_stats(tx: DataFrame) -> DataFrame:
    """Min, exact median, mean and max of the raw tax rate."""
    return _four_stats(tx, "gst", "gst")


def delivery_stats(tx: DataFrame) -> DataFrame:
    """Min, exact median, mean and max of the delivery charge (once per line)."""
    return _four_stats(tx, "delivery_charges", "delivery")


def approx_gst_stats(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Tax rate summary with an approximate median in one pass."""
    v = _dbl(F.col("gst"))
    return tx.agg(
        F.min(v).alias("min_gst"),
        F.percentile_approx(v, 0.5, accuracy).alias("median_gst"),
        F.avg(v).alias("mean_gst"),
        F.max(v).alias("max_gst"),
    )


def gst_rate_divisor(tx: DataFrame) -> float:
    """100 when the exact median rate exceeds 1 (rates given as percents), else 1."""
    q = exact_quantiles(tx.select(_dbl(F.col("gst")).alias("g")), ["g"], [0.5])["g"]
    if q:
        lo, hi, frac = q[0]
        if lo + (hi - lo) * frac > 1:
            return 100.0
    return 1.0


def with_gst_amount(tx: DataFrame) -> DataFrame:
    """Add ``gst_amount`` = (online + offline) × rate, unless the table already has it.

    Nulls propagate; the rate is rescaled from percent when its median exceeds 1.
    """
    if "gst_amount" in tx.columns:
        return tx.withColumn("gst_amount", _dbl(F.col("gst_amount")))
    rate = _dbl(F.col("gst")) / F.lit(gst_rate_divisor(tx))
    return tx.withColumn(
        "gst_amount", _dbl(F.col("online_spend") + F.col("offline_spend")) * rate
    )


def gst_histogram(tx: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram, as a density, of the tax amount of each line.

    Bin edges are lo_i = a + i × w; a value goes to the bin whose edges hold it,
    the last bin also holding the maximum.  Empty bins are kept.
    """
    amounts = with_gst_amount(tx).select("gst_amount").where(F.col("gst_amount").isNotNull())
    st = amounts.agg(
        F.min("gst_amount").alias("a"),
        F.max("gst_amount").alias("b"),
        F.count(F.lit(1)).alias("n"),
        F.sum("gst_amount").alias("s"),
    ).first()
    spark = tx.sparkSession
    schema = "bin int, lo double, hi double, n bigint, density double"
    if st["n"] == 0 or not st["s"]:
        return spark.createDataFrame([], schema)
    a, b, n = st["a"], st["b"], st["n"]
    if a == b:
        a, b = a - 0.5, b + 0.5
    w = (b - a) / bins
    x = F.col("gst_amount")
    guess = F.least(F.greatest(F.floor((x - F.lit(a)) * F.lit(bins / (b - a))), F.lit(0)), F.lit(bins - 1))

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.lit(b)).otherwise(i * F.lit(w) + F.lit(a))

    fixed = F.when(x < edge(guess), guess - 1).when(
        (x >= edge(guess + 1)) & (guess != bins - 1), guess + 1
    ).otherwise(guess)
    counts = amounts.groupBy((fixed + 1).cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(a) + (F.col("bin") - 1) * F.lit(w)).alias("lo"),
            F.when(F.col("bin") == bins, F.lit(b)).otherwise(F.lit(a) + F.col("bin") * F.lit(w)).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            (F.coalesce(F.col("n"), F.lit(0)) / F.lit(n * w)).alias("density"),
        )
        .orderBy("bin")
    )


def gst_density(tx: DataFrame, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of the tax amounts on an evenly spaced grid.

    Bandwidth is Scott's rule, s × N^(−1/5).  Amounts are first counted per
    distinct value; each task then adds its values' kernels at every grid
    point with NumPy and the partial curves are summed by point.
    """
    amounts = with_gst_amount(tx).select("gst_amount").where(F.col("gst_amount").isNotNull())
    st = amounts.agg(
        F.min("gst_amount").alias("m"),
        F.max("gst_amount").alias("M"),
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("gst_amount").alias("s"),
    ).first()
    spark = tx.sparkSession
    schema = "point int, x double, density double"
    n = st["n"]
    if n < 2 or not st["s"]:
        return spark.createDataFrame([], schema)
    h = st["s"] * n ** (-0.2)
    lo, r = st["m"] - (st["M"] - st["m"]) / 2.0, st["M"] - st["m"]
    step = 2.0 * r / (points - 1)
    norm = n * h * math.sqrt(2.0 * math.pi)

    def kernel_sums(batches):
        import numpy as np
        import pandas as pd

        grid = lo + np.arange(points) * step
        acc = np.zeros(points)
        for pdf in batches:
            v = pdf["gst_amount"].to_numpy(dtype="float64")
            c = pdf["c"].to_numpy(dtype="float64")
            for start in range(0, len(v), 2048):
                d = (grid[:, None] - v[None, start : start + 2048]) / h
                acc += np.exp(-0.5 * d * d) @ c[start : start + 2048]
        yield pd.DataFrame({"point": np.arange(points, dtype="int32"), "s": acc})

    counted = amounts.groupBy("gst_amount").agg(F.count(F.lit(1)).cast("double").alias("c"))
    partial = counted.mapInPandas(kernel_sums, "point int, s double")
    return (
        partial.groupBy("point")
        .agg(F.sum("s").alias("s"))
        .select(
            "point",
            (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
            (F.col("s") / F.lit(norm)).alias("density"),
        )
        .orderBy("point")
    )


# ---------------------------------------------------------------- products


def _products(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("product_description").isNotNull())


def _rank_limited(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Top ``n`` rows in ``order`` with rank 1…n (the limit runs as a partial top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products_by_channel(tx: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest online plus offline spend."""
    agg = _products(tx).groupBy("product_description").agg(
        _sum0("online_spend").alias("online"), _sum0("offline_spend").alias("offline")
    )
    ranked = _rank_limited(
        agg, [(F.col("online") + F.col("offline")).desc(), F.col("product_description").asc()], n
    )
    return ranked.select("rank", "product_description", _dbl(F.col("online")).alias("online"),
                         _dbl(F.col("offline")).alias("offline"))


def top_products_by_revenue(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue."""
    agg = with_revenue(_products(tx)).groupBy("product_description").agg(_sum0("revenue").alias("revenue"))
    ranked = _rank_limited(agg, [F.col("revenue").desc(), F.col("product_description").asc()], n)
    return ranked.select("rank", "product_description", _dbl(F.col("revenue")).alias("revenue"))


def _top_per_group(tx: DataFrame, group: str, n: int) -> DataFrame:
    agg = (
        _products(tx)
        .where(F.col(group).isNotNull())
        .groupBy(group, "product_description")
        .agg(_sum0("quantity").cast("bigint").alias("units"))
    )
    w = Window.partitionBy(group).orderBy(F.col("units").desc(), F.col("product_description").asc())
    return (
        agg.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select(group, "rank", "product_description", "units")
    )


def top_products_by_location(tx: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products by units within each town."""
    return _top_per_group(tx, "location", n)


def top_products_by_gender(tx: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best-selling products by units for each gender."""
    return _top_per_group(tx, "gender", n)


def price_vs_volume(tx: DataFrame) -> DataFrame:
    """Per product, the mean line unit price and total units, where both are positive.

    A line's unit price is an explicit ``unit_price`` column when present, else
    its revenue over its quantity (null at quantity 0).
    """
    if "unit_price" in tx.columns:
        price = _dbl(F.col("unit_price"))
    else:
        price = F.when(F.col("quantity") != 0, _dbl(revenue_column(tx)) / _dbl(F.col("quantity")))
    agg = (
        _products(tx)
        .groupBy("product_description")
        .agg(F.avg(price).alias("avg_price"), F.sum("quantity").cast("bigint").alias("units_sold"))
    )
    return agg.where((F.col("avg_price") > 0) & (F.col("units_sold") > 0))


def best_sellers(tx: DataFrame, n: int = 5, width: int = 15) -> DataFrame:
    """The ``n`` priced products with the most units, names shortened for display."""
    ranked = _rank_limited(
        price_vs_volume(tx), [F.col("units_sold").desc(), F.col("product_description").asc()], n
    )
    name = F.col("product_description")
    label = F.when(F.char_length(name) > width, F.concat(F.substring(name, 1, width), F.lit("…"))).otherwise(name)
    return ranked.select("rank", "product_description", label.alias("label"), "avg_price", "units_sold")


def approx_top_products(tx: DataFrame, n: int = 20, counters: int = 4000) -> DataFrame:
    """Approximate top products by units in one pass with bounded memory per task.

    Each task keeps a Misra-Gries summary of at most ``counters`` products
    (undercounting each by at most its share of units over counters + 1); the
    summaries are summed by product, so every reported count is within
    total units / (counters + 1) of the truth.
    """

    def summarize(batches):
        import pandas as pd

        parts = [b for b in batches if len(b)]
        if not parts:
            return
        pdf = pd.concat(parts, ignore_index=True)
        local = pdf.groupby("product_description", sort=False)["quantity"].sum()
        if len(local) > counters:
            ordered = local.sort_values(ascending=False)
            cut = ordered.iloc[counters]
            local = ordered.iloc[:counters] - cut
            local = local[local > 0]
        yield pd.DataFrame({"product_description": local.index.astype(str), "units": local.to_numpy("int64")})

    lines = _products(tx).select("product_description", F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity"))
    summaries = lines.mapInPandas(summarize, "product_description string, units bigint")
    merged = summaries.groupBy("product_description").agg(F.sum("units").cast("bigint").alias("units"))
    ranked = _rank_limited(merged, [F.col("units").desc(), F.col("product_description").asc()], n)
    return ranked.select("rank", "product_description", "units")


# ---------------------------------------------------------------- customers


def customer_pareto(tx: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Customers by revenue descending with the running percent of all revenue.

    The running sum runs in range buckets of customers (see ``ordered_index``),
    never in a single task, and stays decimal until the final ratio.
    """
    per = (
        with_revenue(tx)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_sum0("revenue").alias("revenue"))
    )
    per = per.checkpoint(eager=True)
    total = per.agg(F.sum("revenue")).first()[0]
    ranked = ordered_index(
        per,
        [("revenue", False), ("customer_id", True)],
        running_sum_of="revenue",
        index_col="rank",
        running_col="cum",
    )
    cum_pct = (
        F.lit(100.0) * _dbl(F.col("cum")) / F.lit(float(total)) if total else F.lit(None).cast("double")
    )
    return ranked.select(
        F.col("rank").cast("bigint").alias("rank"),
        "customer_id",
        _dbl(F.col("revenue")).alias("revenue"),
        cum_pct.alias("cum_pct"),
    ).withColumn("within_threshold", F.col("cum_pct") <= F.lit(threshold))


# ---------------------------------------------------------------- reference SQL (DuckDB, over a txn_lines view)

_REV = "(coalesce(online_spend, 0) + coalesce(offline_spend, 0))"
_WEEKDAYS_SQL = (
    "(VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), "
    "(5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) AS d(ord, weekday)"
)

LOCATION_CATEGORY_UNITS_SQL = """
WITH l AS (SELECT * FROM txn_lines WHERE location IS NOT NULL AND product_category IS NOT NULL),
towns AS (SELECT DISTINCT location FROM l), cats AS (SELECT DISTINCT product_category FROM l),
u AS (SELECT location, product_category, sum(quantity) AS units FROM l GROUP BY ALL)
SELECT t.location, c.product_category, CAST(coalesce(u.units, 0) AS BIGINT) AS units
FROM towns t CROSS JOIN cats c LEFT JOIN u USING (location, product_category)
"""

CHANNEL_BY_LOCATION_SQL = """
WITH a AS (SELECT location, coalesce(sum(online_spend), 0) AS online, coalesce(sum(offline_spend), 0) AS offline
           FROM txn_lines WHERE location IS NOT NULL GROUP BY location)
SELECT location, CAST(online AS DOUBLE) AS online, CAST(offline AS DOUBLE) AS offline,
       CAST(row_number() OVER (ORDER BY online DESC, location COLLATE "binary") AS INT) AS rank FROM a
"""

LOCATION_REVENUE_SQL = f"""
WITH a AS (SELECT location, sum({_REV}) AS revenue FROM txn_lines WHERE location IS NOT NULL GROUP BY location)
SELECT location, CAST(revenue AS DOUBLE) AS revenue,
       CAST(row_number() OVER (ORDER BY revenue, location) AS INT) AS rank FROM a
"""

_COORDS = """
WITH c AS (
  SELECT *, TRY_CAST(trim(latitude) AS DOUBLE) AS lat0, TRY_CAST(trim(longitude) AS DOUBLE) AS lon0 FROM txn_lines),
g AS (SELECT * FROM c WHERE location IS NOT NULL AND isfinite(lat0) AND isfinite(lon0))
"""

GEO_REVENUE_SQL = (
    _COORDS
    + f"""
, a AS (SELECT location, lat0 AS latitude, lon0 AS longitude, CAST(sum({_REV}) AS DOUBLE) AS revenue
       FROM g GROUP BY ALL)
SELECT location, latitude, longitude, revenue, greatest(3.0, 3.0 * log10(revenue + 1)) AS radius,
       location || ': ' || format('{{:,}}', CAST(round_even(revenue, 0) AS HUGEINT)) || ' $' AS label
FROM a
"""
)

GEO_CENTER_SQL = (
    _COORDS
    + """
, a AS (SELECT DISTINCT location, lat0, lon0 FROM g)
SELECT avg(lat0) AS center_lat, avg(lon0) AS center_lon FROM a
"""
)

MONTHLY_REVENUE_SQL = f"""
SELECT strftime(transaction_date, '%Y-%m') AS month_year, CAST(sum({_REV}) AS DOUBLE) AS revenue,
       CAST(sum(CASE WHEN coupon_status = 'Used' THEN {_REV} END) AS DOUBLE) AS coupon_revenue
FROM txn_lines WHERE transaction_date IS NOT NULL GROUP BY 1
"""

CHANNEL_BY_WEEKTYPE_SQL = """
WITH a AS (
  SELECT CASE WHEN isodow(transaction_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS weektype,
         CAST(coalesce(sum(online_spend), 0) AS DOUBLE) AS online,
         CAST(coalesce(sum(offline_spend), 0) AS DOUBLE) AS offline
  FROM txn_lines GROUP BY 1),
d AS (SELECT * FROM (VALUES (1, 'Weekday'), (2, 'Weekend')) AS t(ord, weektype))
SELECT d.weektype, online, offline, online + offline AS total,
       CASE WHEN online + offline <> 0 THEN round_even(online / (online + offline) * 1000, 0) / 1000 END AS online_ratio,
       CASE WHEN online + offline <> 0 THEN round_even(offline / (online + offline) * 1000, 0) / 1000 END AS offline_ratio
FROM d LEFT JOIN a USING (weektype) ORDER BY ord
"""

CHANNEL_BY_WEEKDAY_SQL = f"""
WITH a AS (
  SELECT dayname(transaction_date) AS weekday,
         CAST(coalesce(sum(online_spend), 0) AS DOUBLE) AS online,
         CAST(coalesce(sum(offline_spend), 0) AS DOUBLE) AS offline
  FROM txn_lines WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT d.weekday, online, offline, online + offline AS total,
       CASE WHEN online + offline <> 0 THEN round_even(online / (online + offline) * 1000, 0) / 1000 END AS online_ratio,
       CASE WHEN online + offline <> 0 THEN round_even(offline / (online + offline) * 1000, 0) / 1000 END AS offline_ratio
FROM {_WEEKDAYS_SQL} LEFT JOIN a USING (weekday) ORDER BY ord
"""

USED_COUPONS_BY_WEEKDAY_SQL = f"""
WITH a AS (
  SELECT dayname(transaction_date) AS weekday, count(*) AS n FROM txn_lines
  WHERE transaction_date IS NOT NULL
    AND lower(regexp_replace(coupon_status, '^\\s+|\\s+$', '', 'g')) IN ('used', 'applied')
  GROUP BY 1)
SELECT d.weekday, CAST(coalesce(n, 0) AS BIGINT) AS n FROM {_WEEKDAYS_SQL} LEFT JOIN a USING (weekday) ORDER BY ord
"""

CATEGORY_REVENUE_SQL = f"""
WITH a AS (SELECT product_category, sum({_REV}) AS revenue FROM txn_lines
           WHERE product_category IS NOT NULL GROUP BY 1)
SELECT product_category, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share,
       CAST(row_number() OVER (ORDER BY revenue DESC, product_category) AS INT) AS rank
FROM a
"""

COUPON_BY_GENDER_SQL = """
WITH s AS (SELECT gender, CASE WHEN coupon_status = 'Used' THEN 'Used' WHEN coupon_status = 'Clicked' THEN 'Clicked'
                               ELSE 'Not Used' END AS st FROM txn_lines WHERE gender IS NOT NULL)
SELECT gender, CAST(count(*) FILTER (st = 'Not Used') AS BIGINT) AS not_used,
       CAST(count(*) FILTER (st = 'Clicked') AS BIGINT) AS clicked,
       CAST(count(*) FILTER (st = 'Used') AS BIGINT) AS used
FROM s GROUP BY gender
"""

GST_STATS_SQL = """
SELECT min(gst) AS min_gst, median(gst) AS median_gst, avg(gst) AS mean_gst, max(gst) AS max_gst FROM txn_lines
"""

DELIVERY_STATS_SQL = """
SELECT CAST(min(delivery_charges) AS DOUBLE) AS min_delivery,
       median(CAST(delivery_charges AS DOUBLE)) AS median_delivery,
       avg(CAST(delivery_charges AS DOUBLE)) AS mean_delivery,
       CAST(max(delivery_charges) AS DOUBLE) AS max_delivery FROM txn_lines
"""

_GST_AMOUNTS = """
WITH sc AS (SELECT CASE WHEN median(gst) > 1 THEN 0.01 ELSE 1.0 END AS k FROM txn_lines),
amt AS (SELECT CAST(online_spend + offline_spend AS DOUBLE) * (gst * (SELECT k FROM sc)) AS x FROM txn_lines),
v AS (SELECT x FROM amt WHERE x IS NOT NULL)
"""

GST_HISTOGRAM_SQL = (
    _GST_AMOUNTS
    + """
, st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
                CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b,
                count(*) AS n, sum(x) AS s FROM v),
p AS (SELECT a, b, n, (b - a) / 30 AS w FROM st WHERE n > 0 AND s <> 0),
g AS (SELECT x, a, b, w, least(greatest(floor((x - a) * (30 / (b - a))), 0), 29) AS g0 FROM v, p),
f AS (SELECT CASE WHEN x < (CASE WHEN g0 >= 30 THEN b ELSE g0 * w + a END) THEN g0 - 1
                  WHEN x >= (CASE WHEN g0 + 1 >= 30 THEN b ELSE (g0 + 1) * w + a END) AND g0 <> 29 THEN g0 + 1
                  ELSE g0 END + 1 AS bin FROM g),
c AS (SELECT bin, count(*) AS n FROM f GROUP BY bin)
SELECT CAST(i AS INT) AS bin, a + (i - 1) * w AS lo, CASE WHEN i = 30 THEN b ELSE a + i * w END AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n, coalesce(c.n, 0) / (p.n * w) AS density
FROM p, range(1, 31) r(i) LEFT JOIN c ON c.bin = r.i ORDER BY i
"""
)

GST_DENSITY_SQL = (
    _GST_AMOUNTS
    + """
, st AS (SELECT min(x) AS m, max(x) - min(x) AS r, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
grid AS (SELECT CAST(i AS INT) AS point, (m - r / 2) + i * 2 * r / 999 AS x FROM st, range(0, 1000) t(i)
         WHERE n >= 2 AND h > 0),
c AS (SELECT x AS a, count(*) AS k FROM v GROUP BY x)
SELECT point, grid.x, sum(k * exp(-((grid.x - a) * (grid.x - a)) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM grid, c, st GROUP BY point, grid.x, n, h ORDER BY point
"""
)

COUPON_DISTRIBUTION_SQL = """
WITH k AS (SELECT coalesce(lower(regexp_replace(coupon_status, '^\\s+|\\s+$', '', 'g')), 'nan') AS t FROM txn_lines),
m AS (SELECT CASE WHEN t IN ('notused', 'not used', 'unused', '', 'nan') THEN 'Not used'
                  WHEN t IN ('clicked', 'click') THEN 'Clicked'
                  WHEN t IN ('used', 'applied') THEN 'Used'
                  ELSE array_to_string(list_transform(regexp_extract_all(t, '([[:alpha:]]+|[^[:alpha:]]+)'),
                       lambda r: CASE WHEN regexp_matches(r, '^[[:alpha:]]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')
             END AS coupon_status FROM k),
a AS (SELECT coupon_status, count(*) AS n FROM m GROUP BY 1)
SELECT coupon_status, CAST(n AS BIGINT) AS n, round_even(100.0 * n / sum(n) OVER (), 1) AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, coupon_status) AS INT) AS rank FROM a
"""

PRICE_VS_VOLUME_SQL = f"""
WITH a AS (SELECT product_description,
                  avg(CASE WHEN quantity <> 0 THEN CAST({_REV} AS DOUBLE) / quantity END) AS avg_price,
                  CAST(sum(quantity) AS BIGINT) AS units_sold
           FROM txn_lines WHERE product_description IS NOT NULL GROUP BY 1)
SELECT * FROM a WHERE avg_price > 0 AND units_sold > 0
"""

BEST_SELLERS_SQL = f"""
WITH p AS ({PRICE_VS_VOLUME_SQL.strip()}),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY units_sold DESC, product_description) AS INT) AS rank FROM p)
SELECT rank, product_description,
       CASE WHEN length(product_description) > 15 THEN substring(product_description, 1, 15) || '…'
            ELSE product_description END AS label, avg_price, units_sold
FROM r WHERE rank <= 5
"""

TOP_PRODUCTS_BY_CHANNEL_SQL = """
WITH a AS (SELECT product_description, coalesce(sum(online_spend), 0) AS online, coalesce(sum(offline_spend), 0) AS offline
           FROM txn_lines WHERE product_description IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY online + offline DESC, product_description) AS INT) AS rank FROM a)
SELECT rank, product_description, CAST(online AS DOUBLE) AS online, CAST(offline AS DOUBLE) AS offline FROM r WHERE rank <= 20
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH a AS (SELECT product_description, sum({_REV}) AS revenue FROM txn_lines
           WHERE product_description IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, product_description) AS INT) AS rank FROM a)
SELECT rank, product_description, CAST(revenue AS DOUBLE) AS revenue FROM r WHERE rank <= 10
"""

TOP_PRODUCTS_BY_LOCATION_SQL = """
WITH a AS (SELECT location, product_description, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM txn_lines
           WHERE product_description IS NOT NULL AND location IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY location ORDER BY units DESC, product_description) AS INT) AS rank
      FROM a)
SELECT location, rank, product_description, units FROM r WHERE rank <= 5
"""

TOP_PRODUCTS_BY_GENDER_SQL = """
WITH a AS (SELECT gender, product_description, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM txn_lines
           WHERE product_description IS NOT NULL AND gender IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY gender ORDER BY units DESC, product_description) AS INT) AS rank
      FROM a)
SELECT gender, rank, product_description, units FROM r WHERE rank <= 20
"""

CUSTOMER_PARETO_SQL = f"""
WITH a AS (SELECT customer_id, sum({_REV}) AS revenue FROM txn_lines WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id) AS rk,
             sum(revenue) OVER (ORDER BY revenue DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(revenue) OVER () AS total FROM a)
SELECT CAST(rk AS BIGINT) AS rank, customer_id, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN total <> 0 THEN 100.0 * CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_pct,
       CASE WHEN total <> 0 THEN 100.0 * CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) <= 80 END AS within_threshold
FROM r
"""
