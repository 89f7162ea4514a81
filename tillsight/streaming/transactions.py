"""Keep customer, monthly and town-by-category tables current as transaction
lines arrive as a stream.

Monthly revenue and units per town and category are Structured Streaming
aggregations in update mode: Spark's state store holds one row per month or
per (town, category), late rows update their own month, and every micro-batch
upserts the changed rows into a versioned table.  The customer table needs
distinct sales per customer, which a streaming aggregate cannot count, so it
is maintained per micro-batch instead: new (customer, sale) pairs are found
against the pairs already stored, and the customer rows they touch are merged
into a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.columns import month_year
from tillsight.session import path_exists
from tillsight.sources.tables import strict_total_column
from tillsight.streaming.sinks import latest_before, read_latest, read_version, upsert_by_key, write_version

MONTHLY_SCHEMA = "month_year string, revenue double, coupon_revenue double"
UNITS_SCHEMA = "location string, product_category string, units bigint"
CUSTOMER_SCHEMA = (
    "customer_id bigint, last_purchase timestamp_ntz, first_purchase timestamp_ntz, "
    "frequency bigint, monetary decimal(38,2), online_sum decimal(38,2)"
)
SALES_SCHEMA = "customer_id bigint, transaction_id bigint"


def read_line_stream(spark: SparkSession, folder: str, pattern: str = "txn_lines*.parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """Transaction lines landing in ``folder`` as a stream.

    What matches ``pattern`` may be a file or a table's folder of part files.
    """
    path = f"{folder.rstrip('/')}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(query, available_now: bool) -> StreamingQuery:
    handle = query.trigger(availableNow=True).start() if available_now else query.start()
    if available_now:
        handle.awaitTermination()
    return handle


# ---------------------------------------------------------------- monthly revenue


def monthly_revenue_stream(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep monthly revenue and used-coupon revenue current; late rows update their month."""
    rev = F.coalesce(F.col("online_spend"), F.lit(0)) + F.coalesce(F.col("offline_spend"), F.lit(0))
    agg = (
        lines.where(F.col("transaction_date").isNotNull())
        .groupBy(month_year().alias("month_year"))
        .agg(
            F.sum(rev).alias("revenue"),
            F.sum(F.when(F.col("coupon_status") == "Used", rev)).alias("coupon_revenue"),
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = read_version(spark, table, latest_before(spark, table, batch_id), MONTHLY_SCHEMA)
        changed = batch.select(
            "month_year", F.col("revenue").cast("double"), F.col("coupon_revenue").cast("double")
        )
        write_version(upsert_by_key(current, changed, ["month_year"]), table, batch_id)

    query = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(query, available_now)


# ---------------------------------------------------------------- units per town and category


def location_category_units_stream(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep units sold per (town, category) current."""
    agg = (
        lines.where(F.col("location").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("location", "product_category")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = read_version(spark, table, latest_before(spark, table, batch_id), UNITS_SCHEMA)
        changed = batch.select("location", "product_category", F.col("units").cast("bigint"))
        write_version(upsert_by_key(current, changed, ["location", "product_category"]), table, batch_id)

    query = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(query, available_now)


# ---------------------------------------------------------------- customer table


def customer_upsert_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Merge one micro-batch of lines into the customer table (idempotent per batch id).

    ``table`` holds the versioned ``customers`` table and the distinct
    ``sales`` pairs already counted, stored per batch.
    """
    spark = batch.sparkSession
    cust_path, sales_path = f"{table}/customers", f"{table}/sales"
    lines = batch.where(F.col("customer_id").isNotNull())
    # Sales pairs are append-only, one folder per batch; a replayed batch
    # rewrites its own folder and reads only the folders before it.
    if path_exists(spark, sales_path):
        prev_sales = spark.read.parquet(sales_path).where(F.col("b") < batch_id).select(
            "customer_id", "transaction_id"
        )
    else:
        prev_sales = spark.createDataFrame([], SALES_SCHEMA)
    pairs = lines.where(F.col("transaction_id").isNotNull()).select("customer_id", "transaction_id").distinct()
    pairs.join(prev_sales, ["customer_id", "transaction_id"], "left_anti").write.mode("overwrite").parquet(
        f"{sales_path}/b={batch_id}"
    )
    new_pairs = spark.read.parquet(f"{sales_path}/b={batch_id}")
    total = strict_total_column(lines)
    delta = (
        lines.groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("d_last"),
            F.min("transaction_date").alias("d_first"),
            F.coalesce(F.sum(total), F.lit(0)).alias("d_mon"),
            F.coalesce(F.sum("online_spend"), F.lit(0)).alias("d_online"),
        )
        .join(new_pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("d_freq")), "customer_id", "left")
    )
    prev = read_version(spark, cust_path, latest_before(spark, cust_path, batch_id), CUSTOMER_SCHEMA)
    touched = prev.join(delta, "customer_id", "right").select(
        "customer_id",
        F.greatest("last_purchase", "d_last").alias("last_purchase"),
        F.least("first_purchase", "d_first").alias("first_purchase"),
        (F.coalesce("frequency", F.lit(0)) + F.coalesce("d_freq", F.lit(0))).cast("bigint").alias("frequency"),
        (F.coalesce("monetary", F.lit(0)) + F.col("d_mon")).cast("decimal(38,2)").alias("monetary"),
        (F.coalesce("online_sum", F.lit(0)) + F.col("d_online")).cast("decimal(38,2)").alias("online_sum"),
    )
    write_version(upsert_by_key(prev, touched, ["customer_id"]), cust_path, batch_id)


def customer_table_stream(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep per-customer last and first purchase, distinct sales and spend current."""
    query = (
        lines.writeStream.foreachBatch(lambda b, i: customer_upsert_batch(b, i, table))
        .option("checkpointLocation", checkpoint)
    )
    return _run(query, available_now)


def read_customer_table(spark: SparkSession, table: str) -> DataFrame:
    cust = read_latest(spark, f"{table}/customers", CUSTOMER_SCHEMA)
    return cust.select(
        "customer_id",
        "last_purchase",
        "first_purchase",
        "frequency",
        F.col("monetary").cast("double").alias("monetary"),
        F.col("online_sum").cast("double").alias("online_sum"),
    )


def read_monthly(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, MONTHLY_SCHEMA)


def read_units(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, UNITS_SCHEMA)


# Reference SQL (DuckDB, over a txn_lines view): the tables the streams converge to.
CUSTOMER_TABLE_SQL = """
SELECT customer_id, max(transaction_date) AS last_purchase, min(transaction_date) AS first_purchase,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS frequency,
       CAST(coalesce(sum(online_spend + offline_spend), 0) AS DOUBLE) AS monetary,
       CAST(coalesce(sum(online_spend), 0) AS DOUBLE) AS online_sum
FROM txn_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

LOCATION_CATEGORY_UNITS_SQL = """
SELECT location, product_category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM txn_lines WHERE location IS NOT NULL AND product_category IS NOT NULL GROUP BY ALL
"""
