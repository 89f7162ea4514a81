"""End-to-end jobs: outputs read back, missing columns skip only their reports."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import duck, frames_equal
from tillsight.operators import reports
from tillsight.operators.rfm import RFM_SEGMENTS_SQL
from tillsight.plans import jobs
from tillsight.sources.tables import read_table, read_txn_lines


def _tx(spark):
    return read_txn_lines(spark, os.path.join(data_root(), "sf0.001"))


def test_sales_report_job_writes_every_report(spark, scratch):
    tx = _tx(spark)
    status = jobs.sales_report_job(tx, scratch).toPandas()
    assert status["report"].tolist() == [name for name, _ in jobs.SALES_REPORTS]
    assert (status["status"] == "ok").all() and status["reason"].isna().all()
    for extra in ("geo_center", "gst_density"):
        assert os.path.isdir(os.path.join(scratch, extra))
    expected = reports.monthly_revenue(tx)
    back = spark.read.option("header", True).schema(expected.schema).csv(os.path.join(scratch, "monthly_revenue"))
    assert not frames_equal(back.toPandas(), expected.toPandas(), ["month_year"], rel=1e-9)


def test_missing_columns_skip_only_their_reports(spark, scratch):
    tx = _tx(spark).drop("gender", "latitude")
    status = jobs.sales_report_job(tx, scratch).toPandas().set_index("report")
    skipped = set(status.index[status["status"] == "skipped"])
    assert skipped == {"coupon_by_gender", "top_products_by_gender"}
    assert (status.drop(index=list(skipped))["status"] == "ok").all()
    # without coordinates the town revenue list stands in for the map
    assert os.path.isdir(os.path.join(scratch, "location_revenue"))
    assert not os.path.isdir(os.path.join(scratch, "geo_revenue"))


def test_segmentation_job_tables(spark, scratch):
    out = jobs.segmentation_job(_tx(spark), scratch).toPandas()
    assert out["customer_id"].is_unique and len(out) > 0
    assert out["kmeans_cluster"].between(0, 7).all() and out["hierarchical_cluster"].between(0, 7).all()
    for algo in ("kmeans", "hierarchical"):
        per = out.groupby(f"{algo}_cluster")[f"{algo}_desc"].nunique()
        assert (per == 1).all()
        lines = spark.read.text(os.path.join(scratch, f"cluster_descriptions_{algo}")).toPandas()["value"]
        ids = [int(v.split(":")[0].split()[1]) for v in lines]
        assert ids == sorted(ids) and all(v.startswith("Cluster ") for v in lines)
    if out["dbscan_cluster"].notna().any():
        assert os.path.isdir(os.path.join(scratch, "rfm_dbscan"))
    else:
        assert not os.path.isdir(os.path.join(scratch, "rfm_dbscan"))
    sil = spark.read.option("header", True).csv(os.path.join(scratch, "silhouettes"))
    assert sil.where(F.col("algorithm") == "kmeans").count() == 1


def test_refreshed_segments_equal_scoring_all_lines_at_once(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    got = jobs.refresh_segments_job(_tx(spark), read_table(spark, data_dir, "csv_drops"), os.path.join(scratch, "out")).toPandas()
    con = duck(data_dir)
    con.sql(f"CREATE TABLE before AS {RFM_SEGMENTS_SQL}")
    con.sql("CREATE TABLE history AS SELECT * FROM txn_lines")
    con.sql(f"""CREATE OR REPLACE VIEW txn_lines AS
        SELECT customer_id, transaction_id, transaction_date, online_spend, offline_spend FROM history UNION ALL
        SELECT customer_id, transaction_id, transaction_date, online_spend::DECIMAL(18,2), offline_spend::DECIMAL(18,2)
        FROM read_parquet('{scratch}/out/transactions/*.parquet')""")
    expected = con.sql(f"""
        WITH after AS ({RFM_SEGMENTS_SQL}),
        h AS (SELECT customer_id, count(DISTINCT transaction_id) AS n FROM history GROUP BY 1)
        SELECT a.customer_id, a.recency, a.frequency, a.frequency - coalesce(h.n, 0) AS new_sales,
               b.segment AS previous_segment, a.segment, a.segment IS DISTINCT FROM b.segment AS changed
        FROM after a LEFT JOIN before b USING (customer_id) LEFT JOIN h USING (customer_id)""").df()
    assert (expected["new_sales"] > 0).any()
    assert not frames_equal(got, expected, ["customer_id"])


def test_tax_return_counts_lines_once_and_keeps_the_rest(spark, scratch):
    schema = "transaction_date timestamp_ntz, gst double, online_spend decimal(18,2), offline_spend decimal(18,2)"
    day, inf = dt.datetime(2022, 3, 31, 23), float("inf")
    rows = [(day, 18.0, 100, 0), (day, 18.0, 100, 0), (day, 0.18, 50, 50), (day, 0.05, 10, 0), (None, None, 1, 1), (day, inf, 1, 1), (day, 0.05, None, 1)]
    table = spark.createDataFrame([(d, g, *[None if v is None else Decimal(v) for v in spends]) for d, g, *spends in rows], schema)
    got = jobs.tax_return_job(table, f"{scratch}/tax").orderBy("rate").collect()
    assert [tuple(r) for r in got] == [("2022-03", 0.05, 1, 10.0, 0.5), ("2022-03", 0.18, 2, 200.0, 36.0)]
    left = spark.read.parquet(f"{scratch}/tax/left_out")
    assert sorted(r.lacks for r in left.collect()) == ["date, rate", "rate", "taxable value"]
