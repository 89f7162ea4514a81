"""Streams over landing files: several micro-batches, a restart and a replayed batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import duck, frames_equal
from tillsight.operators import reports
from tillsight.streaming import transactions as st


@pytest.fixture
def landing():
    """The sample line table, in arrival order, cut into four landing files."""
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(data_root(), "sf0.001", "txn_lines.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("ingested_at", "ascending")]))
    n = table.num_rows
    bounds = [0, n // 4, n // 2, 3 * n // 4, n]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(4)]


def test_streams_converge_to_batch_result_across_restart(spark, scratch, landing):
    import pyarrow.parquet as pq

    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)

    def land(i):
        pq.write_table(landing[i], os.path.join(inbox, f"txn_lines_{i}.parquet"))

    cust, month, units = (os.path.join(scratch, n) for n in ("cust", "month", "units"))
    ck = {n: os.path.join(scratch, "ck_" + n) for n in ("cust", "month", "units")}
    for i in range(3):
        land(i)
    stream = st.read_line_stream(spark, inbox, files_per_batch=1)
    st.customer_table_stream(stream, cust, ck["cust"])
    st.monthly_revenue_stream(stream, month, ck["month"])
    st.location_category_units_stream(stream, units, ck["units"])
    # restart after the stop with one more file
    land(3)
    stream = st.read_line_stream(spark, inbox, files_per_batch=1)
    st.customer_table_stream(stream, cust, ck["cust"])
    st.monthly_revenue_stream(stream, month, ck["month"])
    st.location_category_units_stream(stream, units, ck["units"])

    con = duck(os.path.join(data_root(), "sf0.001"))
    got = st.read_customer_table(spark, cust).toPandas()
    exp = con.sql(st.CUSTOMER_TABLE_SQL).df()
    assert not frames_equal(got, exp, ["customer_id"])
    got = st.read_monthly(spark, month).toPandas()
    assert not frames_equal(got, con.sql(reports.MONTHLY_REVENUE_SQL).df(), ["month_year"])
    got = st.read_units(spark, units).toPandas()
    assert not frames_equal(got, con.sql(st.LOCATION_CATEGORY_UNITS_SQL).df(), ["location", "product_category"])


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    src = os.path.join(data_root(), "sf0.001", "txn_lines.parquet")
    lines = spark.read.parquet(src)
    first = lines.where(F.col("ingested_at") < F.lit("2022-06-01").cast("timestamp_ntz"))
    second = lines.where(F.col("ingested_at") >= F.lit("2022-06-01").cast("timestamp_ntz"))
    table = os.path.join(scratch, "cust")
    st.customer_upsert_batch(first, 0, table)
    st.customer_upsert_batch(second, 1, table)
    once = st.read_customer_table(spark, table).toPandas()
    st.customer_upsert_batch(second, 1, table)  # the same batch delivered again after a failure
    twice = st.read_customer_table(spark, table).toPandas()
    assert not frames_equal(once, twice, ["customer_id"])
    exp = duck(os.path.join(data_root(), "sf0.001")).sql(st.CUSTOMER_TABLE_SQL).df()
    assert not frames_equal(twice, exp, ["customer_id"])


def test_table_stored_as_a_folder(spark, scratch):
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.001", "txn_lines.parquet"))
    lines.repartition(3).write.parquet(os.path.join(scratch, "txn_lines.parquet"))
    table = os.path.join(scratch, "month")
    st.monthly_revenue_stream(st.read_line_stream(spark, scratch), table, os.path.join(scratch, "ck"))
    exp = duck(os.path.join(data_root(), "sf0.001")).sql(reports.MONTHLY_REVENUE_SQL).df()
    assert len(exp) and not frames_equal(st.read_monthly(spark, table).toPandas(), exp, ["month_year"])
