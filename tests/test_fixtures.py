"""Small hand-built inputs with known answers, including nulls and odd rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillsight.functions.columns import coupon_harmonized, coupon_strict, title_case
from tillsight.operators import reports, rfm

TX_SCHEMA = (
    "customer_id bigint, transaction_id bigint, transaction_date timestamp_ntz, gender string, location string, "
    "latitude string, longitude string, product_category string, product_description string, quantity bigint, "
    "online_spend decimal(18,2), offline_spend decimal(18,2), coupon_status string, gst double, "
    "delivery_charges decimal(18,2)"
)


def _d(x):
    return None if x is None else Decimal(str(x))


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


@pytest.fixture
def edge_tx(spark):
    rows = [
        (1, 100, _ts("2024-01-01 23:00:00"), "F", "North", "41", "29", "Bags", "Canvas Weekender Bag", 2,
         _d(60), _d(40), "Used", 18.0, _d(6)),
        (1, 100, _ts("2024-01-01 23:00:00"), "F", "North", "41", "29", "Office", "Pen", 0, _d(10), _d(0),
         " applied ", 18.0, _d(6)),
        (2, 101, _ts("2024-01-06 00:00:00"), "M", "South", "unknown", "30", "Office", "Pen", 5, _d(20), None,
         "Clicked", 10.0, _d(4)),
        (2, 102, _ts("2024-02-04 00:00:00"), "M", "South", "37", "30", "Bags", "Canvas Weekender Bag", 1, _d(0),
         _d(80), None, 5.0, _d(10)),
        (3, 103, None, "F", None, "37", "30", "Office", "Pen", 3, _d(15), _d(15), "semi-used", 10.0, None),
        (None, 104, _ts("2024-02-05 01:00:00"), None, "North", "41", "29", "Office", "Pen", 1, None, None,
         "unused", None, _d(2)),
    ]
    return spark.createDataFrame(rows, TX_SCHEMA)


def test_coupon_statuses(edge_tx):
    got = edge_tx.select(coupon_strict().alias("s"), coupon_harmonized().alias("h")).collect()
    assert [r.s for r in got] == ["Used", "Not Used", "Clicked", "Not Used", "Not Used", "Not Used"]
    assert [r.h for r in got] == ["Used", "Used", "Clicked", "Not used", "Semi-Used", "Not used"]


def test_title_case_matches_python(spark):
    words = ["semi-used", "EXPIRED", "they're here", "1st-class", "ÉTÉ à paris", "a"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(title_case("w")).collect()]
    assert got == [w.title() for w in words]


def test_gst_amount_and_unit_price(edge_tx):
    amounts = [r[0] for r in reports.with_gst_amount(edge_tx).select("gst_amount").collect()]
    expected = [18.0, 1.8, None, 4.0, 3.0, None]
    assert [None if a is None else round(a, 9) for a in amounts] == expected
    pv = reports.price_vs_volume(edge_tx).toPandas().set_index("product_description")
    assert math.isclose(pv.loc["Pen", "avg_price"], 14 / 3)
    assert pv.loc["Pen", "units_sold"] == 9
    assert pv.loc["Canvas Weekender Bag", "avg_price"] == 65
    best = reports.best_sellers(edge_tx).toPandas()
    assert best["label"].tolist() == ["Pen", "Canvas Weekende…"]


def test_calendar_reports(edge_tx):
    monthly = reports.monthly_revenue(edge_tx).toPandas().set_index("month_year")
    assert monthly.loc["2024-01", "revenue"] == 130 and monthly.loc["2024-01", "coupon_revenue"] == 100
    assert monthly.loc["2024-02", "revenue"] == 80 and pd.isna(monthly.loc["2024-02", "coupon_revenue"])
    wt = reports.channel_by_weektype(edge_tx).toPandas().set_index("weektype")
    assert (wt.loc["Weekday", "online"], wt.loc["Weekday", "offline"]) == (85, 55)
    assert (wt.loc["Weekday", "online_ratio"], wt.loc["Weekday", "offline_ratio"]) == (0.607, 0.393)
    assert (wt.loc["Weekend", "online_ratio"], wt.loc["Weekend", "offline_ratio"]) == (0.2, 0.8)
    wd = reports.channel_by_weekday(edge_tx).toPandas()
    assert wd["weekday"].tolist() == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    wd = wd.set_index("weekday")
    assert (wd.loc["Monday", "online"], wd.loc["Monday", "offline"]) == (70, 40)
    assert (wd.loc["Saturday", "online"], wd.loc["Sunday", "offline"]) == (20, 80)
    assert wd.loc["Tuesday"].isna().all()
    used = reports.used_coupons_by_weekday(edge_tx).toPandas().set_index("weekday")["n"]
    assert used["Monday"] == 2 and used.drop("Monday").sum() == 0


def test_geo_and_stats(edge_tx):
    geo = reports.geo_revenue(edge_tx).toPandas().set_index("location")
    assert geo.loc["North", "revenue"] == 110 and geo.loc["South", "revenue"] == 80
    center = reports.geo_center(edge_tx).first()
    assert (center.center_lat, center.center_lon) == (39.0, 29.5)
    st = reports.gst_stats(edge_tx).first()
    assert (st.min_gst, st.median_gst, st.max_gst) == (5.0, 10.0, 18.0)
    assert math.isclose(st.mean_gst, 12.2)


def test_rfm_metrics_strict(edge_tx):
    got = rfm.rfm_metrics(edge_tx).toPandas().set_index("customer_id")
    assert tuple(got.loc[1]) == (35, 1, 110.0)
    assert tuple(got.loc[2]) == (2, 2, 80.0)
    assert pd.isna(got.loc[3, "recency"]) and got.loc[3, "frequency"] == 1 and got.loc[3, "monetary"] == 30


def test_scores_on_cuts_and_ties(spark):
    money = spark.createDataFrame(
        [(i + 1, 1, i + 1, float(m)) for i, m in enumerate([10, 20, 30, 40, 50, 60])],
        "customer_id bigint, recency bigint, frequency bigint, monetary double",
    )
    assert [r.m_score for r in rfm.rfm_scores(money).orderBy("customer_id").collect()] == [1, 1, 2, 3, 4, 5]
    tied = spark.createDataFrame(
        [(i, 5, 1, 1.0) for i in range(1, 11)], "customer_id bigint, recency bigint, frequency bigint, monetary double"
    )
    assert [r.f_score for r in rfm.rfm_scores(tied).orderBy("customer_id").collect()] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_segment_grid(spark):
    pairs = [(r, f) for r in range(1, 6) for f in range(1, 6)]
    df = spark.createDataFrame(pairs, "r int, f int")
    got = {(x.r, x.f): x.s for x in df.select("r", "f", rfm.segment_of(F.col("r"), F.col("f")).alias("s")).collect()}
    assert got[(5, 5)] == "High-Value Loyalists" and got[(4, 5)] == "Loyal" and got[(5, 4)] == "Potential Loyalists"
    assert all(got[(5, f)] == "Recent Customers" for f in (1, 2, 3))
    assert got[(4, 3)] == got[(4, 4)] == "Promising" and got[(4, 1)] == got[(4, 2)] == "Others"
    assert got[(3, 3)] == "Need Attention" and got[(3, 4)] == "Others"
    assert all(got[(r, f)] == "At Risk" for r in (1, 2) for f in (3, 4, 5))
    assert all(got[(r, f)] == "Hibernating" for r in (1, 2) for f in (1, 2))


def _points(spark, xs):
    return spark.createDataFrame(
        pd.DataFrame({"customer_id": np.arange(len(xs)), "z_recency": np.asarray(xs, float), "z_frequency": 0.0,
                      "z_monetary": 0.0})
    )
