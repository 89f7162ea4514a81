"""Whole days between sale times do not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillsight.operators.rfm import whole_days


def test_days_across_a_clock_change(spark):
    # 02:30 does not exist in New York on that day.
    times = [(dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 11, 2, 45)), (dt.datetime(2024, 3, 9, 3), dt.datetime(2024, 3, 10, 2, 30))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame(times, "a timestamp_ntz, b timestamp_ntz")
        assert [r.d for r in rows.select(whole_days(F.col("a"), F.col("b")).alias("d")).collect()] == [1, 0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
