"""Ready-to-run queries: each takes a Spark session and the folder holding the
Parquet tables and returns the result DataFrame.

These are the entry points a scheduler or notebook calls; each reads the
tables it needs and composes the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import reports, rfm
from tillsight.sources.tables import read_txn_lines


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_txn_lines(spark, data_dir)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main customer table of scored customers with segments."""
    return rfm.rfm_segments(_tx(spark, data_dir))


# ---------------------------------------------------------------- customer tables


def rfm_metrics(spark, data_dir):
    return rfm.rfm_metrics(_tx(spark, data_dir))


def customer_features(spark, data_dir):
    return rfm.customer_features(_tx(spark, data_dir))


def rfm_quintile_cuts(spark, data_dir):
    return rfm.rfm_quintile_cuts(_tx(spark, data_dir))


def approx_rfm_quintile_cuts(spark, data_dir):
    return rfm.approx_rfm_quintile_cuts(_tx(spark, data_dir))


def frequency_rank(spark, data_dir):
    scored = rfm.scored_customers(rfm.rfm_metrics(_tx(spark, data_dir)))
    return rfm.frequency_rank(scored.select("customer_id", "frequency")).select("customer_id", "frequency", "rank")


def rfm_scores(spark, data_dir):
    return rfm.rfm_scores(rfm.rfm_metrics(_tx(spark, data_dir)))


def rfm_segments(spark, data_dir):
    return customer_segments(spark, data_dir)


def segment_sizes(spark, data_dir):
    return rfm.segment_sizes(customer_segments(spark, data_dir))


def standardized_rfm(spark, data_dir):
    return rfm.standardized_rfm(customer_segments(spark, data_dir))


# ---------------------------------------------------------------- sales reports


def location_category_units(spark, data_dir):
    return reports.location_category_units(_tx(spark, data_dir))


def channel_by_location(spark, data_dir):
    return reports.channel_by_location(_tx(spark, data_dir))


def customer_pareto(spark, data_dir):
    return reports.customer_pareto(_tx(spark, data_dir))


def monthly_revenue(spark, data_dir):
    return reports.monthly_revenue(_tx(spark, data_dir))


def category_revenue(spark, data_dir):
    return reports.category_revenue(_tx(spark, data_dir))


def geo_revenue(spark, data_dir):
    return reports.geo_revenue(_tx(spark, data_dir))


def geo_center(spark, data_dir):
    return reports.geo_center(_tx(spark, data_dir))


def location_revenue(spark, data_dir):
    return reports.location_revenue(_tx(spark, data_dir))


def coupon_by_gender(spark, data_dir):
    return reports.coupon_by_gender(_tx(spark, data_dir))


def coupon_distribution(spark, data_dir):
    return reports.coupon_distribution(_tx(spark, data_dir))


def gst_stats(spark, data_dir):
    return reports.gst_stats(_tx(spark, data_dir))


def approx_gst_stats(spark, data_dir):
    return reports.approx_gst_stats(_tx(spark, data_dir))


def delivery_stats(spark, data_dir):
    return reports.delivery_stats(_tx(spark, data_dir))


def gst_histogram(spark, data_dir):
    return reports.gst_histogram(_tx(spark, data_dir))


def gst_density(spark, data_dir):
    return reports.gst_density(_tx(spark, data_dir))


def channel_by_weektype(spark, data_dir):
    return reports.channel_by_weektype(_tx(spark, data_dir))


def channel_by_weekday(spark, data_dir):
    return reports.channel_by_weekday(_tx(spark, data_dir))


def used_coupons_by_weekday(spark, data_dir):
    return reports.used_coupons_by_weekday(_tx(spark, data_dir))


def price_vs_volume(spark, data_dir):
    return reports.price_vs_volume(_tx(spark, data_dir))


def best_sellers(spark, data_dir):
    return reports.best_sellers(_tx(spark, data_dir))


def top_products_by_channel(spark, data_dir):
    return reports.top_products_by_channel(_tx(spark, data_dir))


def top_products_by_location(spark, data_dir):
    return reports.top_products_by_location(_tx(spark, data_dir))


def top_products_by_gender(spark, data_dir):
    return reports.top_products_by_gender(_tx(spark, data_dir))


def top_products_by_revenue(spark, data_dir):
    return reports.top_products_by_revenue(_tx(spark, data_dir))


def approx_top_products(spark, data_dir):
    return reports.approx_top_products(_tx(spark, data_dir))


# ---------------------------------------------------------------- segment reports


def purchase_intervals(spark, data_dir):
    from tillsight.operators.intervals import purchase_intervals as intervals

    return intervals(_tx(spark, data_dir))


def revenue_change(spark, data_dir):
    from tillsight.operators.revenue_change import revenue_change as change

    return change(_tx(spark, data_dir))


def cohort_retention(spark, data_dir):
    """Share of each first-purchase month's customers buying again in each later month."""
    from tillsight.operators.retention import cohort_retention as retention

    return retention(_tx(spark, data_dir))


def segment_migration(spark, data_dir):
    """Customers moving between named segments from each month-end snapshot to the next."""
    from tillsight.operators import migration

    metrics = migration.monthly_customer_metrics(_tx(spark, data_dir))
    return migration.segment_migration(migration.monthly_segments(metrics))


# ---------------------------------------------------------------- cluster reports on score-derived labels


# ---------------------------------------------------------------- clustering


# ---------------------------------------------------------------- classifier inputs


def labelled_customers(spark, data_dir) -> DataFrame:
    """Scored customers with their six features and rule segment (the training set)."""
    tx = _tx(spark, data_dir)
    seg = rfm.rfm_segments(tx).select("customer_id", "segment")
    feats = rfm.customer_features(tx)
    return feats.join(seg, "customer_id", "inner").checkpoint(eager=True)


# ---------------------------------------------------------------- scoring requests


def _requests(spark, data_dir) -> DataFrame:
    from tillsight.sources.tables import SCORE_REQUESTS, read_table

    return read_table(spark, data_dir, SCORE_REQUESTS)


# ---------------------------------------------------------------- lines, sales and customers


def clean_transactions(spark, data_dir):
    from tillsight.operators import cleaning

    return cleaning.clean_transactions(_tx(spark, data_dir))


def bought_together(spark, data_dir):
    from tillsight.operators import baskets

    return baskets.bought_together(_tx(spark, data_dir))


def overdue_customers(spark, data_dir):
    from tillsight.operators import intervals

    return intervals.overdue_customers(_tx(spark, data_dir))


# ---------------------------------------------------------------- raw export lines


# ---------------------------------------------------------------- jobs


def sales_report_job(spark, data_dir):
    from tillsight.plans import jobs
    from tillsight.session import run_dir

    return jobs.sales_report_job(_tx(spark, data_dir), run_dir(spark, "sales_report_job"))


def segmentation_job(spark, data_dir):
    from tillsight.plans import jobs
    from tillsight.session import run_dir

    return jobs.segmentation_job(_tx(spark, data_dir), run_dir(spark, "segmentation_job"))


def refresh_segments_job(spark, data_dir):
    from tillsight.plans import jobs
    from tillsight.session import run_dir
    from tillsight.sources.tables import CSV_DROPS, read_table

    return jobs.refresh_segments_job(_tx(spark, data_dir), read_table(spark, data_dir, CSV_DROPS), run_dir(spark, "refresh_segments"))


def tax_return_job(spark, data_dir):
    from tillsight.plans import jobs
    from tillsight.session import run_dir

    return jobs.tax_return_job(_tx(spark, data_dir), run_dir(spark, "tax_return"))


# ---------------------------------------------------------------- streams over the line table


def _stream_run(spark, name: str) -> tuple[str, str]:
    from tillsight.session import run_dir

    base = run_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def streaming_rfm_upsert(spark, data_dir):
    from tillsight.streaming import transactions as st

    table, checkpoint = _stream_run(spark, "streaming_rfm_upsert")
    st.customer_table_stream(st.read_line_stream(spark, data_dir), table, checkpoint)
    return st.read_customer_table(spark, table)


def streaming_monthly_revenue(spark, data_dir):
    from tillsight.streaming import transactions as st

    table, checkpoint = _stream_run(spark, "streaming_monthly_revenue")
    st.monthly_revenue_stream(st.read_line_stream(spark, data_dir), table, checkpoint)
    return st.read_monthly(spark, table)


def streaming_location_category_units(spark, data_dir):
    from tillsight.streaming import transactions as st

    table, checkpoint = _stream_run(spark, "streaming_location_category_units")
    st.location_category_units_stream(st.read_line_stream(spark, data_dir), table, checkpoint)
    return st.read_units(spark, table)
