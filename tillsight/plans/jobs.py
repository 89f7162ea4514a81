"""End-to-end jobs: sales reports, customer segmentation, classifier training,
and batch scoring of typed-in requests.

Each job reads its inputs once, cuts lineage where several passes follow
(written tables or checkpoints in the shared folder), writes its outputs under
``out_dir`` and returns a small summary table.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import month_year, weekday_name, weektype
from tillsight.operators import classifier, clustering, density, hierarchy, profiles, reports, rfm, sampling, tax_return
from tillsight.operators import scoring, segments
from tillsight.session import stored
from tillsight.sources.csv_files import ingest_csv_lines, write_ingested, write_lines, write_report
from tillsight.sources.tables import revenue_column

# The twenty sales reports in order, with the columns each needs.
SALES_REPORTS: list[tuple[str, list[str]]] = [
    ("location_category_units", ["location", "product_category", "quantity"]),
    ("channel_by_location", ["location", "online_spend", "offline_spend"]),
    ("customer_pareto", ["customer_id", "total_spend"]),
    ("rfm_kmeans_overview", ["customer_id", "transaction_id", "transaction_date", "total_spend"]),
    ("monthly_revenue", ["transaction_date", "total_spend", "coupon_status"]),
    ("category_revenue", ["product_category", "total_spend"]),
    ("geo_revenue", ["location", "total_spend"]),
    ("coupon_by_gender", ["gender", "coupon_status"]),
    ("coupon_distribution", ["coupon_status"]),
    ("gst_stats", ["gst"]),
    ("delivery_stats", ["delivery_charges"]),
    ("gst_histogram", ["online_spend", "offline_spend", "gst"]),
    ("channel_by_weektype", ["online_spend", "offline_spend", "transaction_date"]),
    ("channel_by_weekday", ["online_spend", "offline_spend", "transaction_date"]),
    ("top_products_by_channel", ["product_description", "online_spend", "offline_spend"]),
    ("top_products_by_location", ["location", "product_description", "quantity"]),
    ("top_products_by_gender", ["gender", "product_description", "quantity"]),
    ("top_products_by_revenue", ["product_description", "total_spend"]),
    ("used_coupons_by_weekday", ["coupon_status", "transaction_date"]),
    ("price_vs_volume", ["product_description", "quantity"]),
]


def prepare_lines(tx: DataFrame, out_dir: str) -> DataFrame:
    """Add total spend, month, weekday and week type once, and write the result.

    The written table cuts the lineage: every report reads only the columns it
    needs from it, and a lost executor recomputes nothing upstream.
    """
    prepared = tx.withColumn("total_spend", revenue_column(tx))
    if "transaction_date" in tx.columns:
        prepared = (
            prepared.withColumn("month_year", month_year())
            .withColumn("weekday", weekday_name())
            .withColumn("weektype", weektype())
        )
    path = f"{out_dir}/_prepared"
    prepared.write.mode("overwrite").parquet(path)
    return tx.sparkSession.read.parquet(path)


def _run(name: str, needs: list[str], tx: DataFrame, body: Callable[[], None]) -> tuple[str, str, str | None]:
    missing = [c for c in needs if c not in tx.columns]
    if missing:
        return name, "skipped", f"missing columns: {', '.join(missing)}"
    try:
        body()
        return name, "ok", None
    except Exception as exc:  # one failing report must not stop the others
        return name, "failed", f"{type(exc).__name__}: {str(exc).splitlines()[0][:200] if str(exc) else ''}"


def sales_report_job(tx: DataFrame, out_dir: str) -> DataFrame:
    """Run the twenty sales reports, writing each report's table to its own folder.

    Returns one status row per report: 'ok', 'skipped' (a needed column is
    absent) or 'failed' (it raised), with a short reason.
    """
    spark = tx.sparkSession
    lines = prepare_lines(tx, out_dir)
    status = []

    def writer(name: str, fn: Callable[[DataFrame], DataFrame]) -> Callable[[], None]:
        return lambda: write_report(fn(lines), f"{out_dir}/{name}")

    for name, needs in SALES_REPORTS:
        if name == "geo_revenue":

            def geo() -> None:
                if reports.has_coordinates(lines):
                    write_report(reports.geo_revenue(lines), f"{out_dir}/geo_revenue")
                    write_report(reports.geo_center(lines), f"{out_dir}/geo_center")
                else:
                    write_report(reports.location_revenue(lines), f"{out_dir}/location_revenue")

            status.append(_run(name, needs, lines, geo))
        elif name == "gst_histogram":

            def hist() -> None:
                write_report(reports.gst_histogram(lines), f"{out_dir}/gst_histogram")
                write_report(reports.gst_density(lines), f"{out_dir}/gst_density")

            status.append(_run(name, needs, lines, hist))
        elif name == "rfm_kmeans_overview":
            status.append(
                _run(name, needs, lines, writer(name, lambda d: clustering.rfm_kmeans_overview(d)))
            )
        else:
            status.append(_run(name, needs, lines, writer(name, getattr(reports, name))))
    table = spark.createDataFrame(status, "report string, status string, reason string")
    write_report(table, f"{out_dir}/_status")
    return table


def _clustered(customers: DataFrame, labels: DataFrame | None, algo: str) -> DataFrame:
    if labels is None:
        return customers.withColumn(f"{algo}_cluster", F.lit(None).cast("int")).withColumn(
            f"{algo}_desc", F.lit(None).cast("string")
        )
    return profiles.attach_clusters(customers, labels, algo)


def _write_algo(customers: DataFrame, labels: DataFrame, algo: str, out_dir: str) -> None:
    base = customers.select("customer_id", "recency", "frequency", "monetary", "segment")
    labelled = base.join(labels, "customer_id", "inner")
    desc = profiles.cluster_descriptions(profiles.cluster_profiles(labelled))
    write_report(profiles.attach_clusters(base, labels), f"{out_dir}/rfm_{algo}")
    write_lines(profiles.description_lines(desc), f"{out_dir}/cluster_descriptions_{algo}")


def segmentation_job(tx: DataFrame, out_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Score and segment customers, cluster them three ways, describe and export the clusters.

    Writes per algorithm the clustered customer table and its description
    lines, the silhouettes, and the top products per segment; DBSCAN outputs
    are omitted when no setting wins.  Returns the clustered customer table.
    """
    spark = tx.sparkSession
    customers = rfm.rfm_segments(tx).checkpoint(eager=True)
    points = clustering.standardize(customers, ["recency", "frequency", "monetary"]).checkpoint(eager=True)
    km = clustering.kmeans_labels(points, k=k, seed=seed).checkpoint(eager=True)
    ward = hierarchy.ward_clusters(points, k=k).checkpoint(eager=True)
    search, db = density.dbscan_search(points)
    write_report(search, f"{out_dir}/dbscan_search")
    if db is not None:
        db = db.checkpoint(eager=True)
    wide = points.join(km.withColumnRenamed("cluster", "km"), "customer_id").join(
        ward.withColumnRenamed("cluster", "hc"), "customer_id"
    )
    names = ["km", "hc"]
    if db is not None:
        wide = wide.join(db.withColumnRenamed("cluster", "db"), "customer_id")
        names.append("db")
    sils = {r["s"]: r["silhouette"] for r in clustering.silhouette_scores(wide, names).collect()}
    algos = ["kmeans", "hierarchical"] + (["dbscan"] if db is not None else [])
    spark.createDataFrame(
        [(a, sils.get(i)) for i, a in enumerate(algos)], "algorithm string, silhouette double"
    ).write.mode("overwrite").option("header", True).csv(f"{out_dir}/silhouettes")
    _write_algo(customers, km, "kmeans", out_dir)
    _write_algo(customers, ward, "hierarchical", out_dir)
    if db is not None:
        _write_algo(customers, db, "dbscan", out_dir)
    write_report(segments.top_products_by_segment(tx, customers), f"{out_dir}/top_products_by_segment")
    table = _clustered(customers, km, "kmeans")
    table = _clustered(table, ward, "hierarchical")
    table = _clustered(table, db, "dbscan")
    return table.select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "segment",
        "kmeans_cluster", "kmeans_desc", "hierarchical_cluster", "hierarchical_desc", "dbscan_cluster", "dbscan_desc",
    )


def labelled_customers(tx: DataFrame) -> DataFrame:
    """Scored customers with their six features and rule segment."""
    seg = rfm.rfm_segments(tx).select("customer_id", "segment")
    return rfm.customer_features(tx).join(seg, "customer_id", "inner")


def training_job(tx: DataFrame, out_dir: str, seed: int = 42, parallelism: int = 8) -> DataFrame:
    """Train, tune, evaluate and save the segment classifier.

    Writes the tuning table, the hold-out classification report, the feature
    importances and the model (with its label list and feature count).
    Returns the hold-out report.
    """
    data = sampling.stratified_split(labelled_customers(tx), seed=seed).checkpoint(eager=True)
    train = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    folds = sampling.stratified_folds(train, seed=seed).checkpoint(eager=True)
    table, best = classifier.tune(train, folds, seed=seed, parallelism=parallelism)
    table.write.mode("overwrite").parquet(f"{out_dir}/tuning")
    trees, depth, leaf, cw = best
    model = classifier.fit_classifier(
        train, n_trees=trees, max_depth=depth, min_leaf=leaf, seed=seed
    )
    classifier.save_model(model, f"{out_dir}/model")
    meta = {
        "labels": classifier.model_labels(model),
        "features": classifier.model_features(model),
        "n_features": len(classifier.model_features(model)),
        "best": {"n_trees": trees, "max_depth": depth, "min_leaf": leaf, "class_weight": cw},
    }
    spark = tx.sparkSession
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/model_meta"
    )
    report = classifier.classification_report(classifier.predict(model, test))
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    classifier.feature_importances(model).write.mode("overwrite").parquet(f"{out_dir}/importances")
    return spark.read.parquet(f"{out_dir}/report")


def batch_scoring_job(requests: DataFrame, model_path: str, out_dir: str | None = None) -> DataFrame:
    """Validate requests and predict each valid request's segment with a saved model.

    Returns request_id, recency, error and segment (null for invalid requests).
    """
    model = classifier.load_model(model_path)
    validated = scoring.validate_requests(requests).checkpoint(eager=True)
    n_features = len(classifier.model_features(model))
    feats = scoring.request_features(validated, n_features=n_features)
    predicted = classifier.predict(model, feats).select("request_id", F.col("predicted").alias("segment"))
    out = validated.join(predicted, "request_id", "left").select("request_id", "recency", "error", "segment")
    if out_dir:
        out.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    return out


def refresh_segments_job(history: DataFrame, export_lines: DataFrame, out_dir: str) -> DataFrame:
    """Load new export lines on top of the history and score all customers again.

    ``history`` holds transaction lines, ``export_lines`` raw lines as ``ingest_csv_lines`` takes
    them.  Writes the typed new lines, the unreadable ones and the refreshed customers.  Returns
    the latter: customer_id, recency, frequency, new_sales (sales the history lacks),
    previous_segment (null for a new customer), segment and changed.
    """
    spark = history.sparkSession
    written = write_ingested(stored(ingest_csv_lines(export_lines), "export_lines"), out_dir)
    scored = ["customer_id", "transaction_id", "transaction_date", "online_spend", "offline_spend"]
    old = history.select(*scored)
    new = spark.read.parquet(written["transactions"]).select(*[F.col(c).cast(old.schema[c].dataType) for c in scored])

    sale = ["customer_id", "transaction_id"]
    unseen = new.dropna(subset=sale).select(*sale).distinct().join(old.select(*sale), sale, "left_anti")
    new_sales = unseen.groupBy("customer_id").agg(F.count("*").alias("new_sales"))
    before = rfm.rfm_segments(old).select("customer_id", F.col("segment").alias("previous_segment"))
    after = rfm.rfm_segments(old.union(new)).join(before, "customer_id", "left").join(new_sales, "customer_id", "left")
    customers = after.select(
        "customer_id", "recency", "frequency", F.coalesce("new_sales", F.lit(0)).alias("new_sales"),
        "previous_segment", "segment", (~F.col("segment").eqNullSafe(F.col("previous_segment"))).alias("changed"),
    )
    customers.write.parquet(f"{out_dir}/customers")
    return spark.read.parquet(f"{out_dir}/customers")


def tax_return_job(tx: DataFrame, out_dir: str) -> DataFrame:
    """Write the tax return and, apart from it, the lines that can't be declared.

    ``{out_dir}/return`` has a row for each month and rate; ``{out_dir}/left_out`` has the
    lines without date, rate or taxable value, and says in ``lacks`` what each is missing.
    Returns the tax return.
    """
    lines = stored(tax_return.taxed_lines(tx), "tax_lines")
    lines.where("lacks IS NOT NULL").select(*tx.columns, "lacks").write.parquet(f"{out_dir}/left_out")
    tax_return.tax_return(lines).write.parquet(f"{out_dir}/return")
    return tx.sparkSession.read.parquet(f"{out_dir}/return")
