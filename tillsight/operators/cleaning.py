"""One clean form of the transaction lines for further analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import coupon_harmonized, finite_double, strip_ws


def clean_transactions(tx: DataFrame) -> DataFrame:
    """Each distinct line once, with ``copies``, the number of times that it was delivered.

    Towns lose surrounding white space, coordinates become numbers, coupon statuses get one
    spelling, and tax rates given as percents become fractions.  Lines are compared as they
    were delivered, so those that only cleaning makes equal stay apart.
    """
    # Few lines have copies, so adding them up before they are dealt out would only fill memory.
    # Lines of one sale stay side by side, as what they have in common takes little space when compressed.
    dealt = tx.repartition("customer_id", "transaction_id", "transaction_date")
    once = dealt.groupBy(*tx.columns).agg(F.count("*").alias("copies"))
    town = strip_ws("location")
    return once.withColumns({
        "location": F.when(town != "", town),
        "latitude": finite_double("latitude"),
        "longitude": finite_double("longitude"),
        "coupon_status": coupon_harmonized(),
        "gst": F.when(F.col("gst") > 1, F.col("gst") / 100).otherwise(F.col("gst")),
    })


# Reference SQL (DuckDB) over a txn_lines view.
CLEAN_TRANSACTIONS_SQL = r"""
WITH d AS (SELECT *, count(*) AS copies FROM txn_lines GROUP BY ALL),
k AS (SELECT *, coalesce(lower(regexp_replace(coupon_status, '^\s+|\s+$', '', 'g')), 'nan') AS t,
             regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS lat, regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS lon FROM d)
SELECT customer_id, transaction_id, transaction_date, gender,
       nullif(regexp_replace(location, '^\s+|\s+$', '', 'g'), '') AS location,
       CASE WHEN regexp_full_match(lat, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(lat AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(lon, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(lon AS DOUBLE) END AS longitude,
       product_category, product_description, quantity, online_spend, offline_spend,
       CASE WHEN t IN ('notused', 'not used', 'unused', '', 'nan') THEN 'Not used'
            WHEN t IN ('clicked', 'click') THEN 'Clicked'
            WHEN t IN ('used', 'applied') THEN 'Used'
            ELSE array_to_string(list_transform(regexp_extract_all(t, '([[:alpha:]]+|[^[:alpha:]]+)'),
                 lambda r: CASE WHEN regexp_matches(r, '^[[:alpha:]]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')
       END AS coupon_status,
       CASE WHEN gst > 1 THEN gst / 100 ELSE gst END AS gst, delivery_charges, ingested_at, copies
FROM k
"""
