"""Global order statistics without a single-task window.

A window with no ``partitionBy`` moves every row into one task.  Here rows are
first cut into order-preserving range buckets whose boundaries come from a
bounded sample of the sort key; each bucket is numbered by an ordinary
partitioned window, and a small table of per-bucket totals supplies the
offsets.  The boundaries are literals in the plan, so every branch that reads
the buckets sees the same ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows one window task may hold before the key range is cut into buckets.
ROWS_PER_BUCKET = 2_000_000
# Fewer rows are cut too, into up to so many buckets of this size: later steps work on the
# partitions that the ranking leaves, so one bucket would leave them all to one task.
SPREAD_BUCKETS, SPREAD_ROWS = 64, 50_000
# Upper bound on the number of buckets, which bounds the offsets table.
MAX_BUCKETS = 4096
# Sampled keys per bucket when choosing boundaries.
SAMPLES_PER_BUCKET = 20

_BUCKET = "__bucket"
_KEY = "__key"


def _bucket_of(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    """Binary search over sorted boundary literals: bucket i holds keys >= bounds[i-1]."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(key >= bounds[mid - 1], _bucket_of(key, bounds, mid, hi)).otherwise(
        _bucket_of(key, bounds, lo, mid - 1)
    )


def _sort_key(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> tuple[Column, list[str], list]:
    """A struct that sorts ascending in the requested order (descending keys negated)."""
    fields, names, types = [], [], []
    schema = {f.name: f.dataType for f in df.schema.fields}
    for i, (name, ascending) in enumerate(keys):
        dtype = schema[name]
        if not ascending and dtype.typeName() in ("string", "binary"):
            raise ValueError(f"descending order on text column {name} is not supported")
        expr = F.col(name) if ascending else -F.col(name)
        fields.append(expr.alias(f"k{i}"))
        names.append(f"k{i}")
        types.append(dtype)
    return F.struct(*fields), names, types


def add_buckets(
    df: DataFrame,
    keys: Sequence[tuple[str, bool]],
    n_rows: int,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    seed: int = 17,
) -> tuple[DataFrame, int]:
    """Add an order-preserving bucket column; returns the frame and bucket count.

    ``keys`` are (column, ascending) pairs and must be non-null; descending
    keys must be numeric.  A total order (for example ending in a unique id)
    keeps buckets balanced even when the leading key has a hot value.
    """
    spread = min(SPREAD_BUCKETS, math.ceil(n_rows / SPREAD_ROWS))
    n_buckets = min(MAX_BUCKETS, max(1, spread, math.ceil(n_rows / rows_per_bucket)))
    if n_buckets == 1:
        return df.withColumn(_BUCKET, F.lit(0)), 1
    key, names, types = _sort_key(df, keys)
    fraction = min(1.0, SAMPLES_PER_BUCKET * n_buckets / max(n_rows, 1))
    sample = [tuple(r[_KEY]) for r in df.select(key.alias(_KEY)).sample(False, fraction, seed).collect()]
    sample.sort()
    if len(sample) < 2:
        return df.withColumn(_BUCKET, F.lit(0)), 1
    step = len(sample) / n_buckets
    cuts = sorted({sample[int(i * step)] for i in range(1, n_buckets)})
    bounds = [
        F.struct(*[F.lit(v).cast(t).alias(nm) for v, t, nm in zip(cut, types, names)]) for cut in cuts
    ]
    return df.withColumn(_BUCKET, _bucket_of(key, bounds, 0, len(bounds))), len(bounds) + 1


def _order_cols(keys: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(n).asc() if asc else F.col(n).desc() for n, asc in keys]


def ordered_index(
    df: DataFrame,
    keys: Sequence[tuple[str, bool]],
    partition_cols: Sequence[str] = (),
    running_sum_of: str | None = None,
    index_col: str = "row_number",
    running_col: str = "running_sum",
    n_rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Number rows 1, 2, ... in the order of ``keys`` within ``partition_cols``.

    Optionally also adds the running sum of ``running_sum_of`` over the same
    order (rows from the first up to the current one).  ``partition_cols``
    should have few distinct values (for example metric names or classes): the
    per-bucket offsets table has one row per bucket and group.
    """
    if n_rows is None:
        n_rows = df.count()
    part = list(partition_cols)
    full_keys = [(p, True) for p in part] + list(keys)
    bucketed, _ = add_buckets(df, full_keys, n_rows, rows_per_bucket)
    order = _order_cols(keys)
    win = Window.partitionBy(_BUCKET, *part).orderBy(*order)
    local = bucketed.withColumn(index_col, F.row_number().over(win))
    if running_sum_of is not None:
        local = local.withColumn(
            running_col,
            F.sum(running_sum_of).over(win.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    totals_aggs = [F.count(F.lit(1)).alias("__n")]
    if running_sum_of is not None:
        totals_aggs.append(F.sum(running_sum_of).alias("__s"))
    totals = bucketed.groupBy(_BUCKET, *part).agg(*totals_aggs)
    before = Window.partitionBy(*part).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _BUCKET,
        *part,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n_off"),
        *(
            [F.sum("__s").over(before).alias("__s_off")]
            if running_sum_of is not None
            else []
        ),
    )
    # The offsets table has at most MAX_BUCKETS rows per group: safe to broadcast.
    out = local.join(F.broadcast(offsets), [_BUCKET, *part], "inner")
    out = out.withColumn(index_col, F.col(index_col) + F.col("__n_off"))
    if running_sum_of is not None:
        out = out.withColumn(running_col, F.col(running_col) + F.coalesce(F.col("__s_off"), F.lit(0)))
    return out.drop(_BUCKET, "__n_off", "__s_off")


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float]
) -> dict[str, list[tuple[float, float, float]]]:
    """Linearly interpolated quantiles, exactly, for large inputs.

    For each column and probability p the value at 0-based position
    p × (n − 1) of the sorted non-null values is found from a running count over
    the distinct values (hot values collapse to one row first).  Returns, per
    column, (lower value, upper value, fraction) per probability, so that the
    quantile is lower + fraction × (upper − lower).  Empty columns map to [].
    """
    stacked = None
    for i, c in enumerate(columns):
        part = df.select(F.lit(i).alias("__m"), F.col(c).cast("double").alias("__v")).where(
            F.col("__v").isNotNull()
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("__m", "__v").agg(F.count(F.lit(1)).alias("__c"))
    summary = counts.groupBy("__m").agg(F.sum("__c").alias("n"), F.count(F.lit(1)).alias("d")).collect()
    totals = {r["__m"]: r["n"] for r in summary}
    indexed = ordered_index(
        counts,
        [("__v", True)],
        partition_cols=["__m"],
        running_sum_of="__c",
        running_col="__end",
        n_rows=sum(r["d"] for r in summary),
    )
    wanted: dict[int, list[int]] = {}
    for m, n in totals.items():
        pos = set()
        for p in probs:
            x = p * (n - 1)
            k = math.floor(x)
            pos.add(k)
            pos.add(min(k + 1, n - 1))
        wanted[m] = sorted(pos)
    if not wanted:
        return {c: [] for c in columns}
    cond = None
    for m, positions in wanted.items():
        in_range = None
        for k in positions:
            hit = (F.col("__end") - F.col("__c") <= k) & (F.col("__end") > k)
            in_range = hit if in_range is None else in_range | hit
        term = (F.col("__m") == m) & in_range
        cond = term if cond is None else cond | term
    rows = indexed.where(cond).select("__m", "__v", "__c", "__end").collect()
    out: dict[str, list[tuple[float, float, float]]] = {}
    for i, c in enumerate(columns):
        n = totals.get(i)
        if not n:
            out[c] = []
            continue
        mine = [(r["__end"] - r["__c"], r["__end"], r["__v"]) for r in rows if r["__m"] == i]

        def at(k: int) -> float:
            for start, end, v in mine:
                if start <= k < end:
                    return v
            raise RuntimeError("order statistic not found")

        res = []
        for p in probs:
            x = p * (n - 1)
            k = math.floor(x)
            res.append((at(k), at(min(k + 1, n - 1)), x - k))
        out[c] = res
    return out


def interpolate(lower: float, upper: float, frac: float) -> float:
    """Linear interpolation the way NumPy computes it."""
    if frac == 0:
        return lower
    return lower + (upper - lower) * frac
