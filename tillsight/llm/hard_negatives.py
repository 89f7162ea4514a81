"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are scaled and rounded down to whole numbers, so that inner products are exact.
Every row keeps its angles to a few reference directions.  By the triangle inequality, an
anchor's angle to a row lies between the difference and the sum of their angles to a
reference; with both lengths that bounds the score.  Only runs of rows whose bounds reach
into a window of wanted scores are multiplied with the anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import written

#: Directions that angles are measured to, of rows drawn by hash.
REFERENCES = 8
#: Rows and anchors that meet in one task, about; rows are bounded in runs of ``RUN_ROWS``.
BLOCK_ROWS, BLOCK_ANCHORS, RUN_ROWS = 16_384, 2048, 1024
#: Rows are kept apart by label in so many groups, as positives have the anchor's label.
FAMILIES = 8
#: Vectors of this length or more could give scores that no long holds.
TOO_LONG = 2.0**28
ANY_SCORE = 2**62


def _matrix(column: pa.ChunkedArray, dtype=None) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(dtype or flat.dtype)


def _angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True) * np.linalg.norm(references, axis=1)
    return np.arccos(np.clip(vectors @ references.T / np.where(lengths > 0, lengths, np.inf), -1, 1))


def prepared(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """A written table of whole-number vectors with their angles, dealt into blocks of alike rows."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(v) > 0)
    whole = F.transform(v, lambda x: F.floor(x * scale).cast("double"))
    rows = vectors.where(finite & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), whole.alias("v"))
    rows = written(rows.where(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x) < TOO_LONG**2).distinct(), "whole_vectors")
    size = F.size("v").alias("size")
    place = F.row_number().over(Window.partitionBy("size").orderBy(F.xxhash64("id"), "id"))
    some = rows.select("id", "v", size).withColumn("place", place).where(F.col("place") <= REFERENCES).collect()
    references = {n: np.array([r.v for r in some if r["size"] == n]) for n in {r["size"] for r in some}}

    def measure(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for n in set(table["size"].to_pylist()):
                part = table.filter(pa.compute.equal(table["size"], n))
                angles = _angles(_matrix(part["v"]), references[n])
                part = part.append_column("near", pa.array(angles.argmin(axis=1).astype(np.int32)))
                yield from part.append_column("angles", pa.array(list(angles))).to_batches()

    family = F.pmod(F.xxhash64("label"), F.lit(FAMILIES)).cast("int").alias("family")
    measured = rows.select("*", size, family).mapInArrow(measure, "id long, label string, v array<double>, size int, family int, near int, angles array<double>")
    measured = written(measured, "measured_vectors")
    group = ["size", "family", "near"]
    counts = measured.groupBy(*group).count().withColumn("parts", F.ceil(F.col("count") / BLOCK_ROWS)).drop("count")
    # One row for each length, family and reference.
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    return written(measured.join(F.broadcast(counts), group).select(*measured.columns, F.struct("family", "near", part.alias("part")).alias("block")), "vector_blocks")


def _first(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` best of each anchor's window: by score, then by the smaller id."""
    anchor, window, score, row_id = found
    order = np.lexsort((row_id, -score, window, anchor))
    anchor, window, score, row_id = (x[order] for x in found)
    starts = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1])]) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return [x[rank < k] for x in (anchor, window, score, row_id)]


def _reach(cos_most, cos_least, length, shortest, longest):
    """Largest and smallest score that such cosines allow, widened by what rounding may take."""
    slack = 1e-9 * length * longest + 1e-6
    most = length * np.where(cos_most > 0, longest, shortest) * cos_most + slack
    return most, length * np.where(cos_least > 0, shortest, longest) * cos_least - slack


def _search(rows: pa.Table, anchors: pa.Table, same_label: bool, k: int, least_percent: int | None) -> list[np.ndarray]:
    """The ``k`` best rows of a block in each score window of each anchor."""
    high = _matrix(anchors["high"], np.int64)
    low = np.full_like(high, -ANY_SCORE) if least_percent is None else -(-high * least_percent // 100)
    a, a_angles, a_ids = _matrix(anchors["v"]), _matrix(anchors["angles"]), anchors["id"].to_numpy()
    near = rows["block"][0].as_py()["near"]
    x_angles = _matrix(rows["angles"])
    order = np.argsort(x_angles[:, near], kind="stable")
    x, x_angles, x_ids = _matrix(rows["v"])[order], x_angles[order], rows["id"].to_numpy()[order]
    codes = pa.concat_arrays([t["label"].combine_chunks().cast(pa.string()) for t in (anchors, rows)]).dictionary_encode().indices.to_numpy()
    a_labels, x_labels = codes[: len(a)], codes[len(a) :][order]
    a_length, x_length = np.linalg.norm(a, axis=1), np.linalg.norm(x, axis=1)
    # Doubles hold every partial sum exactly below 2^53.
    exact = np.float64 if a_length.max() * x_length.max() < 2**52 else np.int64
    found = [np.zeros(0, np.int64)] * 4
    for first in range(0, len(x), RUN_ROWS):
        run = slice(first, first + RUN_ROWS)
        theta, length = x_angles[run], x_length[run]
        gap = np.maximum(0, np.maximum(theta.min(0) - a_angles, a_angles - theta.max(0))).max(1)
        widest = np.minimum(np.pi, (a_angles + theta.max(0)).min(1))
        most, least = _reach(np.cos(gap), np.cos(widest), a_length, length.min(), length.max())
        asks = np.flatnonzero((most >= low.min(1)) & (least <= high.max(1)))
        if not len(asks):
            continue
        alpha, theta = a_angles[asks, near, None], theta[None, :, near]
        most, least = _reach(np.cos(alpha - theta), np.cos(np.minimum(np.pi, alpha + theta)), a_length[asks, None], length, length)
        wanted = (most >= low[asks].min(1)[:, None]) & (least <= high[asks].max(1)[:, None])
        wanted &= (a_labels[asks, None] == x_labels[None, run]) == same_label
        here = first + np.flatnonzero(wanted.any(0))
        score = (a[asks].astype(exact) @ x[here].astype(exact).T).astype(np.int64)
        wanted = wanted[:, here - first] & (a_ids[asks, None] != x_ids[here])
        for window in range(low.shape[1]):
            i, j = np.nonzero(wanted & (score >= low[asks, window, None]) & (score <= high[asks, window, None]))
            new = [asks[i], np.full(len(i), window), score[i, j], x_ids[here[j]]]
            found = [np.concatenate(pair) for pair in zip(found, new)]
        found = _first(found, k)
        # Once a window is full, only rows that reach its last score matter.
        last = np.flatnonzero(np.bincount(found[0] * low.shape[1] + found[1], minlength=low.size) == k)
        worst = np.full(low.size, np.iinfo(np.int64).max)
        np.minimum.at(worst, found[0] * low.shape[1] + found[1], found[2])
        low.reshape(-1)[last] = worst[last]
    return [a_ids[found[0]], *found[1:]]


def _best(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int, least_percent: int | None = None) -> DataFrame:
    """The ``k`` best rows in each window of each anchor: ``anchor_id``, ``window``, ``rank``, ``id`` and ``score``.

    ``anchors`` lists the upper ends of its windows in ``high``; the lower ones are
    ``least_percent`` of them, or open.
    """
    parts = anchors.count() // BLOCK_ANCHORS + 1
    asked = anchors.withColumn("anchors", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).cast("int"))
    meets = ["size", "family"] if same_label else ["size"]
    asked = asked.select(*meets, "anchors", "id", "label", "v", "angles", "high").join(rows.select(*meets, "block").distinct(), meets)
    # Both sides come from the same rows; new names keep their columns apart.
    asked = asked.toDF(*(f"{c}_" for c in asked.columns)).toDF(*asked.columns)
    held = rows.withColumn("anchors", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    names = ["anchor_id", "window", "score", "id"]

    def search(block: pa.Table, asks: pa.Table) -> pa.Table:
        found = _search(block, asks, same_label, k, least_percent) if block.num_rows and asks.num_rows else [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(x, pa.int64()) for x in found], names)

    key = ["size", "block", "anchors"]
    found = held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, ", ".join(f"{n} long" for n in names))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    least_percent: int = 80,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
) -> DataFrame:
    """The hardest negatives for the nearest positives of every anchor.

    An anchor's positives are its ``n_positives`` other rows of the same label with the
    highest scores.  For each, the negatives are the first ``n_negatives`` rows of other
    labels that score from ``least_percent`` of the positive's score up to all of it.  Higher
    scores come first, ties go to the smaller id.  ``is_anchor`` is a condition on the id,
    which it finds in the column ``id``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  A positive that scores below 0 has no negatives.  Rows without id or
    label take no part, nor do vectors that are null, empty, hold a null or a number that is
    not finite, or are longer than 2^28 once scaled.  Repeated rows count once, other columns
    are ignored, and only vectors with as many components are compared.
    """
    rows = prepared(vectors, id_col, vector_col, label_col, scale)
    anchors = rows.where(is_anchor)
    positives = written(_best(rows, anchors.withColumn("high", F.array(F.lit(ANY_SCORE))), True, n_positives), "positives")
    by_rank = F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))))
    listed = positives.groupBy(F.col("anchor_id").alias("id")).agg(by_rank.alias("p"))
    # Absent positives repeat the last one, so that every anchor has as many windows.
    slots = F.transform(F.sequence(F.lit(1), F.lit(n_positives)), lambda i: F.get("p", F.least(i, F.size("p")) - 1)["positive_score"])
    negatives = _best(rows, anchors.join(listed.select("id", slots.alias("high")), "id"), False, n_negatives, least_percent)
    negatives = negatives.select("anchor_id", (F.col("window") + 1).alias("slot"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    of = positives.select("anchor_id", F.col("rank").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return of.join(negatives, ["anchor_id", "slot"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
