"""Near-duplicate documents by improved consistent weighted sampling.

A document is a weighted set of five-word shingles.  A shingle weighs its count in the
document times the mean inverse document frequency of its words.  Frequencies are those
of words, not of whole shingles: a shingle's own frequency is the size of its group of
copies, so such weights would push the members of a large group apart.

Samples of the sets are cut into bands.  Documents that share a band are compared in
full, by weighted Jaccard similarity.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import components
from tillsight.llm.tables import written
from tillsight.llm.words import mixed, utf8, words

SHINGLE_WORDS = 5
THRESHOLD = 0.8

#: 24 bands of 6 out of 96 samples find a pair of similarity 0.8 with probability 0.998.
SAMPLES, BANDS, BAND_ROWS = 96, 24, 6

#: Words in fewer than one in so many documents share the highest weight.  The words above
#: that share number at most RARE times the distinct words of a mean document.
RARE = 1000

#: The sampling scheme's random numbers: a hash picks one of so many draws.
_DRAWS = 1 << 16
#: Steps of the logarithm of a weight that sampling tells apart.
_LEVELS = 8
#: Cells of the hashes-by-samples table worked on at a time.
_CELLS = 1 << 18
#: Word hashes held before they are counted.
_HELD = 4_000_000


def _random() -> np.random.Generator:
    return np.random.Generator(np.random.PCG64(5489))


@lru_cache(1)
def _scheme() -> tuple[np.ndarray, ...]:
    """The draws r, ln c and beta, a multiplier for each sample, and the samples of each band."""
    rng = _random()
    r, c = rng.gamma(2.0, 1.0, _DRAWS), rng.gamma(2.0, 1.0, _DRAWS)
    multipliers = rng.integers(1, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
    dealt = np.concatenate([rng.permutation(SAMPLES) for _ in range(-(-BANDS * BAND_ROWS // SAMPLES))])
    return r, np.log(c), rng.random(_DRAWS), multipliers, dealt[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)


class _Values:
    """ln a of every draw for every weight level, grown as heavier weights appear."""

    def __init__(self) -> None:
        self.table = np.empty(0, np.float32)

    def up_to(self, level: int) -> np.ndarray:
        r, ln_c, beta, *_ = _scheme()
        have = len(self.table) // _DRAWS
        if level >= have:
            steps = np.arange(have, level + 1)[:, None] / _LEVELS
            more = ln_c - r * (np.floor(steps / r + beta) - beta) - r
            self.table = np.concatenate([self.table, more.astype(np.float32).ravel()])
        return self.table


_values = _Values()


class WordWeights:
    """Inverse document frequency of words: 1 + ln(documents / those with the word)."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray) -> None:
        order = np.argsort(hashes)
        # A last key that no search passes keeps every position valid.
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.weights = np.append(weights[order], 1 + math.log(RARE))

    def of(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[at] == hashes, self.weights[at], 1 + math.log(RARE))


def weighted_shingles(text: bytes, weights: WordWeights) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingle hashes of a text and their weights; a shorter text is one shingle."""
    w = words(text)[2]
    if not len(w):
        return w, np.empty(0)
    k = min(SHINGLE_WORDS, len(w))
    n = len(w) - k + 1
    h = w[:n].copy()
    for j in range(1, k):
        h = h * np.uint64(0xD6E8FEB86659FD93) + w[j : n + j]
    sums = np.concatenate([[0.0], np.cumsum(weights.of(w))])
    mean = (sums[k:] - sums[:n]) / k
    shingles, first, count = np.unique(mixed(h), return_index=True, return_counts=True)
    return shingles, count * mean[first]


def band_keys(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band."""
    r, _, beta, multipliers, bands = _scheme()
    level = np.rint(np.log(weights) * _LEVELS).astype(np.int64)
    table, offset = _values.up_to(int(level.max())), level * _DRAWS
    chosen = np.empty(SAMPLES, np.int64)
    step = max(1, _CELLS // len(shingles))
    for k in range(0, SAMPLES, step):
        draw = ((shingles * multipliers[k : k + step, None]) >> np.uint64(48)).view(np.int64)
        draw += offset
        chosen[k : k + step] = table.take(draw).argmin(axis=1)
    # A sample is the shingle with the least value, and the step t of its weight.
    draw = ((shingles[chosen] * multipliers) >> np.uint64(48)).astype(np.int64)
    t = np.floor(level[chosen] / _LEVELS / r[draw] + beta[draw]).astype(np.int64)
    samples = mixed(shingles[chosen] + t.view(np.uint64) * np.uint64(0xA0761D6478BD642F))
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0xE7037ED1A0B428DB) + samples[bands[:, row]])
    return keys.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: the sum of lesser weights over that of greater ones."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def _count_words(batches):
    """For each word hash, the documents with it; a word may come more than once."""
    held: list[np.ndarray] = []
    size = n = 0

    def counted() -> pa.RecordBatch:
        h, c = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(c.astype(np.int64))], ["word", "n"])

    for batch in batches:
        for text in utf8(batch.column(0)):
            w = words(text)[2] if text else ()
            if len(w):
                held.append(np.unique(w))
                size, n = size + len(held[-1]), n + 1
            if size >= _HELD:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()
    # A row without a word carries the number of documents.
    yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([n], pa.int64())], ["word", "n"])


def word_weights(docs: DataFrame, text_col: str = "text") -> WordWeights:
    """Document frequencies over all documents, as weights of the words above one in RARE."""
    counts = docs.select(text_col).mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = written(counts, "word_counts")
    total = counts.where("word is null").first()
    total = total.n if total else 0
    often = counts.where("word is not null").where(F.col("n") * RARE >= total).toArrow()
    n = often.column("n").to_numpy().astype(float)
    return WordWeights(often.column("word").to_numpy().view(np.uint64), 1 + np.log(total / n) if len(n) else n)


def _band_texts(weights):
    def run(batches):
        for batch in batches:
            sets = (weighted_shingles(text or b"", weights.value) for text in utf8(batch.column("text")))
            keys = pa.array([band_keys(*s) if len(s[0]) else None for s in sets], pa.list_(pa.int64()))
            kept = batch.select(["row_id", "text_key"]).columns
            yield pa.RecordBatch.from_arrays([*kept, keys], ["row_id", "text_key", "bands"])

    return run


def _shingled(batch, weights):
    """Weighted shingles of both texts of each row; many rows in a row share text b."""
    last, right = None, None
    for b, text_a, text_b in zip(batch.column("b").to_pylist(), utf8(batch.column("text_a")), utf8(batch.column("text_b"))):
        if b != last:
            last, right = b, weighted_shingles(text_b, weights)
        yield weighted_shingles(text_a, weights), right


def _meet_pivot(weights, threshold):
    """Whether text a is like its pivot b, its weight, and its shingles that the pivot lacks."""

    def run(batches):
        for batch in batches:
            near, total, own, own_weights = [], [], [], []
            for a, b in _shingled(batch, weights.value):
                lacking = np.isin(a[0], b[0], assume_unique=True, invert=True)
                near.append(similarity(a, b) >= threshold)
                total.append(a[1].sum())
                own.append(a[0][lacking].view(np.int64))
                own_weights.append(a[1][lacking])
            columns = [pa.array(near, pa.bool_()), pa.array(total, pa.float64()), pa.array(own, pa.list_(pa.int64())), pa.array(own_weights, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.select(["a", "b"]).columns, *columns], ["a", "b", "near", "weight", "own", "own_weights"])

    return run


def _compare(weights, threshold):
    def run(batches):
        for batch in batches:
            near = [similarity(a, b) >= threshold for a, b in _shingled(batch, weights.value)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return run


def _possible_pairs(met: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts that met one pivot, one of them unlike it, and that may be alike.

    What a text alone holds among those that met its pivot, it shares with none of them.
    The rest of its weight bounds what it can share, so no pair at the threshold is left out.
    """
    unsettled = met.join(met.where("not near").select("b").distinct(), "b", "left_semi").withColumn("who", F.xxhash64("a"))
    own = unsettled.select("b", "who", F.explode(F.arrays_zip("own", "own_weights")).alias("s"))
    holders = own.groupBy("b", "s.own").agg(F.count("*").alias("n"), F.min("who").alias("who"), F.min("s.own_weights").alias("w"))
    alone = holders.where("n = 1").groupBy("b", "who").agg(F.sum("w").alias("alone"))
    # The small excess keeps rounding from hiding a pair right at the threshold.
    common = (F.col("weight") - F.coalesce("alone", F.lit(0.0))) * (1 + 1e-9)
    able = unsettled.join(alone, ["b", "who"], "left").select("a", "b", "near", "weight", common.alias("common"))
    able = written(able.where(F.col("common") >= threshold * F.col("weight")), "may_share")
    x = able.where("not near").select("b", F.col("a").alias("x"), F.col("weight").alias("weight_x"), F.col("common").alias("common_x"))
    y = able.select("b", F.col("a").alias("y"), "near", F.col("weight").alias("weight_y"), F.col("common").alias("common_y"))
    most = F.least("common_x", "common_y")
    alike = most >= threshold * (F.col("weight_x") + F.col("weight_y") - most)
    pairs = x.join(y, "b").where(alike & (F.col("near") | (F.col("x") < F.col("y"))))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal or alike.

    Returns one row per document: ``doc_id``, ``text_key`` (a digest of the text),
    ``class_id`` (the smallest id in its group) and ``kept`` (whether it is the document
    with that id; documents without id are only kept where all of the group lack one).  Groups are the connected components of the pairs found.

    Equal texts are first taken together, so a group of copies of any size costs one
    comparison.  In a band, all texts are compared with its pivot, the one that shares the
    most bands.  A text unlike its pivot is compared with the others that met this pivot,
    unless the weight they can share at most rules a link out.  Hence every pair that shares
    a band is compared, ruled out, or joined through a third text.

    Documents without a word (null, empty, blank) are alone in their group.  Repeated
    rows fall into one group.  Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("text"), F.unhex(F.md5(text_col)).alias("text_key"))
    weights = spark.sparkContext.broadcast(word_weights(docs, text_col))
    banded = written(rows.mapInArrow(_band_texts(weights), f"row_id {docs.schema[id_col].dataType.simpleString()}, text_key binary, bands array<bigint>"), "bands")

    texts = banded.where("bands is not null").groupBy("text_key").agg(F.min("row_id").alias("first_id"))
    in_band = banded.where("bands is not null").select("text_key", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.count("*").alias("n"), F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a <> b")
    members = written(in_band.join(shared.select("band", "n"), "band").distinct(), "band_members")
    # The text that meets the most others is the likeliest original, and like the most of them.
    reach = members.groupBy("text_key").agg(F.sum("n").alias("reach"))
    pivots = members.join(reach, "text_key").groupBy("band").agg(F.max(F.struct("reach", "text_key")).alias("most"))
    members = written(members.select("band", "text_key").join(pivots.select("band", F.col("most.text_key").alias("pivot")), "band"), "band_pivots")

    # The whole texts of those that share a band with another text, once each.
    alike = members.select("text_key").distinct()
    wanted = texts.join(alike, "text_key", "left_semi").select("first_id", F.col("text_key").alias("first_key"))
    first = (F.col("text_key") == F.col("first_key")) & F.col("row_id").eqNullSafe(F.col("first_id"))
    bodies = rows.join(wanted, first, "left_semi").dropDuplicates(["text_key"]).select("text_key", "text")
    bodies = written(bodies, "alike_texts")

    def with_texts(pairs: DataFrame) -> DataFrame:
        a = bodies.select(F.col("text_key").alias("a"), F.col("text").alias("text_a"))
        b = bodies.select(F.col("text_key").alias("b"), F.col("text").alias("text_b"))
        return pairs.join(a, "a").join(b, "b")

    compared = members.where("text_key <> pivot").select(F.col("text_key").alias("a"), F.col("pivot").alias("b")).distinct()
    met = with_texts(compared).mapInArrow(_meet_pivot(weights, threshold), "a binary, b binary, near boolean, weight double, own array<bigint>, own_weights array<double>")
    met = written(met, "met_pivot")
    others = with_texts(_possible_pairs(met, threshold)).mapInArrow(_compare(weights, threshold), "a binary, b binary")
    links = met.where("near").select("a", "b").union(written(others, "links"))

    linked = components(links)
    roots = texts.join(linked, texts.text_key == linked.node, "left").select("text_key", "first_id", F.coalesce("root", "text_key").alias("root"))
    best = F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_key")).alias("best")
    groups = roots.groupBy("root").agg(best).select("root", F.col("best.first_id").alias("class_id"), F.col("best.text_key").alias("kept_key"))
    classes = roots.join(groups, "root").select("text_key", "class_id", "kept_key")
    with_words = banded.where("bands is not null").select("row_id", "text_key").join(classes, "text_key")
    out = with_words.select("row_id", "text_key", "class_id", F.expr("row_id <=> class_id and text_key = kept_key").alias("kept"))
    alone = banded.where("bands is null").select("row_id", "text_key", F.col("row_id").alias("class_id"), F.lit(True).alias("kept"))
    return out.union(alone).withColumnRenamed("row_id", id_col)
