"""Language identification by character models with interpolated Kneser-Ney smoothing.

One model per language gives every letter a probability after the three before it.  A text
belongs to the language whose model needs the fewest bits a character.  It is rejected when
even that model needs clearly more bits than texts of its language do.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.words import utf8

UNKNOWN = "und"
ORDER = 4
_DISCOUNT = 0.75
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Characters scored at a time.
_BLOCK = 1 << 16


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def folded(text: str) -> np.ndarray:
    """Code points of the lower-case letters, one blank between words, and blanks in front."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, points, np.uint32(32))
    before = np.concatenate([[False], letter[:-1]])
    return np.concatenate([np.full(ORDER - 1, 32, np.uint32), points[letter | before]]).astype(np.uint64)


def _keys(points: np.ndarray, first: int, last: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of places ``first`` to ``last`` of every window of ORDER characters, or of those ``at``."""
    total = len(points) - ORDER + 1
    h = np.zeros(total if at is None else len(at), np.uint64)
    for j in range(first, last):
        h = h * _STEP + (points[j : j + total] if at is None else points[at + j]) + np.uint64(1)
    return h


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class LanguageModels:
    """For n = 1 to ORDER: sorted hashes of n characters with the bits of the last one in each
    language; and hashes of n - 1 characters with the bits added when the n-th is new there."""

    languages: list[str]
    keys: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    unseen_bits: float
    usual: np.ndarray
    limit: np.ndarray

    def entropy(self, text: str) -> tuple[np.ndarray | None, int]:
        """Bits a character in each language, and the number of characters; None without letters."""
        points = folded(text)
        n = len(points) - ORDER + 1
        if n <= 0 or not self.languages:
            return None, 0
        total = np.zeros(len(self.languages))
        for i in range(0, n, _BLOCK):
            total += self._bits(points[i : i + _BLOCK + ORDER - 1])
        return total / n, n

    def _bits(self, points: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.languages))
        new = None  # windows whose last characters were not found yet
        for n in range(ORDER, 0, -1):
            keys = _keys(points, ORDER - n, ORDER, new)
            at, found = _lookup(self.keys[n], keys)
            total += self.bits[n].take(at[found], axis=0).sum(axis=0, dtype=np.float64)
            new = np.flatnonzero(~found) if new is None else new[~found]
            if not len(new):
                return total
            at, found = _lookup(self.contexts[n], _keys(points, ORDER - n, ORDER - 1, new))
            total += self.backoff[n].take(at[found], axis=0).sum(axis=0, dtype=np.float64)
        return total + self.unseen_bits * len(new)

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the text is rejected."""
        bits, n = self.entropy(text)
        if bits is None:
            return UNKNOWN, 0.0, True
        best = int(bits.argmin())
        score = 1 / np.exp2((bits[best] - bits) * min(n, 50)).sum()
        return self.languages[best], float(score), bool(_steadied(bits[best], self.usual[best], n) > self.limit[best])


def _steadied(bits, usual, n):
    """Short texts vary more, so their distance from the usual is taken in part."""
    return usual + (bits - usual) * n / (n + 50)


def _models(languages: list[str], grams: np.ndarray, language: np.ndarray, count: np.ndarray) -> LanguageModels:
    """Smoothed models from rows of ORDER code points, their language's number and their count."""
    size = len(languages)
    alphabet = len(np.unique(grams)) + 1
    keys, bits, contexts, backoff = ([np.empty(0)] * (ORDER + 1) for _ in range(4))

    def hashed(first: int, last: int) -> np.ndarray:
        h = np.zeros(len(grams), np.uint64)
        for j in range(first, last):
            h = h * _STEP + grams[:, j] + np.uint64(1)
        return h

    counts = [np.empty(0)] * (ORDER + 1)
    where = [np.empty(0, np.int64)] * (ORDER + 1)
    for n in range(ORDER, 0, -1):
        keys[n], first, where[n] = np.unique(hashed(ORDER - n, ORDER), return_index=True, return_inverse=True)
        counts[n] = np.zeros((len(keys[n]), size))
        if n == ORDER:
            np.add.at(counts[n], (where[n], language), count)
        else:  # below the highest order: the number of different characters seen in front
            longer = np.zeros(len(keys[n + 1]), np.int64)
            longer[where[n + 1]] = where[n]
            np.add.at(counts[n], longer, counts[n + 1] > 0)
    lower = np.full((1, size), 1 / alphabet)
    shorter = np.zeros(len(keys[1]), np.int64)
    for n in range(1, ORDER + 1):
        context = np.zeros(len(keys[n]), np.int64)
        contexts[n], inverse = np.unique(hashed(ORDER - n, ORDER - 1), return_inverse=True)
        context[where[n]] = inverse
        if n > 1:
            shorter = np.zeros(len(keys[n]), np.int64)
            shorter[where[n]] = where[n - 1]
        total, kinds = np.zeros((2, len(contexts[n]), size))
        np.add.at(total, context, counts[n])
        np.add.at(kinds, context, counts[n] > 0)
        spare = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        lower = np.maximum(counts[n] - _DISCOUNT, 0) / np.maximum(total[context], 1) + spare[context] * lower[shorter]
        bits[n], backoff[n] = -np.log2(lower).astype(np.float32), -np.log2(spare).astype(np.float32)
    return LanguageModels(languages, keys, bits, contexts, backoff, float(np.log2(alphabet)), np.zeros(size), np.full(size, np.inf))


def _count_grams(batches):
    for batch in batches:
        for language, text in zip(batch.column(0), utf8(batch.column(1))):
            points = folded(text.decode())
            if len(points) < ORDER:
                continue
            rows = np.lib.stride_tricks.sliding_window_view(points, ORDER)
            grams, n = np.unique(rows, axis=0, return_counts=True)
            columns = [pa.array([language.as_py()] * len(n)), pa.array(list(grams.astype(np.int64)), pa.list_(pa.int64())), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["language", "gram", "n"])


def fit_languages(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", texts_per_language: int = 500, longest_text: int = 20_000) -> LanguageModels:
    """Learn one model per label from a bounded sample of labelled texts.

    The sample holds at most ``texts_per_language`` different texts of each label, in the order
    of a hash of the text; of a longer text a passage of ``longest_text`` characters.  A further fifth as many
    set the limit of rejection: the bits that they usually need in the next best language, and
    at least what nearly all of them need in their own.  Rows without text or label are not used.
    """
    texts = labelled.select(F.col(label_col).cast("string").alias("language"), F.col(text_col).alias("text"))
    texts = texts.where("language is not null").where(F.length("text") > 0)
    keyed = texts.withColumn("key", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("language").orderBy("key"))
    most = texts_per_language + -(-texts_per_language // 5)
    chosen = keyed.select("language", "key").distinct().withColumn("place", place).where(F.col("place") <= most)
    sample = keyed.join(F.broadcast(chosen), ["language", "key"]).dropDuplicates(["language", "key"])
    begin = F.pmod("key", F.greatest(F.lit(1), F.length("text") - longest_text + 1)) + 1
    passage = F.substr("text", begin.cast("int"), F.lit(longest_text)).alias("text")
    sample = sample.select("language", passage, (F.col("place") % 6 == 0).alias("held_back")).cache()
    grams = sample.where("not held_back").select("language", "text").mapInArrow(_count_grams, "language string, gram array<long>, n long")
    table = grams.groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    held_back = sample.where("held_back").select("language", "text").toArrow()
    sample.unpersist()
    if not table.num_rows:
        return LanguageModels([], *[[]] * 4, 0.0, np.empty(0), np.empty(0))
    names = table.column("language").to_pylist()
    languages = sorted(set(names))
    number = {x: i for i, x in enumerate(languages)}
    grams = table.column("gram").combine_chunks().flatten().to_numpy().reshape(-1, ORDER).astype(np.uint64)
    models = _models(languages, grams, np.array([number[x] for x in names]), table.column("n").to_numpy())
    _set_limits(models, number, held_back)
    return models


def _set_limits(models: LanguageModels, number: dict[str, int], texts: pa.Table) -> None:
    own, other = [[] for _ in number], [[] for _ in number]
    for language, text in zip(texts.column("language").to_pylist(), texts.column("text").to_pylist()):
        bits, n = models.entropy(text)
        i = number.get(language)
        if bits is not None and i is not None and bits.argmin() == i:
            own[i].append((bits[i], n))
            if len(bits) > 1:
                other[i].append(np.partition(bits, 1)[1])
    for i, seen in enumerate(own):
        if seen:
            bits, n = np.array(seen).T
            models.usual[i] = np.median(bits)
            most = np.quantile(_steadied(bits, models.usual[i], n), 0.999)
            models.limit[i] = max(most, np.median(other[i])) if other[i] else 1.5 * most


def identify_languages(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to every row, from its whole text.

    A text that is null or has no letter is ``und``, with score 0, and rejected.  A rejected
    text with letters still names its nearest language.  Other columns are kept, but for
    those with the names of the new ones.
    """
    added = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf(added)
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.decode() if text else "") for text in utf8(texts)]
        return pa.array([dict(zip(added.names, x)) for x in found], kind)

    kept = [c for c in docs.columns if c not in added.names]
    return docs.select(*kept, predict(text_col).alias("found_")).select(*kept, "found_.*")
