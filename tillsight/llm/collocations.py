"""Collocations: phrases whose words occur together far more often than by chance.

Tasks count the phrases of their texts in large chunks.  The hash of a phrase names the part
that it belongs to, and a chunk gives one row for each part, with all its phrases there.  So
the number of rows depends on the texts' size, not on how many phrases turn out to be frequent.

Phrases grow by one word a pass.  A phrase can only be frequent if it is without its first and
without its last word, so each pass skips what the one before ruled out.  Pairs are the most
numerous by far.  Adding them up by hash first, with a few bytes for each, leaves few rare ones
to count by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import written
from tillsight.llm.words import mixed, utf8, words

#: Bytes of text whose phrases are counted at once, about.
_CHUNK = 8 << 20
#: The phrases of a language are dealt over two to this power parts.
_PART_BITS = 10
#: Rows that are added up at once.
_ROWS = 1000
#: Bits that mark the hashes of frequent phrases; two phrases in one bit only cost time.
_FILTER_BITS = 1 << 24
#: Pairs are added up in so many slots, which tasks share out in ranges.
_SLOTS, _RANGE = 1 << 26, 1 << 16

_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
_COUNTS = pa.schema([("lang", pa.string()), ("part", pa.int32()), ("total", pa.int64()), ("phrase", pa.list_(pa.string())), ("n", pa.list_(pa.int64()))])
_COUNTS_SQL = "lang string, part int, total long, phrase array<string>, n array<long>"


def _chunks(texts: list[bytes]) -> Iterator[bytes]:
    """Texts with one line for each piece, in chunks that end between pieces."""
    data = b"\n".join(texts).translate(_PLAIN)
    while data:
        end = data.find(b"\n", _CHUNK)
        yield data if end < 0 else data[:end]
        data = b"" if end < 0 else data[end:]


class _Grams:
    """The words of a chunk and the hashes of the phrases that begin at each."""

    def __init__(self, lang: str, data: bytes) -> None:
        starts, ends, self.words = words(data)
        raw = np.frombuffer(data, np.uint8)
        self.piece = np.cumsum(raw == 10)[starts] if len(starts) else starts
        # One blank after each word, so that a phrase is a slice of ``text``.
        lengths = ends - starts + 1
        self.ends = np.cumsum(lengths) - 1
        self.starts = self.ends - lengths + 1
        self.text = np.append(raw, np.uint8(32))[np.repeat(starts - self.starts, lengths) + np.arange(lengths.sum())]
        self.text[self.ends] = 32
        self.seed = np.frombuffer(blake2b(lang.encode(), digest_size=8).digest(), np.uint64)

    def hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the phrases of ``n`` words and whether each lies in one piece."""
        count = max(0, len(self.words) - n + 1)
        h = np.repeat(self.seed, count)
        for i in range(n):
            h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + self.words[i : i + count])
        return h, self.piece[:count] == self.piece[max(0, n - 1) : max(0, n - 1) + count]

    def strings(self, first: np.ndarray, n: int) -> pa.Array:
        """The phrases of ``n`` words that begin at some words."""
        starts = self.starts[first]
        lengths = self.ends[first + n - 1] - starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = self.text[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _marked(bits: np.ndarray, h: np.ndarray) -> np.ndarray:
    at = h & np.uint64(64 * len(bits) - 1)
    return bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) != 0


def _possible(grams: _Grams, n: int, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the phrases of ``n`` words, and where one begins that holds only frequent shorter ones."""
    h, whole = grams.hashes(n)
    at = np.flatnonzero(whole)
    if frequent is not None:
        known = _marked(frequent, grams.hashes(n - 1)[0])
        at = at[known[at] & known[at + 1]]
    return h, at


def _pair_slots(lang: str, data: bytes, frequent: np.ndarray) -> pa.RecordBatch:
    """How many pairs of words in a chunk fall into each slot, by range."""
    h, at = _possible(_Grams(lang, data), 2, frequent)
    slot, n = np.unique(h[at] & np.uint64(_SLOTS - 1), return_counts=True)
    ranges, first = np.unique(slot // np.uint64(_RANGE), return_index=True)
    offsets = pa.array(np.append(first, len(slot)).astype(np.int32))
    small = [(slot % np.uint64(_RANGE)).astype(np.uint16).view(np.int16), n.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in small)], ["range", "slot", "n"])


def _frequent_pairs(texts: DataFrame, frequent: np.ndarray, least: int) -> np.ndarray:
    """Bits that mark the slots into which at least ``least`` pairs fall."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, np.zeros(_RANGE, np.int64)

        def bits() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"range": pa.array([current], pa.int32()), "bits": [np.packbits(sums >= least, bitorder="little").tobytes()]})

        for batch in batches:
            for at, slot, n in zip(batch["range"].to_pylist(), batch["slot"], batch["n"]):
                if at != current:
                    if current is not None:
                        yield bits()
                    current, sums[:] = at, 0
                sums[slot.values.to_numpy().view(np.uint16)] += n.values.to_numpy()
        if current is not None:
            yield bits()

    slots = _by_chunk(texts, lambda lang, data: _pair_slots(lang, data, frequent), "range int, slot array<short>, n array<int>")
    found = slots.repartition("range").sortWithinPartitions("range").mapInArrow(add, "range int, bits binary").collect()
    marked = np.zeros((_SLOTS // _RANGE, _RANGE // 8), np.uint8)
    for r in found:
        marked[r["range"]] = np.frombuffer(r["bits"], np.uint8)
    return marked.reshape(-1).view(np.uint64)


def _counts(lang: str, data: bytes, n: int, frequent: np.ndarray | None, pairs: np.ndarray | None) -> pa.RecordBatch:
    """How often each phrase of ``n`` words occurs in a chunk, one row for each part."""
    grams = _Grams(lang, data)
    h, at = _possible(grams, n, frequent)
    if pairs is not None:
        at = at[_marked(pairs, h[at])]
    # The first bits of a hash are its part, so sorted hashes keep each part together.
    h, first, counts = np.unique(h[at], return_index=True, return_counts=True)
    part = (h >> np.uint64(64 - _PART_BITS)).astype(np.int32)
    new = np.flatnonzero(np.diff(part, prepend=-1))
    offsets = pa.array(np.append(new, len(part)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, values) for values in (grams.strings(at[first], n), pa.array(counts))]
    total = np.add.reduceat(counts, new) if len(new) else counts
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(new), pa.string()), pa.array(part[new]), pa.array(total), *lists], schema=_COUNTS)


def _merged(counts: pa.Table, least: int) -> pa.Table:
    """Add up the rows of equal parts, which follow one another; drop phrases below ``least``."""
    counts = counts.combine_chunks()
    keys = [counts[k].combine_chunks().dictionary_encode().indices.to_numpy() for k in ("lang", "part")]
    new = np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)])
    of = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(counts))))
    sizes = counts["phrase"].combine_chunks().value_lengths().to_numpy()
    entries = pa.table({"row": np.repeat(of, sizes), "phrase": counts["phrase"].combine_chunks().flatten(), "n": counts["n"].combine_chunks().flatten()})
    entries = entries.group_by(["row", "phrase"]).aggregate([("n", "sum")])
    entries = entries.filter(pa.compute.greater_equal(entries["n_sum"], least)).sort_by("row").combine_chunks()
    ends = np.searchsorted(entries["row"].to_numpy(), np.arange(len(new) + 1)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays(entries[c].chunks) if entries[c].num_chunks else pa.array([], t)) for c, t in (("phrase", pa.string()), ("n_sum", pa.int64()))]
    total = np.add.reduceat(counts["total"].to_numpy(), new)
    return pa.table([*(counts[k].take(pa.array(new)) for k in ("lang", "part")), pa.array(total), *lists], schema=_COUNTS)


def _by_chunk(texts: DataFrame, of_chunk, schema: str) -> DataFrame:
    """What ``of_chunk(lang, data)`` gives for the texts of each language, in chunks."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), utf8(batch["text"])):
                held.setdefault(lang, []).append(text)
                size[lang] = size.get(lang, 0) + len(text)
                if size[lang] > _CHUNK:
                    yield from (of_chunk(lang, data) for data in _chunks(held.pop(lang)))
                    size[lang] = 0
        for lang, rest in held.items():
            yield from (of_chunk(lang, data) for data in _chunks(rest))

    return texts.mapInArrow(build, schema)


def _count(texts: DataFrame, n: int, frequent: np.ndarray | None, least: int) -> DataFrame:
    """A written table of the frequent phrases of ``n`` words, by part."""
    pairs = _frequent_pairs(texts, frequent, least) if n == 2 else None

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = None
        for batch in batches:
            # Few rows at a time, as each may hold many phrases.
            for start in range(0, batch.num_rows, _ROWS):
                table = pa.Table.from_batches([batch.slice(start, _ROWS)]).cast(_COUNTS)
                table = _merged(pa.concat_tables([open_, table]) if open_ is not None else table, 0)
                # The last part may go on in the next rows.
                open_ = table.slice(table.num_rows - 1)
                yield from _merged(table.slice(0, table.num_rows - 1), least).to_batches() if table.num_rows > 1 else ()
        if open_ is not None:
            yield from _merged(open_, least).to_batches()

    key = ["lang", "part"]
    built = _by_chunk(texts, lambda lang, data: _counts(lang, data, n, frequent, pairs), _COUNTS_SQL)
    dealt = built.repartition(*key).sortWithinPartitions(*key)
    return written(dealt.mapInArrow(merge, _COUNTS_SQL), f"phrases_{n}")


def _phrases(counts: DataFrame) -> DataFrame:
    """The counted phrases: ``lang``, ``phrase`` and how often it occurs (``a``)."""
    return counts.select("lang", F.explode(F.arrays_zip("phrase", "n")).alias("e")).select("lang", "e.phrase", F.col("e.n").alias("a"))


def _filter(phrases: DataFrame, n: int) -> np.ndarray:
    """Bits that mark the hashes of phrases of ``n`` words."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for lang in table["lang"].unique().to_pylist():
                lines = table.filter(pa.compute.equal(table["lang"], lang))["phrase"].to_pylist()
                h, whole = _Grams(lang, "\n".join(lines).encode()).hashes(n)
                at = np.unique(h[whole] & np.uint64(_FILTER_BITS - 1))
                bit = np.left_shift(np.uint64(1), at & np.uint64(63)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bit)], ["word", "bits"])

    bits = np.zeros(_FILTER_BITS // 64, np.uint64)
    # At most one row for every 64 bits of the filter.
    found = phrases.select("lang", "phrase").mapInArrow(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def collocations(documents: DataFrame, most_words: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The best phrases of 2 to ``most_words`` words in each language.

    Texts are lower-cased (A to Z) and cut at ``. , ; : ! ?`` and line ends; words lie between
    blanks and tabs.  A phrase must occur ``least`` times.  Each way of cutting it in two gives
    a score: 1000 times how much more often the parts meet than if all words were shuffled,
    rounded down; its lowest score counts, that of the first cut among equals.  Phrases that
    only ever occur inside one longer frequent phrase are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of
    the parts), ``n`` (words of the language) and ``score``: ``top`` rows a language by score,
    then ``a``, then the phrase.  Null texts are empty, a null ``lang`` is ``und``, repeated
    rows count as often as they occur, and other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts, frequent = [], None
    for n in range(1, most_words + 1):
        counts.append(_count(texts, n, frequent, least))
        if n < most_words:
            frequent = _filter(_phrases(counts[-1]), n)
    totals = counts[0].groupBy("lang").agg(F.sum("total").alias("n"))
    found = written(_phrases(reduce(DataFrame.union, counts)), "frequent_phrases")
    # A frequent phrase of one word more contains both its beginning and its end.
    begin, end = F.regexp_extract("phrase", "(?s)^(.*) ", 1), F.regexp_extract("phrase", "(?s)^[^ ]* (.*)$", 1)
    inside = found.select("lang", F.explode(F.array(begin, end)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = found.where(F.contains("phrase", F.lit(" "))).join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")

    word = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size(word) - 1)).alias("k")
    cuts = kept.select("lang", "phrase", "a", cut).withColumns(
        {"left": F.array_join(F.slice(word, F.lit(1), F.col("k")), " "), "right": F.array_join(F.slice(word, F.col("k") + 1, F.size(word)), " ")}
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    big = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    # 38 digits hold the products of counts below 10^17.
    cuts = cuts.join(F.broadcast(totals), "lang").withColumns({"over": F.lit(1000).cast("decimal(4,0)") * big["a"] * big["n"], "under": big["l"] * big["r"]})
    lowest = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("s")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "s.l", "s.r", "n", "s.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
