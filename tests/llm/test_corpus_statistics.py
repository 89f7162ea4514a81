"""Mixing, shards, quality and language on small tables with odd rows."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tillsight.llm.language_id import fit_languages, identify_languages
from tillsight.llm.mixing import in_training_order, source_targets, training_positions
from tillsight.llm.outliers import quality_verdicts
from tillsight.llm.sharding import shard_documents


def test_targets_share_all_words_under_the_cap(spark):
    sizes = [("a", 10), ("b", 500), ("c", 300), ("d", 20), (None, 170), ("e", 0)]
    rows = source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()
    got = {r.source: r.target for r in rows}
    assert sum(got.values()) == pytest.approx(1000)
    assert got["a"] == 30 and got["d"] == 60 and got["e"] == 0
    assert got["b"] / got["c"] == pytest.approx(2 / 1)
    assert all(r.target <= 3 * r.source_size + 1e-9 for r in rows)


def test_taken_words_meet_the_targets(odd_docs, odd_rows):
    rows = training_positions(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    taken, largest, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        taken[r.source_size] += r.taken
        largest[r.source_size] = max(largest[r.source_size], r.size)
        target[r.source_size] = r.target
        assert r.taken == r.size * r.repeats <= 3 * r.size and len(r.positions) == r.repeats
        assert r.positions == sorted(r.positions) and all(0 <= p <= 1 for p in r.positions)
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)


def test_places_number_all_reads_by_position(odd_docs):
    rows = training_positions(odd_docs).collect()
    reads = sorted(read for r in rows for read in zip(r.places, r.positions, strict=True))
    assert [place for place, _ in reads] == list(range(sum(r.repeats for r in rows)))
    assert [position for _, position in reads] == sorted(position for _, position in reads)


def test_training_order_repeats_whole_documents(odd_docs, odd_rows):
    places = training_positions(odd_docs)
    ordered = in_training_order(odd_docs, places)
    assert ordered.columns == odd_docs.columns
    assert ordered.count() == places.agg(F.sum("repeats")).first()[0]


def test_shards_are_even_and_gapless(spark):
    docs = spark.createDataFrame([(i, prose(i % 900, 5 + i % 40)) for i in range(4000)], "doc_id long, text string")
    rows = shard_documents(docs, 10).collect()
    size, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r.size == len(r.text.encode()) + 16
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    assert sorted(size) == list(range(10)) and max(size.values()) - min(size.values()) < 0.02 * sum(size.values()) / 10 + 2 * 300
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sum(len(x) > 1 for x in homes.values()) <= 9


def test_shards_of_odd_rows(odd_docs, odd_rows, no_docs):
    assert shard_documents(odd_docs, 4).count() == len(odd_rows)
    assert shard_documents(no_docs, 4).count() == 0


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    full = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i : i + 5])].append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated)


def test_quality_counts_and_verdicts(spark, odd_rows):
    junk = " ".join(w + "&&&***" for w in prose(5, 80).split())
    rows = [*odd_rows, (40, junk, "en", "s1", *[None] * 5), (41, "a b c d e f\n" * 9, "en", "s1", *[None] * 5), (42, "one two\none two\nx " + prose(3, 60), "en", "s1", *[None] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string, `group` string, n string, kept string")
    got = quality_verdicts(docs).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    kept = {r.doc_id: r.kept for r in got}
    assert not kept[40] and not kept[41] and all(kept[i] for i in range(30))


def test_quality_rejects_text_with_some_words_decorated(spark):
    def marked(seed: int, every: int) -> str:
        # Deliberately corrupted text, made up for the test.
        return " ".join(w + "$$$" * (i % every == 0) for i, w in enumerate(prose(seed, 80).split()))

    def table(seed: int) -> str:
        cells = "reasonable afternoon newspaper waterfall milestone gardeners envelopes mornings household riverside"
        return "\n".join(" | ".join(prose(seed + i, 5, cells).split()) + " |" for i in range(12))

    rows = [(i, prose(i, 40 + i % 90)) for i in range(300)] + [(1000 + i, marked(i, 3)) for i in range(10)] + [(2000 + i, marked(i, 5)) for i in range(10)]
    rows += [(3000 + i, table(50 * i)) for i in range(10)] + [(4000, prose(400, 60) + " for $5 or 5% less")]
    docs = spark.createDataFrame([(*r, "en", "s") for r in rows], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_verdicts(docs).collect()}
    assert not any(kept[i + j] for i in (1000, 2000) for j in range(10))
    assert all(kept[i] for i in kept if i < 1000 or i >= 3000)


def test_quality_of_nothing(no_docs):
    assert quality_verdicts(no_docs).count() == 0


def test_languages_held_out(spark, odd_docs, odd_rows):
    vocabulary = {"aa": "the reason water stone garden light paper house", "bb": "der grund wasser stein garten licht papier haus", "cc": "la razón agua piedra jardín luz papel casa"}
    rows = [(i, prose(i, 60, words), lang) for lang, words in vocabulary.items() for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = fit_languages(docs.where("doc_id < 40"))
    got = identify_languages(docs.where("doc_id >= 40"), models).collect()
    assert all(r.lang_pred == r.lang and not r.rejected and 0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: r for r in identify_languages(odd_docs, models).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].rejected for i in (30, 31, 32))
    strange = spark.createDataFrame([(1, "zxq vkj wqxz jjkq zzvx qqwk xvzj " * 9)], "doc_id long, text string")
    assert identify_languages(strange, models).first().rejected


def test_languages_without_labels(no_docs, odd_docs):
    models = fit_languages(no_docs)
    assert {r.lang_pred for r in identify_languages(odd_docs, models).collect()} == {"und"}


def test_languages_of_long_texts_only(spark):
    words = {"en": "the of and reason paper light water", "de": "der und nicht ich das ist ein schön"}
    rows = [(i, prose(i, 5000 if lang == "de" else 60, words[lang]), lang) for i in range(30) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, fit_languages(docs, longest_text=2000)).collect()
    assert all(r.lang_pred == r.lang and not r.rejected for r in found)


def test_equal_texts_share_a_shard(spark):
    rows = [(i, prose(i // 5, 30)) for i in range(2000)] + [(i, "one text that many rows share") for i in range(2000, 4000)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=20).collect()
    shards = {}
    for r in found:
        shards.setdefault(r.text, set()).add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) == 1
    sizes = [sum(r["size"] for r in found if r.shard == s) for s in range(20)]
    assert max(sizes) < 1.1 * sum(sizes) / 20
