"""Collocations against counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.conftest import prose
from tillsight.llm import collocations as c

SCHEMA = "doc_id long, text string, lang string, n string, a string, phrase string"


def _counted(docs: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    f, total = Counter(), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            w = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(w)
            f.update((lang or "und", *w[i : i + m]) for m in range(1, 6) for i in range(len(w) - m + 1))
    candidates = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    inside = {(p[0], *p[i : i + m]) for p, a in candidates.items() for m in range(2, len(p) - 1) for i in range(1, len(p) - m + 1) if a >= f[(p[0], *p[i : i + m])]}
    rows = []
    for p, a in candidates.items():
        if p not in inside:
            n = total[p[0]]
            sides = [(f[p[: k + 1]], f[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(sides))
            rows.append((p[0], -score, -a, " ".join(p[1:]).encode(), l, r, n))
    out = []
    for lang in {r[0] for r in rows}:
        for rank, (_, score, a, phrase, l, r, n) in enumerate(sorted(r for r in rows if r[0] == lang)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def test_equals_counting_all_phrases(spark, monkeypatch):
    monkeypatch.setattr(c, "_CHUNK", 2000)
    rng = random.Random(4)
    docs = [(prose(i, rng.randint(1, 200)), rng.choice(["en", "de", None])) for i in range(150)]
    docs += [("Once Upon  a\ttime there WAS, once upon a time; Ünder Över\x0bone\x0ctwo\r\nthree\x85four five. ", "en")] * 12
    docs += [("again " * 3000, "en"), (None, "en"), ("", None), (" \t\n.,", "de"), ("x" * 5000 + " x" * 40, "fr")]
    table = spark.createDataFrame([(i, text, lang, "x", "x", "x") for i, (text, lang) in enumerate(docs)], SCHEMA).repartition(4)
    got = sorted(map(tuple, c.collocations(table, least=5, top=60).collect()))
    assert len(got) > 100
    assert got == _counted(docs, 5, 60)


def test_no_texts(spark):
    assert c.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_chunk_gives_no_more_rows_than_parts():
    text = " ".join(f"w{i}" for i in range(20_000)).encode()
    counts = c._counts("en", text, 2, None, None)
    assert counts.num_rows <= 1024
    assert sum(counts["total"].to_pylist()) == len(counts["phrase"].flatten()) == 19_999
