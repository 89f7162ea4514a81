"""Groups of similar texts against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.conftest import prose
from tillsight.llm.components import components
from tillsight.llm.near_duplicates import WordWeights, near_duplicates, similarity, weighted_shingles, word_weights


def _edited(text: str, changes: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def _groups_of_all_pairs(docs, texts):
    weights = word_weights(docs)
    sets = [weighted_shingles(t.encode(), weights) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similarity(sets[i], sets[j]) >= 0.8:
                a, b = root[i], root[j]
                root = [min(a, b) if x in (a, b) else x for x in root]
    return dict(enumerate(root))


def test_groups_equal_all_pairs(spark):
    rows = []
    for g in range(12):
        base = " ".join(f"w{random.Random(g * 1000 + i).randrange(5000)}" for i in range(200))
        rows += [base] * 3 + [_edited(base, n, g * 50 + n) for n in (1, 1, 2, 2, 40, 60)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert got == _groups_of_all_pairs(docs, rows)


def test_texts_unlike_the_common_one_still_find_each_other(spark):
    base = " ".join(f"w{random.Random(i).randrange(5000)}" for i in range(400))
    rows = [base] + [_edited(base, 2, n) for n in range(30)]
    for n in range(12):
        far = _edited(base, 14, 100 + n)
        rows += [far, _edited(far, 1, 200 + n), _edited(far, 2, 300 + n)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert len(set(got.values())) > 6
    assert got == _groups_of_all_pairs(docs, rows)


def test_odd_rows(odd_docs, odd_rows):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    classes = {r.doc_id: r.class_id for r in rows}
    assert classes[36] == classes[5] == 5 and classes[7] == 7
    assert all(classes[i] == i for i in (30, 31, 32, 33, 34))


def test_empty_table(no_docs):
    assert near_duplicates(no_docs).count() == 0


def test_similarity_of_equal_weights_is_plain_jaccard():
    none = WordWeights(np.empty(0, np.uint64), np.empty(0))
    a, b = (weighted_shingles(t, none) for t in (b"a b c d e f g", b"a b c d e f h"))
    assert abs(similarity(a, b) - 2 / 4) < 1e-9


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (3, 2), (None, 1)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_a_text_without_id_keeps_its_links(spark):
    base = prose(3, 300).split()
    texts = [" ".join(base)] + [" ".join(base[:i] + ["changed"] + base[i:]) for i in range(20, 290, 45)]
    for first in (0, None):
        docs = spark.createDataFrame([(first if i == 0 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
        found = near_duplicates(docs).collect()
        assert len({r.class_id for r in found}) == 1 and sum(r.kept for r in found) == 1
