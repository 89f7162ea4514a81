"""Secrets and licences.  All credentials here are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tillsight.llm.license_scan import COVERAGE, Templates, align, scan_licenses
from tillsight.llm.license_texts import LICENSE_TEXTS
from tillsight.llm.secret_scan import PLACEHOLDER, candidates, redact_secrets, scan_secrets

HEX = "0123456789abcdef" * 2 + "ab"
KEY = "AKIA" + "ABCDEFGH12345678"


def _base(text: str) -> list[tuple[int, int, int]]:
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_candidates_equal_the_plain_patterns():
    for text in (f"é API_KEY = '{HEX}' and {KEY}", "password: short token=longenough1", f"toKen=abcdefgh1 x{HEX}{HEX} AKIAabc", "Secret:secret=abcdefgh.ij", ""):
        assert [(s, k, e) for k, s, e, _ in candidates(text.encode()) if k < 3] == _base(text)


def test_owners_tell_examples_from_live_secrets(spark):
    mixed = "Zk9" + "qLm4XyT7pRw2" * 2
    rows = [(i, f"use {KEY} here {i}", f"o{i}", None) for i in range(5)] + [(9, f"é my password = hunter2hunter2 {mixed}", "o1", "x"), (10, None, None, "x"), (10, None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, spans string")
    found = scan_secrets(docs, F.col("doc_id"), F.col("source"))
    got = {r.doc_id: r.spans for r in found.collect()}
    assert found.count() == len(rows) and got[10] == []
    assert [(s.owners, s.live) for s in got[0]] == [(5, False)]
    assert [(s.kind, s.live) for s in got[9]] == [(0, True), (3, True)]
    clean = {r.doc_id: r.text for r in redact_secrets(docs, found).collect()}
    assert clean[0] == rows[0][1] and clean[9] == f"é my {PLACEHOLDER} {PLACEHOLDER}" and clean[10] is None


def test_copies_and_quotes_leave_a_secret_live(spark):
    # Credentials made up for the test.
    copied, quoted, example = ("Zk9" + x * 2 for x in ("qLm4XyT7pRw2", "bNc5VuS8dFg3", "hJt6WaE1kMo7"))
    rows = [(i, f"copied {copied} text", f"o{i}") for i in range(9)] + [(10 + i, f"quoted {quoted} by {i}", f"o{i}") for i in range(2)]
    rows += [(20 + i, f"example {example} in {i}", f"o{i}") for i in range(9)]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.col("doc_id"), F.col("source"))
    got = {r.doc_id: [(s.kind, s.repositories, s.owners, s.live) for s in r.spans] for r in found.collect()}
    assert got[0] == [(3, 9, 1, True)] and got[10] == [(3, 2, 2, True)] and got[20] == [(3, 9, 9, False)]


def test_secrets_of_odd_rows(odd_docs, odd_rows, no_docs):
    found = scan_secrets(odd_docs, F.col("doc_id"), F.col("source"))
    assert found.count() == len(odd_rows)
    assert redact_secrets(odd_docs, found).exceptAll(odd_docs).count() == 0
    assert scan_secrets(no_docs, F.col("doc_id"), F.col("source")).count() == 0


def test_alignment_keeps_order():
    text, template = "x a b c y d e f z".split(), "a b c d q e f".split()
    pairs = align(text, template)
    assert [text[i] for i, _ in pairs] == "a b c d e f".split()
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_licenses_with_changes_and_twice(spark, odd_docs, no_docs):
    mit = LICENSE_TEXTS["mit"].upper().replace("SOFTWARE", "WORK", 3)
    notice = LICENSE_TEXTS["apache-2.0-notice"][0]
    rows = [(1, f"é {prose(1, 50)}\n{mit}\n{prose(2, 50)}"), (2, f"{notice} {notice} {prose(3, 500)} {notice}"), (3, prose(4, 5000)), (4, None)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "mit")] + [(2, "apache-2.0-notice")] * 3
    texts = dict(rows)
    first = next(r for r in got if r.doc_id == 1)
    assert texts[1][first.start : first.stop].startswith("PERMISSION") and 0.9 < first.coverage < 1
    assert scan_licenses(odd_docs).count() == scan_licenses(no_docs).count() == 0


def test_a_notice_of_another_licence_is_not_reported(spark):
    texts = {name: LICENSE_TEXTS[name] for name in ("mit-notice", "gpl-3.0-notice", "cc-by-nc-4.0-notice", "gpl-3.0", "apache-2.0", "apache-2.0-notice")}
    plain = {name: (t if isinstance(t, str) else t[0]).replace("{", "").replace("}", "") for name, t in texts.items()}
    others = ["Released under the BSD License.", "Licensed under CC BY 4.0.", plain["gpl-3.0-notice"].replace("3", "2"), plain["gpl-3.0"].replace("version 3", "version 2"), plain["gpl-3.0"].replace("General", "Lesser General")]
    rows = [*enumerate(others), *((10 + i, t) for i, t in enumerate(plain.values()))]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), texts).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(10 + i, name) for i, name in enumerate(plain)]


def test_common_licences_are_told_apart():
    templates = Templates(LICENSE_TEXTS, COVERAGE)
    for name, texts in LICENSE_TEXTS.items():
        for text in [texts] if isinstance(texts, str) else texts:
            plain = text.replace("{", "").replace("}", "")
            assert [x[0] for x in templates.find(f"Some words. {plain} More words.".encode())] == [name], plain
    notices = {
        "Released under the BSD License.": "bsd", "Licensed under CC BY 4.0.": "cc-by-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "cc-by-sa-3.0",
        "Distributed under the GNU Lesser General Public License, version 2.1.": "lgpl-2.1", "Licensed under the Mozilla Public License 2.0": "mpl-2.0", "Released under the Unlicense.": "unlicense",
    }
    for text, name in notices.items():
        assert [x[0] for x in templates.find(text.encode())] == [f"{name}-notice"], text
