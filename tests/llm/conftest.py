"""Small documents with the odd rows that every operator must take."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, `group` string, n string, kept string"


def prose(seed: int, n: int, words: str = "the of and reason paper light water stone garden letter morning little house river") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words.split()) + rng.choice(["", "", "", "s", "ly", "er", "."]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, blank and very long texts, copies, repeated rows, clashing names."""
    rows = [(i, prose(i, 40 + i), "en", f"s{i % 3}", 1, "x", "x", "x", "x") for i in range(30)]
    rows += [(30, None, "en", "s0", None, None, None, None, None), (31, "", None, None, 0, "", "", "", "")]
    rows += [(32, " \n\t ", "en", None, 4, "", "", "", ""), (33, "a", None, "s1", 1, "", "", "", "")]
    rows += [(34, prose(99, 60_000), "en", "s2", 1, "", "", "", ""), (35, "é漢字 ñandú — “quoted” 😀\r\nsecond line", "en", "s2", 1, "", "", "", "")]
    rows += [(36, rows[5][1], "en", "s1", 1, "", "", "", "")] + [rows[7]] * 2 + [(None, prose(77, 50), None, "s0", 1, "", "", "", "")]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def rank_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
