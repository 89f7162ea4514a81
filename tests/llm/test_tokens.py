"""Encoding, decoding and token counts against the tokenizer library on whole texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm.byte_bpe import PART_CHARS, byte_bpe, decode_ids, encode_texts, parts
from tillsight.llm.token_counts import lines, section_token_counts, tokens_by_section


def test_round_trip_and_library_ids(odd_docs, odd_rows, rank_file):
    rows = decode_ids(encode_texts(odd_docs, rank_file), rank_file).collect()
    assert len(rows) == len(odd_rows)
    texts = {r[0]: r[1] or "" for r in odd_rows}
    library = byte_bpe(rank_file)._by_pattern
    for r in rows:
        text = texts[r.doc_id]
        assert r.decoded == text.encode()
        assert r.token_ids == library.encode_ordinary(text)


@pytest.mark.parametrize("text", ["word " * 60_000, "one  two \n\n three\t" * 20_000, "x" * 250_000, "it's 12 o'clock, " * 15_000])
def test_long_texts_encode_as_a_whole(text, rank_file):
    bpe = byte_bpe(rank_file)
    assert len(text) > PART_CHARS and "".join(p for p, _ in parts(text)) == text
    assert bpe.encode(text) == bpe._by_pattern.encode_ordinary(text)


def test_endless_white_space(rank_file):
    bpe = byte_bpe(rank_file)
    for text in (" " * 3_000_000 + "a", "b" + "\n" * 400_000, "a" + "  　" * 100_000 + "b"):
        assert bpe.decode(bpe.encode(text)) == text.encode()


def test_white_space_run_splits_like_the_pattern(rank_file):
    bpe = byte_bpe(rank_file)
    run = "a" * PART_CHARS + " " * 12_000 + "b c"
    assert bpe.encode(run) == bpe._by_pattern.encode_ordinary(run)


def test_section_counts_add_up(odd_docs, odd_rows, rank_file):
    got = section_token_counts(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), lines("text"), rank_file).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.sum("n_bytes").alias("b")).collect()
    texts = {r[0]: r[1] or "" for r in odd_rows if r[0] is not None}
    assert {r.doc_id: (r.n, r.b) for r in got} == {i: (len(byte_bpe(rank_file).encode(t)), len(t.encode())) for i, t in texts.items()}


def test_crossing_tokens_go_where_most_bytes_are():
    # Sections of 3, 0, 1 and 4 bytes; tokens of 2, 3 and 3 bytes.  The second one has a byte in
    # each of three sections, so the first of them gets it.
    assert tokens_by_section(np.array([0, 3, 3, 4, 8]), np.array([2, 3, 3])).tolist() == [2, 0, 0, 1]
    assert tokens_by_section(np.array([0, 1, 4]), np.array([4])).tolist() == [0, 1]


def test_empty_tables(no_docs, rank_file):
    assert decode_ids(encode_texts(no_docs, rank_file), rank_file).count() == 0
    assert section_token_counts(no_docs, lines("text"), rank_file).count() == 0
