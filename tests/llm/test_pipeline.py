"""The pipeline's stages on documents whose other columns have the names that operators use."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose

CLASHING = ["score", "positions", "row", "row_id", "row_key", "id_", "key_", "live_", "kept", "text_key", "shard", "found_", "rejected", "spans"]


@pytest.fixture(scope="module")
def docs(spark):
    # The credential is made up for the test.
    rows = [(i, prose(i, 60), "en", f"s{i % 3}", 1) for i in range(40)]
    rows += [(40, rows[3][1], "en", "s1", 1), (41, prose(90, 50) + " password = Zx81kLm29QpR", "en", "s0", 1), (42, None, "en", "s0", None), (43, "", None, None, 0), rows[5]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.withColumns({c: F.concat(F.lit(f"{c} of "), F.coalesce("doc_id", F.lit(-1)).cast("string")) for c in CLASHING})


def test_stages_keep_other_columns(spark, docs, rank_file):
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "").collect()
        assert out, name
        if name != "tokens":
            assert out[0].asDict().keys() == set(docs.columns)
        assert all(r[c] == f"{c} of {r.doc_id}" for r in out for c in CLASHING), name


def test_run(spark, docs, scratch, rank_file):
    docs.write.parquet(f"{scratch}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch).collect()
    ids = {r.doc_id for r in out}
    assert 3 in ids and not ids & {40, 42, 43}
