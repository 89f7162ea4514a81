"""Tokens of each section of a document, counted in one encoding of the whole document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.byte_bpe import byte_bpe


def lines(text_col: str = "text") -> Column:
    """The lines of a text, each with its line end; an empty or null text has one empty line."""
    return F.split(F.coalesce(text_col, F.lit("")), "(?<=\n)")


def tokens_by_section(bounds: np.ndarray, token_bytes: np.ndarray) -> np.ndarray:
    """Number of tokens of each section, from section bounds and the tokens' lengths in bytes.

    A token that crosses bounds counts for the section that holds most of its bytes, and for
    the earliest of those that hold equally many.
    """
    ends = np.cumsum(token_bytes)
    starts = ends - token_bytes
    owner = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, ends, "left") - 1
    for i in np.flatnonzero(owner != last):
        cuts = np.clip(bounds[owner[i] : last[i] + 2], starts[i], ends[i])
        owner[i] += int(np.diff(cuts).argmax())
    return np.bincount(owner, minlength=len(bounds) - 1)


def section_token_counts(docs: DataFrame, sections: Column, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """Count the tokens of every section of every document.

    ``sections`` is an array of strings that make up the document when joined, such as its
    fields or ``lines()``.  The document is encoded once as a whole, so the counts of its
    sections add up to its own.  Returns ``id_col``, ``section`` (from 0), ``n_bytes`` and
    ``n_tokens``.  Null sections are empty; null or empty arrays give no row.
    """
    out = ["section", "n_bytes", "n_tokens"]
    schema = T.StructType([docs.schema[id_col], T.StructField("section", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in out[1:])])

    def run(batches):
        bpe = byte_bpe(rank_file)
        for batch in batches:
            rows, counts, sizes, numbers = [], [], [], []
            for row, parts in enumerate(batch.column(1)):
                if not parts.is_valid or not len(parts.values):
                    continue
                texts = [p or "" for p in parts.as_py()]
                bounds = np.cumsum([0, *(len(t.encode()) for t in texts)])
                token_bytes = bpe.lengths[np.array(bpe.encode("".join(texts)), np.int64)]
                rows.append(np.full(len(texts), row))
                numbers.append(np.arange(len(texts), dtype=np.int32))
                sizes.append(np.diff(bounds))
                counts.append(tokens_by_section(bounds, token_bytes))
            if rows:
                ids = batch.column(0).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(np.concatenate(x)) for x in (numbers, sizes, counts))], [id_col, *out])

    return docs.select(id_col, sections.alias("sections")).mapInArrow(run, schema)
