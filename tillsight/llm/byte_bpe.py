"""Byte-level BPE with the tiktoken library and a local rank file, for texts of any length."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillsight.llm.words import utf8

#: How a text is split before its bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 100_000
#: Longer runs of white space overflow the pattern's stack, so they are encoded on their own.
_RUN_CHARS = 10_000
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_RUN = re.compile(f"[{_SPACE}]{{{_RUN_CHARS},}}")
_WORD_END = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")

#: Token ids gathered before they are handed on.
_HELD_IDS = 2_000_000


class ByteBpe:
    """An encoding read from a file of base64 tokens and their ranks."""

    def __init__(self, rank_file: str, pattern: str = PATTERN) -> None:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._by_pattern = tiktoken.Encoding("by_pattern", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the same however long it is, as parts end where matches must end."""
        if len(text) <= PART_CHARS:
            return self._by_pattern.encode_ordinary(text)
        ids: list[int] = []
        for part, one_match in parts(text):
            ids += (self._whole if one_match else self._by_pattern).encode_ordinary(part)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens, which need not be whole characters."""
        return self._by_pattern.decode_bytes(ids)


def parts(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a text where the pattern never matches across; also says if a part is one match.

    No match goes from another character on to white space.  In a run of white space before
    a word, the last character is matched apart from the others.
    """
    done = 0
    for run in _LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield from ((p, False) for p in _cut(text, done, run.start()))
        yield text[run.start() : end], True
        done = end
    yield from ((p, False) for p in _cut(text, done, len(text)))


def _cut(text: str, start: int, end: int) -> Iterator[str]:
    while start < end:
        found = _WORD_END.search(text, start + PART_CHARS, end) if end - start > PART_CHARS else None
        stop = found.start() if found else end
        yield text[start:stop]
        start = stop


@lru_cache(2)
def byte_bpe(rank_file: str) -> ByteBpe:
    """The encoding of a rank file, read once in each Python process."""
    return ByteBpe(rank_file)


def _others(df: DataFrame, *dropped: str) -> list[str]:
    return [c for c in df.columns if c not in dropped]


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Replace the text column by the array of its token ids.

    The whole text is encoded, without special tokens.  A null text has no tokens, like an
    empty one.  Every executor reads ``rank_file`` from the same path.  Columns other than
    the text are kept; one that has the name of the new column is replaced.
    """
    kept = _others(docs, text_col, ids_col)
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(ids_col, T.ArrayType(T.IntegerType()), False)])

    def run(batches):
        bpe = byte_bpe(rank_file)
        for batch in batches:
            held, size, first = [], 0, 0
            for i, text in enumerate(utf8(batch.column(len(kept)))):
                held.append(np.array(bpe.encode(text.decode()) if text else [], np.int32))
                size += len(held[-1])
                if size >= _HELD_IDS or i + 1 == batch.num_rows:
                    offsets = np.cumsum([0, *map(len, held)], dtype=np.int32)
                    ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(held)))
                    others = batch.slice(first, len(held)).columns[: len(kept)]
                    yield pa.RecordBatch.from_arrays([*others, ids], [*kept, ids_col])
                    held, size, first = [], 0, i + 1

    return docs.select(*kept, text_col).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, rank_file: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for; null ids give null.  Other columns are kept."""
    kept = _others(encoded, bytes_col)
    at = kept.index(ids_col)
    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField(bytes_col, T.BinaryType())])

    def run(batches):
        bpe = byte_bpe(rank_file)
        for batch in batches:
            ids = batch.column(at)
            decoded = [bpe.decode(x.values.to_numpy(zero_copy_only=False).tolist()) if x.is_valid else None for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*kept, bytes_col])

    return encoded.select(*kept).mapInArrow(run, schema)
