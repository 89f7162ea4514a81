"""Secrets in texts, told from examples by how many owners share them.

Patterns find candidates.  All documents together then show who has each value: one that
many owners have in texts of their own is an example; one that few have looks live.
"""

from __future__ import annotations

import re
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import written
from tillsight.llm.words import utf8

#: Kinds of spans in the order in which those of one start are listed.
KINDS = ["assign", "access", "hex", "random"]

#: In words: a named assignment, an access key id, a long hexadecimal number.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Lower-case beginnings of the names that ASSIGN looks for.
_NAMES = (b"passw", b"secret", b"token", b"api")
_IN_VALUE = np.zeros(256, bool)
_IN_VALUE[[c for c in range(128) if RANDOM.fullmatch(chr(c) * 20)]] = True

#: A passage with a credential may be quoted by a few others; only more owners make an example.
MOST_OWNERS = 4
PLACEHOLDER = "<secret>"


def _has_long_value(text: bytes) -> bool:
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = _IN_VALUE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return bool((edges[1::2] - edges[::2] >= 20).any())


def looks_random(value: str) -> bool:
    """Whether a value mixes cases and digits and has at least 3.5 bits a character."""
    if sum(c.isdigit() for c in value) < 3 or value.upper() == value or value.lower() == value:
        return False
    shares = [value.count(c) / len(value) for c in set(value)]
    return -sum(p * log2(p) for p in shares) >= 3.5


def candidates(text: bytes) -> list[tuple[int, int, int, str]]:
    """Kind's number, start, end and secret value of each candidate; places count code points."""
    lowered = text.lower()
    named = any(name in lowered for name in _NAMES)
    long_value = _has_long_value(text)
    if not named and not long_value and b"AKIA" not in text:
        return []
    s = text.decode()
    found = [(0, *m.span(), m[2]) for m in ASSIGN.finditer(s) if len(m[2]) >= 8] if named else []
    found += [(1, *m.span(), m[0]) for m in ACCESS.finditer(s)]
    if long_value:
        found += [(2, *m.span(), m[0]) for m in HEX.finditer(s)]
        base = sorted((start, end) for _, start, end, _ in found)
        for m in RANDOM.finditer(s):
            if looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, b in base):
                found.append((3, *m.span(), m[0]))
    return sorted(found, key=lambda x: (x[1], x[0]))


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32()), ("value", pa.string())])


def _scan(batches):
    for batch in batches:
        spans = [[(start, kind, stop, value) for kind, start, stop, value in candidates(t)] if t else [] for t in utf8(batch.column("text"))]
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(spans, pa.list_(_SPAN))], [*kept, "spans"])


def scan_secrets(docs: DataFrame, repository: Column, owner: Column, most_owners: int = MOST_OWNERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document, each with the number of repositories and owners that have it.

    Returns one row per document: ``id_col``, ``text_key`` (a digest of the text) and
    ``spans``, an array of ``start``, ``kind`` (its place in KINDS), ``stop``, ``value_key``,
    ``repositories``, ``owners`` and ``live``, in the order of start and kind.  ``live``
    says that at most ``most_owners`` owners have the value.  All copies of a text count for one
    owner, so copying a document makes no example of its secrets.  Places count code points of
    the whole text.

    A null or empty text has no spans.  A null owner or repository counts as one of its own.
    """
    key_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("row_id"), F.unhex(F.md5(text_col)).alias("text_key"), F.col(text_col).alias("text"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"), F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
    )
    schema = f"row_id {key_type}, text_key binary, repository string, owner string, spans array<struct<start:int,kind:int,stop:int,value:string>>"
    scanned = written(rows.mapInArrow(_scan, schema), "secret_candidates")
    each = scanned.select("row_id", "text_key", "repository", "owner", F.explode("spans").alias("s"))
    each = each.select("row_id", "text_key", "repository", "owner", "s.start", "s.kind", "s.stop", F.sha2("s.value", 256).alias("value_key"))
    # First one row for each owner's repository, so a value copied everywhere is no large group.
    held = each.groupBy("value_key", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("value_key").agg(F.count("*").alias("repositories"))
    first = each.groupBy("value_key", "text_key").agg(F.min("owner").alias("owner"))
    owners = first.groupBy("value_key", "owner").agg(F.lit(1).alias("one")).groupBy("value_key").agg(F.count("*").alias("owners"))
    judged = each.join(held.join(owners, "value_key"), "value_key").withColumn("live", F.col("owners") <= most_owners)
    span = F.struct("start", "kind", "stop", "value_key", "repositories", "owners", "live")
    by_text = judged.groupBy("row_id", "text_key").agg(F.array_sort(F.collect_set(span)).alias("spans"))
    ids = scanned.select("row_id", "text_key").alias("a")
    same = F.col("a.row_id").eqNullSafe(F.col("b.row_id")) & F.col("a.text_key").eqNullSafe(F.col("b.text_key"))
    out = ids.join(by_text.alias("b"), same, "left").select(F.col("a.row_id").alias(id_col), "a.text_key", F.coalesce("b.spans", F.array().cast(by_text.schema["spans"].dataType)).alias("spans"))
    return out


def redact_secrets(docs: DataFrame, scanned: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put PLACEHOLDER for every live secret that ``scan_secrets`` found.

    All rows and columns are kept; examples that many owners share stay in the text.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.unhex(F.md5(text_col)).alias("row_key"), F.col(text_col).alias("text"))
    live = scanned.select(F.col(id_col).alias("id_"), F.col("text_key").alias("key_"), F.filter("spans", lambda s: s.live).alias("live_")).where(F.size("live_") > 0).distinct()
    same = F.col("row_id").eqNullSafe(F.col("id_")) & (F.col("row_key") == F.col("key_"))
    # The text up to each secret's start; a secret inside an earlier one adds nothing.
    done = F.aggregate(
        "live_",
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, s: F.struct(
            F.when(s.start >= acc["at"], F.concat(acc["out"], F.substring("text", acc["at"] + 1, s.start - acc["at"]), F.lit(PLACEHOLDER))).otherwise(acc["out"]).alias("out"),
            F.greatest(acc["at"], s.stop).alias("at"),
        ),
        lambda acc: F.concat(acc["out"], F.substring("text", acc["at"] + 1, F.length("text"))),
    )
    clean = F.when(F.col("live_").isNull(), F.col("text")).otherwise(done)
    return rows.join(live, same, "left").select(F.col("row").withField(text_col, clean).alias("row")).select("row.*")
