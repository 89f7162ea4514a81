"""Shards of nearly equal size in the order of a key, by histogram sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import written

SHARDS = 40
#: How far a boundary may be off, as a share of a shard.
TOLERANCE = 0.002
#: Every pass over the keys sets 2**8 probes between the two around each open cut.
PROBE_BITS = 8

#: Keys go from 0 to 2**62; texts have the upper bits, and documents with one text the lower.
_KEY_BITS, _ROW_BITS = 62, 22


def text_key(text: Column, row: Column) -> Column:
    """A key by which equal texts are neighbours; a null text counts as empty."""
    upper = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - _KEY_BITS + _ROW_BITS)
    return F.shiftleft(upper, _ROW_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(row), 64 - _ROW_BITS))


def splitters(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys that cut the rows into ``shards`` parts of nearly equal ``size``.

    Every pass sums the exact size between neighbouring probes and so below each.  A cut that
    is not within ``tolerance`` of its place at any probe gets new ones between the two around
    it, until no key is left between them.  ``keyed`` has ``key`` (0 to 2**62) and ``size``.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    cuts = [0] * (shards - 1)
    slack = total / shards * tolerance
    bits = _KEY_BITS
    # Each open cut with the probe below it, as the key's upper bits, and the size below that.
    open_ = dict.fromkeys(range(shards - 1), (0, 0)) if total else {}
    while open_ and bits:
        around = sorted({prefix for prefix, _ in open_.values()})
        finer = max(0, bits - PROBE_BITS)
        rows = keyed.where(F.shiftright("key", bits).isin(around)).groupBy(F.shiftright("key", finer).alias("part"))
        sums = sorted(rows.agg(F.sum("size").alias("size")).collect())  # at most 2**PROBE_BITS for each cut
        for i, (prefix, below) in list(open_.items()):
            want = total * (i + 1) / shards
            for part, size in sums:
                if part >> (bits - finer) != prefix:
                    continue
                if below + size >= want:
                    break
                below += size
            after = below + size - want < want - below
            cuts[i] = (part + after) << finer
            if min(want - below, below + size - want) <= slack:
                del open_[i]
            else:
                open_[i] = part, below
        bits = finer
    return cuts


def whole_groups(keyed: DataFrame, cuts: list[int], most: float) -> list[int]:
    """Move cuts that part equal texts to the nearer end of them, if their size is at most ``most``."""
    of = F.shiftright("key", _ROW_BITS)
    at_cut = keyed.where(of.isin([c >> _ROW_BITS for c in cuts]))
    parted = at_cut.groupBy(of.alias("of"), _part(F.col("key"), cuts).alias("part")).agg(F.sum("size").alias("size")).collect()  # a few rows for each cut
    moved = []
    for cut in cuts:
        group = cut >> _ROW_BITS
        below = sum(r["size"] for r in parted if r["of"] == group and r["part"] <= sum(c < cut for c in cuts))
        size = sum(r["size"] for r in parted if r["of"] == group)
        moved.append(cut if size > most else (group + (2 * below > size)) << _ROW_BITS)
    return moved


def _part(key: Column, edges: list[int]) -> Column:
    """How many of the sorted edges are at or below a key, by halving."""
    if not edges:
        return F.lit(0)
    middle = len(edges) // 2
    return F.when(key < edges[middle], _part(key, edges[:middle])).otherwise(_part(key, edges[middle + 1 :]) + middle + 1)


def shard_documents(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE, largest_group: float = 0.25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into shards of nearly equal bytes.

    A document's ``size`` is that of its text in UTF-8 and 16 bytes more; a null text is
    empty.  Adds ``size``, ``shard`` (from 0) and ``slot`` (from 0 in each shard, without
    gaps).  Documents with equal texts are neighbours, and in one shard unless they take
    more than ``largest_group`` of one.  Columns other than these are kept; only those asked for are moved.
    """
    kept = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + 16).cast("long")
    key = text_key(F.col(text_col), F.col(id_col))
    keyed = written(docs.select(key.alias("key"), size.alias("size")), "shard_keys")
    total = keyed.agg(F.sum("size")).first()[0] or 0
    cuts = whole_groups(keyed, splitters(keyed, shards, tolerance), total / shards * largest_group)
    dealt = docs.select(*kept, size.alias("size"), key.alias("key_")).withColumn("shard", _part(F.col("key_"), cuts))
    slot = F.row_number().over(Window.partitionBy("shard").orderBy("key_", id_col)) - 1
    return dealt.withColumn("slot", slot.cast("long")).drop("key_")
