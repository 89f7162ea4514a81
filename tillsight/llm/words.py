"""Words of a UTF-8 text as arrays: where they lie and a 64-bit hash of each.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return.  All steps work on whole arrays, so a word costs nanoseconds.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa

_IS_GAP = np.zeros(256, bool)
_IS_GAP[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes hashed at a time; longer words are hashed one by one.
_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.array([1] + [base] * _BLOCK, np.uint64))


_POWER = _powers(_BASE)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts, byte ends and hashes of the words of ``text``, in order."""
    data = np.frombuffer(text, np.uint8)
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _IS_GAP[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        # As many whole words as fit in a block share one running sum of byte * base^position.
        base = starts[first]
        last = int(np.searchsorted(ends, base + _BLOCK, "right"))
        if last == first:
            long_word = text[base : ends[first]]
            hashes[first] = int.from_bytes(blake2b(long_word, digest_size=8).digest(), "little")
            first += 1
            continue
        block = data[base : ends[last - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * _POWER[: len(block)], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = (sums[e] - sums[s]) * _INVERSE[s]
        first = last
    return starts, ends, mixed(hashes)


def utf8(column: pa.Array):
    """The texts of a string column as bytes; null gives None."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return (x.as_py() for x in column.cast(kind))
