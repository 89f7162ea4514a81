"""Licence texts in documents, found by patience alignment with templates."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillsight.llm.license_texts import LICENSE_TEXTS
from tillsight.llm.words import utf8, words

#: Least share of a template's words that must be in the text, in their order.
COVERAGE = 0.8

#: Bytes in lower case, with a blank for every ASCII character but letters and digits.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _longest_increasing(places: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(places)
    for i, x in enumerate(places):
        k = bisect_left(tops, x)
        before[i] = ends[k - 1] if k else -1
        tops[k : k + 1], ends[k : k + 1] = [x], [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Pairs of places of equal words, in order in both lists.

    Words that are unique in both lists anchor the alignment, as many as keep one order.
    The gaps between anchors are aligned in the same way; a gap without an anchor keeps what
    its beginnings and ends share.
    """
    pairs = []
    todo = [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if in_text[w] == 1}
        unique = [(place[w], j) for j, w in enumerate(template[c:d], c) if in_template[w] == 1 and w in place]
        anchors = [unique[i] for i in _longest_increasing([i for i, _ in unique])]
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def _hashes(text: str) -> np.ndarray:
    return words(text.encode().translate(_FOLD))[2]


class Templates:
    """Word hashes of the templates, and the phrases in braces that name each licence."""

    def __init__(self, texts: dict[str, str | list[str]], coverage: float) -> None:
        each = [(name, t) for name, some in texts.items() for t in ([some] if isinstance(some, str) else some)]
        self.names, self.coverage = [name for name, _ in each], coverage
        self.words = [_hashes(t) for _, t in each]
        self.naming = [[_hashes(x).tobytes() for x in re.findall(r"\{([^}]*)\}", t)] for _, t in each]
        self.vocabulary = np.unique(np.concatenate(self.words))
        self.sets = np.array([np.isin(self.vocabulary, w) for w in self.words])
        named = [np.isin(self.vocabulary, np.frombuffer(b"".join(x), np.uint64)) for x in self.naming]
        self.least = np.array([int(np.ceil(coverage * len(w))) for w in self.words])
        # Words that repeat in the template may all be among those that are missing.
        missing = np.array([len(w) for w in self.words]) - self.least
        # One product with the words of a text counts those of each template, and its naming words.
        self.counted = np.concatenate([self.sets, named]).astype(np.float32)
        self.needed = np.concatenate([self.sets.sum(1) - missing, np.sum(named, 1)])

    def _named(self, k: int, part: np.ndarray) -> bool:
        """Whether a part of a text has every naming phrase of a template, word after word."""
        data = part.tobytes()
        return all(any(data[i : i + len(x)] == x for i in range(0, len(data) - len(x) + 1, 8)) for x in self.naming[k])

    def find(self, text: bytes) -> list[tuple[str, int, int, float]]:
        """Name, first and last byte, and coverage of every licence in a text.

        Of finds that overlap, the one with the most words in common is kept.
        """
        starts, ends, hashes = words(text.translate(_FOLD))
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == hashes)
        kinds = at[known]
        present = np.zeros(len(self.vocabulary), np.float32)
        present[kinds] = 1
        enough = (self.counted @ present >= self.needed).reshape(2, -1).all(0)
        found = []
        for k in np.flatnonzero(enough):
            template, least = self.words[k], int(self.least[k])
            width = int(np.ceil(len(template) / self.coverage))
            hits, done = known[self.sets[k][kinds]], 0
            for i in np.flatnonzero(hits[least - 1 :] - hits[: max(0, len(hits) - least + 1)] < width):
                first = int(hits[i])
                if first < done:
                    continue
                pairs = align(hashes[first : first + width].tolist(), template.tolist())
                if len(pairs) < least:
                    continue
                first += pairs[0][0]  # without stray words in front, the window holds the end too
                pairs = align(hashes[first : first + width].tolist(), template.tolist())
                begin, end = first + pairs[0][0], first + pairs[-1][0] + 1
                if self._named(k, hashes[begin:end]):
                    done = end
                    found.append((len(pairs), len(pairs) / len(template), begin, end, self.names[k]))
        kept: list[tuple[str, int, int, float]] = []
        taken = np.zeros(len(hashes) if found else 0, bool)
        for _, share, begin, end, name in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[4])):
            if not taken[begin:end].any():
                taken[begin:end] = True
                kept.append((name, int(starts[begin]), int(ends[end - 1]), share))
        return sorted(kept, key=lambda x: x[1])


def scan_licenses(docs: DataFrame, texts: dict[str, str | list[str]] | None = None, coverage: float = COVERAGE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every licence text or notice in every document.

    Returns one row per find: ``id_col``, ``license``, ``start`` and ``stop`` (code points of
    the whole text) and ``coverage``, the share of the template's words found in order.  Case
    and punctuation do not matter, and words may be added or left out within ``coverage``, but
    not in the phrases that a template has in braces: they tell a licence from its relatives.
    ``texts`` has one template or a list of them for each name.
    Documents without a find, with a null text among them, give no row.
    """
    templates = Templates(texts or LICENSE_TEXTS, coverage)
    added = [("license", T.StringType()), ("start", T.LongType()), ("stop", T.LongType()), ("coverage", T.DoubleType())]
    schema = T.StructType([docs.schema[id_col], *(T.StructField(n, t) for n, t in added)])

    def run(batches):
        for batch in batches:
            found = []
            for i, text in enumerate(utf8(batch.column(1))):
                for name, start, stop, share in templates.find(text) if text else ():
                    found.append((i, name, len(text[:start].decode()), len(text[:stop].decode()), share))
            if found:
                row, *columns = zip(*found)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *map(pa.array, columns)], schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
