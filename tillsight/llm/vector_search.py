"""Approximate nearest neighbours by cosine, with a robust-pruned graph in each shard.

Vectors are dealt into shards of bounded size.  In a shard, every vector keeps links to a
few others: greedy searches of the graph so far propose them, and one is pruned when a kept
one is much nearer to it.  A search starts at the middle of the shard and follows links to
ever nearer vectors, keeping a beam of the best.  All searches of a block step together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import written

#: Vectors in a shard, about.
SHARD_ROWS = 8192
#: Queries that search a shard together, at most about.
BLOCK_ROWS = 8192

LINKS = 32
#: Vectors kept while links are sought, and while a query is answered.
BUILD_BEAM, BEAM = 64, 256
#: A candidate goes if a kept link is nearer to it than its own distance divided by this.
RELAXED = 1.2


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Directions in single precision; scaled first so that squares neither overflow nor vanish."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


class Graph:
    """A directed graph over unit vectors; ``links`` holds row numbers, -1 where there are fewer."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.links = np.full((len(vectors), LINKS), -1, np.int32)
        self.start = int((vectors @ vectors.mean(axis=0)).argmax())

    def build(self) -> Graph:
        """Insert the vectors in batches that grow with the graph."""
        order = np.random.default_rng(7).permutation(len(self.vectors))
        order = np.concatenate([[self.start], order[order != self.start]])
        done = 1
        while done < len(order):
            batch = order[done : done + max(1, min(done, 1024))]
            found, near = self.search(self.vectors[batch], BUILD_BEAM)
            # Vectors of one batch do not find each other, so a few of them are proposed too.
            if len(batch) > 1:
                among = self.vectors[batch] @ self.vectors[batch].T
                np.fill_diagonal(among, -np.inf)
                k = min(LINKS // 2, len(batch) - 1)
                nearest = np.argpartition(-among, k - 1, axis=1)[:, :k]
                found = np.hstack([found, batch[nearest]])
                near = np.hstack([near, np.take_along_axis(among, nearest, 1)])
            self.links[batch] = self._pruned(batch, found, near)
            self._link_back(batch)
            done += len(batch)
        return self

    def _pruned(self, rows: np.ndarray, candidates: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to LINKS of the candidates of each row: the nearest left, then without those near it."""
        near = np.where((candidates < 0) | (candidates == rows[:, None]), -np.inf, near)
        order = np.argsort(-near, axis=1, kind="stable")
        kept = np.full((len(rows), LINKS), -1, np.int32)
        vectors = np.zeros((len(rows), LINKS, self.vectors.shape[1]), np.float32)
        count, each = np.zeros(len(rows), np.int64), np.arange(len(rows))
        # A candidate only meets those kept before it, and none once there are enough.
        for best in order.T:
            candidate, value = candidates[each, best], near[each, best]
            open_ = (value > -np.inf) & (count < LINKS)
            if not open_.any():
                break
            vector, most = self.vectors.take(candidate, axis=0), count.max()
            between = np.einsum("nkd,nd->nk", vectors[:, :most], vector)
            hidden = (np.arange(most) < count[:, None]) & (RELAXED**2 * (1 - between) <= 1 - value[:, None])
            free = (open_ & ~hidden.any(axis=1)).nonzero()[0]
            kept[free, count[free]], vectors[free, count[free]] = candidate[free], vector[free]
            count[free] += 1
        return kept

    def _link_back(self, batch: np.ndarray) -> None:
        """Link the new vectors' neighbours to them, pruning where there is no room."""
        to = np.repeat(batch, LINKS)
        of = self.links[batch].ravel()
        of, to = of[of >= 0], to[of >= 0]
        order = np.argsort(of, kind="stable")
        of, to = of[order], to[order]
        rows, first, count = np.unique(of, return_index=True, return_counts=True)
        place = np.arange(len(of)) - np.repeat(first, count)
        # A vector that very many link to gets the first of them; the others still link to it.
        room = place < 2 * LINKS
        new = np.full((len(rows), int(min(count.max(), 2 * LINKS))), -1, np.int32)
        new[np.repeat(np.arange(len(rows)), count)[room], place[room]] = to[room]
        for i in range(0, len(rows), 1024):
            part = rows[i : i + 1024]
            both = np.hstack([self.links[part], new[i : i + 1024]])
            packed = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)[:, :LINKS]
            self.links[part] = packed
            full = (both >= 0).sum(axis=1) > LINKS
            part, both = part[full], both[full]
            near = np.einsum("ncd,nd->nc", self.vectors.take(both, axis=0), self.vectors[part])
            self.links[part] = self._pruned(part, both, near)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the best found for each query, best first; -1 where there are fewer."""
        n = len(queries)
        each = np.arange(n)
        seen = np.zeros((n, len(self.vectors)), bool)
        rows = np.full((n, beam), -1, np.int32)
        near = np.full((n, beam), -np.inf, np.float32)
        spread = np.ones((n, beam), bool)  # whose links were followed, or that are empty
        rows[:, 0], near[:, 0], spread[:, 0] = self.start, queries @ self.vectors[self.start], False
        seen[:, self.start] = True
        active = each
        while True:
            at = (~spread[active]).argmax(axis=1)  # the best that was not followed
            left = ~spread[active, at]
            active, at = active[left], at[left]
            if not len(active):
                break
            spread[active, at] = True
            new = self.links[rows[active, at]]
            known = (new < 0) | seen[active[:, None], new]
            of, link = (~known).nonzero()
            query, row = active[of], new[of, link]
            seen[query, row] = True
            value = np.full(new.shape, -np.inf, np.float32)
            value[of, link] = np.einsum("nd,nd->n", self.vectors.take(row, axis=0), queries.take(query, axis=0))
            # Where no new one is nearer than the last of a beam, the beam stays as it is.
            nearer = value.max(axis=1) > near[active, -1]
            some, new, known, value = active[nearer], new[nearer], known[nearer], value[nearer]
            all_near = np.hstack([near[some], value])
            top = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            top += np.arange(len(some))[:, None] * all_near.shape[1]
            near[some] = all_near.take(top)
            rows[some] = np.hstack([rows[some], np.where(known, -1, new)]).take(top)
            spread[some] = np.hstack([spread[some], known]).take(top)
        return rows, near


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a vector that has a direction, in double precision."""
    v = F.col(vector_col).cast("array<double>")
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & whole)


def _direction(v: str) -> Column:
    """A vector divided by its largest number, so that those of one direction are equal."""
    longest = F.array_max(F.transform(v, F.abs))
    # What stands inside the division is worked out for each number of the vector, so the divisor is passed in.
    return F.zip_with(v, F.array_repeat(longest, F.size(v)), lambda x, most: (x / most).cast("float"))


def build_index(vectors: DataFrame, copies: int, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A written table of every different direction with its links inside its shard.

    Returns ``shard``, ``size`` (of the vector), ``row`` (its number in the shard), ``links``,
    ``v`` and ``ids``, the ``copies`` smallest ids of the rows with this direction, whatever
    their length; ``v`` is the vector of the first.  Vectors of
    another length are in shards of their own.
    """
    usable = _usable(vectors, id_col, vector_col).select("*", F.size("v").alias("size"), _direction("v").alias("direction"))
    place = F.row_number().over(Window.partitionBy("direction").orderBy("id"))
    distinct = usable.distinct().withColumn("place", place).where(F.col("place") <= copies)
    distinct = written(distinct.groupBy("direction", "size").agg(F.array_sort(F.collect_list("id")).alias("ids"), F.min_by("v", "id").alias("v")).drop("direction"), "distinct_vectors")
    shards = {r["size"]: -(-r["count"] // shard_rows) for r in distinct.groupBy("size").count().collect()}
    number = F.create_map(*(F.lit(x) for pair in shards.items() for x in pair)) if shards else F.lit(None).cast("map<int,int>")
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("v"), number[F.col("size")]).cast("int"))

    def link(table: pa.Table) -> pa.Table:
        v = _matrix(table["v"].combine_chunks())
        graph = Graph(_unit(v)).build()
        links = pa.array(list(graph.links), pa.list_(pa.int32()))
        return table.select(["shard", "size", "v", "ids"]).append_column("row", pa.array(np.arange(len(v), dtype=np.int32))).append_column("links", links)

    return written(dealt.groupBy("size", "shard").applyInArrow(link, "shard int, size int, v array<double>, ids array<bigint>, row int, links array<int>"), "vector_index")


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", beam: int = BEAM, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors of an index with the largest cosine to each query, but for its own row.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double
    precision; ties go to the smaller id.  The index must hold ``k + 1`` copies of a vector.
    Vectors that are null, zero, or hold a null or a number that is not finite take no part,
    and a query meets only vectors of its length.

    Every shard is searched by every query, in blocks: a task holds one shard and one block.
    """
    asked = _usable(queries, id_col, vector_col).distinct().withColumn("size", F.size("v"))
    blocks = -(-asked.count() // block_rows) or 1
    shards = index.groupBy("size").agg(F.collect_set("shard").alias("shards"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).join(shards, "size").withColumn("shard", F.explode("shards"))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not shard.num_rows or not block.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        shard = shard.sort_by("row")
        v, q = _matrix(shard["v"].combine_chunks()), _matrix(block["v"].combine_chunks())
        graph = Graph(_unit(v))
        graph.links = _matrix(shard["links"].combine_chunks())
        ids, asks = shard["ids"].to_pylist(), block["id"].to_pylist()
        unit, out = _unit(q), []
        lengths, norms = np.linalg.norm(v, axis=1), np.linalg.norm(q, axis=1)
        for first in range(0, len(q), 512):
            rows, _ = graph.search(unit[first : first + 512], max(beam, k + 1))
            for i, found in enumerate(rows, first):
                found = found[found >= 0]
                scores = v[found] @ q[i] / (lengths[found] * norms[i])
                # Each direction has at least one id, the query's own among them.
                least = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
                found, scores = found[scores >= least], scores[scores >= least]
                near = [(-score, x) for score, row in zip(scores.tolist(), found) for x in ids[row] if x != asks[i]]
                out += [(asks[i], x, -score) for score, x in sorted(near)[:k]]
        return pa.table([pa.array(x) for x in zip(*out)] or [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)

    found = held.groupBy("size", "shard", "block").cogroup(asked.groupBy("size", "shard", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
