"""Exact inner-product search with a pivot-distance index.

Vectors get one more coordinate that makes all of them equally long, so the highest inner
product is the smallest distance. Each vector is keyed by its nearest pivot and its distance to
it; sorted by that key, it lies in an annulus with its like. A query's own annulus gives a first
radius; by the triangle inequality only annuli that cut the ring of that radius can hold more.
Annuli and queries meet in groups of bounded size, where each query keeps only its best so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored

PIVOTS = 16
ANNULUS = 1024
PACK = 256
#: Packs of queries and annuli that meet in one group.
GROUP_PACKS = 32
GROUP_ANNULI = 32


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) for each component; NULL if the vector or a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def matrix(lists: pa.ListArray, dim: int) -> np.ndarray:
    """Rows of numbers, padded with zeros to ``dim``; exact in double precision."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), dim))
    out[np.arange(dim) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def distances(x: np.ndarray, pivots: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Distances to the pivots in the space with the extra coordinate, which is 0 for queries."""
    extra = lambda v: np.sqrt(np.maximum(longest - (v ** 2).sum(axis=1), 0))
    own = np.zeros(len(x)) if query else extra(x)
    squares = ((x ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * x @ pivots.T
               + (own[:, None] - extra(pivots)) ** 2)
    return np.sqrt(np.maximum(squares, 0))


def packed(rows: DataFrame, size: int, name: str, dim: int, number: type) -> DataFrame:
    """Blocks of up to ``size`` neighbouring rows of ``rows(cell, far, id, v)``, one cell each.

    ``vs`` holds a block's vectors as the bytes of one matrix of ``number``.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, far = (batch.column(c).to_numpy() for c in ("cell", "far"))
            starts = np.append(0, np.flatnonzero(np.diff(cell)) + 1)
            for a, b in zip(starts, np.append(starts[1:], len(cell))):
                for i in range(a, b, size):
                    part = batch.slice(i, min(size, b - i))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([cell[i]]), pa.array([far[i]]), pa.array([far[i + len(part) - 1]]),
                         pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())),
                         pa.array([matrix(part.column("v"), dim).astype(number).tobytes()], pa.binary())],
                        ["cell", "low", "high", "ids", "vs"])

    return stored(rows.repartitionByRange("cell", "far").sortWithinPartitions("cell", "far", "id")
                  .mapInArrow(pack, "cell int, low double, high double, ids array<long>, vs binary")
                  .withColumn("block", F.monotonically_increasing_id()), name)


def best_of(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` highest scores of every query, ties to the smaller id, from ``(query, score, id)``."""
    query, score, ids = found
    order = np.lexsort((ids, -score, query))
    query = query[order]
    first = np.flatnonzero(np.diff(query, prepend=-1))
    rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    return [query[rank < k], score[order][rank < k], ids[order][rank < k]]


class Best:
    """The best matches so far for a pack of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.found = [np.empty(0, np.int64), np.empty(0, vectors.dtype), np.empty(0, np.int64)]
        # A match must beat the last of k: a higher score, or the same and a smaller id.
        self.least = np.full(len(ids), -np.inf, vectors.dtype)
        self.last = np.full(len(ids), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = inner_products(self.ids, self.vectors, ids, vectors)
        least = self.least
        if scores.shape[1] > self.k and np.isinf(least).any():
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, at = np.divmod(np.flatnonzero(scores >= least[:, None]), scores.shape[1])
        score, own = scores[query, at], ids[at]
        better = (score > self.least[query]) | ((score == self.least[query]) & (own < self.last[query]))
        better &= score > -np.inf
        if better.any():
            new = query[better], score[better], own[better]
            self.found = best_of([np.concatenate(c) for c in zip(self.found, new)], self.k)
            query, score, own = self.found
            full = np.flatnonzero(np.bincount(query, minlength=len(self.ids)) == self.k)
            end = np.searchsorted(query, full, side="right") - 1
            self.least[full], self.last[full] = score[end], own[end]


def inner_products(q_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Scores of all vectors for each query; minus infinity for a query's own id."""
    scores = queries @ vectors.T
    if np.isin(q_ids, ids).any():
        scores[q_ids[:, None] == ids[None, :]] = -np.inf
    return scores


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row where ``is_query``.

    ``vectors(id, v)`` holds whole numbers. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``; ties go to the smaller id, and a query never finds its own id. Rows without an id
    or vector take no part, shorter vectors are padded with zeros, and equal rows count once.
    """
    rows = stored(vectors.filter("id IS NOT NULL AND v IS NOT NULL").distinct(), "search-vectors")
    facts = rows.agg(F.max(F.size("v")).alias("dim"), F.max(F.aggregate(
        "v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("longest")).first()
    dim, longest = max(facts.dim or 0, 1), facts.longest or 0.0
    chosen = rows.orderBy(F.xxhash64("id"), "id", "v").limit(pivots).select("v").toArrow()
    centres = matrix(pa.array(chosen.column("v").to_pylist(), pa.list_(pa.int64())), dim)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = distances(matrix(batch.column("v"), dim), centres, longest, query=False)
            cell = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell, pa.int32()), pa.array(far[np.arange(len(far)), cell]), *batch.columns],
                ["cell", "far", *batch.schema.names])

    # No sum of products exceeds the greatest squared length, so single precision is often exact.
    number = np.float32 if longest < 1 << 24 else np.float64
    unpacked = lambda row, c: np.frombuffer(row[c], number).reshape(-1, dim)
    keyed = rows.mapInArrow(key, "cell int, far double, id long, v array<long>")
    annuli = packed(keyed, ANNULUS, "search-annuli", dim, number)
    packs = packed(keyed.filter(is_query), PACK, "search-queries", dim, number).withColumnRenamed("block", "pack")

    def rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The range of pivot distances, cell by cell, that can still hold a better vector."""
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i].as_py() for c in ("pack", "q_vs", "vs")}
                q_ids, ids = (batch.column(c)[i].values.to_numpy() for c in ("q_ids", "ids"))
                scores = inner_products(q_ids, unpacked(row, "q_vs"), ids, unpacked(row, "vs"))
                worst = (np.partition(scores, -k, axis=1)[:, -k].astype(float) if scores.shape[1] >= k
                         else np.full(len(q_ids), -np.inf))
                queries = unpacked(row, "q_vs").astype(float)
                radius = np.sqrt(np.maximum((queries ** 2).sum(axis=1) + longest - 2 * worst, 0)) * (1 + 1e-9) + 1e-3
                far = distances(queries, centres, longest, query=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(centres), row["pack"])), pa.array(np.arange(len(centres)), pa.int32()),
                     pa.array((far - radius[:, None]).min(axis=0)), pa.array((far + radius[:, None]).max(axis=0))],
                    ["pack", "cell", "from", "to"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best matches in every group; its queries come before its annuli."""
        def results():
            for best in held.values():
                query, score, ids = best.found
                yield pa.RecordBatch.from_arrays(
                    [pa.array(best.ids[query]), pa.array(ids), pa.array(score.astype(np.int64))],
                    ["query_id", "vec_id", "score"])

        held, current = {}, None
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i].as_py() for c in ("tile", "part", "pack", "packs", "vs")}
                ids, vectors = batch.column("ids")[i].values.to_numpy(), unpacked(row, "vs")
                if (row["tile"], row["part"]) != current:
                    yield from results()
                    held, current = {}, (row["tile"], row["part"])
                if row["pack"] is not None:
                    held[row["pack"]] = Best(ids, vectors, k)
                for pack in row["packs"] or []:
                    held[pack].add(ids, vectors)
        yield from results()

    own = annuli.alias("a").join(packs.select("pack", "cell", "low", "high", F.col("ids").alias("q_ids"), F.col("vs").alias(
        "q_vs")).alias("p"), F.expr("a.cell = p.cell AND a.low <= p.high AND a.high >= p.low"))
    ring = own.select("pack", "q_ids", "q_vs", "ids", "vs").mapInArrow(
        rings, "pack long, cell int, `from` double, `to` double")
    # Any of a pack's own annuli bounds it; the tightest range of each cell holds.
    ring = ring.groupBy("pack", "cell").agg(F.max("from").alias("from"), F.min("to").alias("to"))
    tiles, parts = packs.count() // GROUP_PACKS + 1, annuli.count() // GROUP_ANNULI + 1
    tile, part = F.pmod(F.hash("pack"), F.lit(tiles)).alias("tile"), F.pmod(F.hash("block"), F.lit(parts)).alias("part")
    visits = (annuli.select("block", "cell", "low", "high").join(ring, "cell").filter("low <= to AND high >= from")
              .groupBy("block", tile).agg(F.collect_list("pack").alias("packs")))
    groups = (packs.select(tile, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "pack", "ids", "vs")
              .unionByName(annuli.join(visits, "block").select("tile", part, "packs", "ids", "vs"), True))
    found = (groups.repartition(tiles * parts, "tile", "part").sortWithinPartitions("tile", "part", F.asc_nulls_last("pack"))
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth of them."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), whole_numbers(F.col("embedding")).alias("v"))
    return nearest(vectors, F.col("id") % 20 == 0)
