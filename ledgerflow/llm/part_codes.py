"""Compression of vectors into one code a part, with exact nearest entries and few comparisons.

Vectors are cut into equal parts; every part position has a codebook, fitted in rounds of
assignment and averaging. From the second round on, most parts keep their entry without a scan
of the codebook. For each part the distance to the second-nearest entry is kept as a bound,
with the stamp of the round that measured it, and all earlier codebooks are retained. The
bound then shrinks by the true net displacement of the entries since its own round, which is
never more than the sum of their single moves. Only where the current entry is not strictly
below the bound is the codebook scanned again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored

PARTS, ENTRIES, ROUNDS, STEPS = 16, 64, 2, 256
#: Larger whole components are held at this size, so that no distance outgrows 64 bits.
LARGEST = 1 << 24
SALTS = 16
STATE = "vec_id long, label string, vector array<int>, entries array<int>, distances array<long>, bounds array<float>, stamps array<int>"


def whole_vectors(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """``(vec_id, label, vector)`` with components ``floor(steps * x)`` as integers.

    Vectors that are NULL, empty, or hold NULL or non-finite components are left out, and so are
    those shorter or longer than the one with the smallest id.
    """
    x = F.col("embedding")
    usable = vectors.filter(F.col("vec_id").isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))))
    length = usable.select(F.min(F.struct(F.col("vec_id"), F.size(x).alias("n")))["n"].alias("n"))
    return usable.join(F.broadcast(length), F.size(x) == F.col("n")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.transform(x, lambda v: F.greatest(F.least(F.floor(v.cast("double") * steps), F.lit(LARGEST)),
                                            F.lit(-LARGEST)).cast("int")).alias("vector"))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def distances_to(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``parts`` to every entry of ``book``, exactly."""
    high = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0))
    # Doubles multiply matrices fast and are exact while no sum can reach 2 ** 53.
    kind = np.float64 if 4 * parts.shape[1] * int(high) ** 2 < 1 << 53 else np.int64
    a, b = parts.astype(kind), book.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def drift(history: list[np.ndarray], part: int) -> np.ndarray:
    """``[stamp, entry]``: how far each entry now lies from where it lay in an earlier round."""
    now = history[-1][part].astype(np.float64)
    return np.stack([np.sqrt(((now - book[part]) ** 2).sum(axis=1)) for book in history])


def assign_part(parts: np.ndarray, history: list[np.ndarray], part: int, entry: np.ndarray,
                distance: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> int:
    """Bring one part position's entries up to date with the newest codebook, in place.

    Returns the number of rows whose codebook had to be scanned.
    """
    book, now = history[-1][part].astype(np.int64), len(history) - 1
    if now == 0:
        scan = np.arange(len(parts))
    else:
        gap = parts.astype(np.int64) - book[entry]
        distance[:] = (gap * gap).sum(axis=1)
        moved = drift(history, part)
        # The entry that moved furthest since the stamp, the row's own one left aside.
        order = np.argsort(moved, axis=1)
        first, second = order[:, -1], order[:, -2] if len(book) > 1 else order[:, -1]
        other = np.where(first[stamp] == entry, second[stamp], first[stamp])
        # A thousandth covers rounding, also that of the stored bounds.
        safe = (bound - moved[stamp, other]) * 0.999 - 0.001
        scan = np.flatnonzero(np.sqrt(distance) >= safe)
    if len(scan):
        found = distances_to(parts[scan], book)
        nearest = found.argmin(axis=1)
        rows = np.arange(len(scan))
        entry[scan], distance[scan], stamp[scan] = nearest, found[rows, nearest], now
        found[rows, nearest] = np.iinfo(np.int64).max
        bound[scan] = np.sqrt(found.min(axis=1).astype(np.float64))
    return len(scan)


def assign(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``rows`` with every part's nearest entry in the newest codebook; ties go to the lower one."""
    parts = len(history[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            vectors = matrix(batch.column(2), n).reshape(n, parts, -1)
            if len(history) == 1:
                state = [np.zeros((n, parts), t) for t in (np.int32, np.int64, np.float32, np.int32)]
            else:
                state = [matrix(batch.column(i), n).copy() for i in range(3, 7)]
            for part in range(parts):
                assign_part(vectors[:, part], history, part, *[s[:, part] for s in state])
            offsets = pa.array(np.arange(0, n * parts + 1, parts), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *[pa.ListArray.from_arrays(offsets, pa.array(s.reshape(-1))) for s in state]],
                ["vec_id", "label", "vector", "entries", "distances", "bounds", "stamps"])

    return rows.mapInArrow(run, STATE)


def averaged(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry replaced by the mean of its parts, rounded down.

    Tasks add up their rows first, so each sends at most one row an entry.
    """
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for batch in batches:
            n = len(batch)
            vectors = matrix(batch.column(0), n).reshape(n * parts, width)
            cells = (matrix(batch.column(1), n) + np.arange(parts) * entries).reshape(-1)
            order = np.argsort(cells, kind="stable")
            begins = np.flatnonzero(np.diff(cells[order], prepend=-1))
            if len(begins):
                counted = np.column_stack([vectors[order], np.ones(n * parts, np.int64)]).astype(np.int64)
                sums[cells[order][begins]] += np.add.reduceat(counted, begins, axis=0)
        used = np.flatnonzero(sums[:, -1])
        offsets = pa.array(np.arange(0, len(used) * (width + 1) + 1, width + 1), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(sums[used].reshape(-1)))],
            ["cell", "sums"])

    totals = (rows.select("vector", "entries").mapInArrow(add, "cell int, sums array<long>")
              .select("cell", F.posexplode("sums").alias("at", "x")).groupBy("cell", "at")
              .agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x"))
              .groupBy("cell").agg(F.sort_array(F.collect_list(F.struct("at", "x"))).alias("sums")))
    new = books.reshape(parts * entries, width).copy()
    for row in totals.collect():  # one row an entry
        *sums, count = [int(s["x"]) for s in row["sums"]]
        new[row["cell"]] = [s // count for s in sums]
    return new.reshape(books.shape)


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``whole_vectors`` and the codebooks ``[part, entry, position]`` behind them.

    A codebook starts as the parts of the ``entries`` smallest ids, fewer if the table holds fewer;
    entries that no part uses stay as they are. The codes are ``(vec_id, label, entries, error)``;
    ``error`` is the squared distance between a vector and what its code stands for. Repeated rows
    get equal codes. Raises ValueError if the vectors cannot be cut into equal parts.
    """
    rows = stored(vectors, "whole-vectors")
    seeds = np.array([r["vector"] for r in rows.orderBy("vec_id", "vector").limit(entries).collect()], dtype=np.int64)
    if not len(seeds):
        empty = rows.select("vec_id", "label", F.array().cast("array<int>").alias("entries"),
                            F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    if seeds.shape[1] % parts:
        raise ValueError(f"{seeds.shape[1]} components cannot be cut into {parts} equal parts")
    history = [seeds.reshape(len(seeds), parts, -1).transpose(1, 0, 2)]
    for _ in range(rounds):
        rows = stored(assign(rows, history), "part-codes")
        history.append(averaged(rows, history[-1]))
    coded = assign(rows, history).select("vec_id", "label", "entries", F.aggregate(
        "distances", F.lit(0).cast("long"), lambda a, d: a + d).alias("error"))
    return stored(coded, "part-codes"), history[-1]


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal integers with commas, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with their own error and that of all vectors of their label."""
    coded, books = encode_vectors(whole_vectors(read_table(spark, data_dir, "embeddings")))
    # A label may cover a third of all vectors: its total is copied, its vectors are dealt out.
    salts = F.explode(F.array(*[F.lit(i) for i in range(SALTS)])).alias("salt")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).select("*", salts)
    dealt = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int")).alias("v")
    return dealt.join(totals.alias("t"), F.col("v.label").eqNullSafe(F.col("t.label"))
                      & (F.col("v.salt") == F.col("t.salt"))).select(
        "vec_id", F.concat_ws("", F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0")))).alias("code"),
        "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
