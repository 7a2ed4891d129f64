"""Near-duplicate groups by SimHash, found with deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored, words
from ledgerflow.llm.components import components

BITS = 64
CROWD = 1000


def shingle_hashes(length: int) -> Column:
    """XXH64 (seed 42) of every run of ``length`` of the ``words``; of all words if there are fewer."""
    n = F.size("words")
    run = F.transform(F.sequence(F.lit(0), n - length), lambda i: F.xxhash64(
        F.concat_ws(" ", *[F.get("words", i + k) for k in range(length)])))
    return (F.when(n >= length, run)
            .when(n > 0, F.array(F.xxhash64(F.concat_ws(" ", "words"))))
            .otherwise(F.array().cast("array<bigint>")))


def majority_bits(lists: pa.ListArray, block: int = 1 << 16) -> np.ndarray:
    """One 64-bit word a row: a bit is set if it is set in over half of the row's hashes."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    hashes = lists.values.to_numpy()[offsets[0]:offsets[-1]]
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)
    ones = np.zeros((len(sizes), BITS), dtype=np.int64)
    for a in range(0, len(hashes), block):
        part, of = hashes[a:a + block], row[a:a + block]
        starts = np.flatnonzero(np.diff(of, prepend=-1))
        bits = np.unpackbits(part.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones[of[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    packed = np.packbits(ones * 2 > sizes[:, None], axis=1, bitorder="little")
    return packed.view("<i8").reshape(-1)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, mark, fp)``: a hash of each text, and the SimHash of its word shingles, repeats included.

    Only A-Z are lower-cased. A NULL text or one without words has fingerprint 0.
    """
    # Full lower-casing changes A-Z alone in a text of nothing but ASCII, and is faster.
    text = F.col("text")
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))
    hashed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"),
                          words(lowered).alias("words"))
              .select("doc_id", "mark", shingle_hashes(shingle).alias("hashes")))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("mark"), pa.array(majority_bits(batch.column("hashes")))],
                ["doc_id", "mark", "fp"])

    return hashed.mapInArrow(sign, "doc_id long, mark long, fp long")


def segment_masks(max_bits: int) -> list[int]:
    """Masks that each keep one segment of a fingerprint with one of its bits wiped out.

    With ``max_bits // 2 + 1`` segments, two fingerprints that link differ in at most one bit
    of some segment, so they are equal under one of the masks.
    """
    count = max_bits // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    return [((1 << high) - (1 << low)) & ~(1 << bit)
            for low, high in zip(cuts, cuts[1:]) for bit in range(low, high)]


def signed_longs(values: list[int]) -> Column:
    """A literal array; unsigned 64-bit values wrap around to negative ones."""
    return F.from_json(F.lit(str([v - ((v >> 63) << 64) for v in values])), "array<bigint>")


def link_members(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between fingerprints, by breadth-first search."""
    rest, found = members.view(np.uint64), []
    while len(rest):
        first, edge, rest = rest[0], rest[:1], rest[1:]
        while len(edge) and len(rest):
            near = (np.bitwise_count(edge[:, None] ^ rest[None, :]) <= max_bits).any(axis=0)
            edge, rest = rest[near], rest[~near]
            found += [(int(first.view(np.int64)), x) for x in edge.view(np.int64).tolist()]
    return found


def crowd_links(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links among the fingerprints of very large buckets, without comparing pairs.

    Two fingerprints link exactly if some value z lies within half the distance (rounded
    down) of one and the other half of the other. So every fingerprint near z links to the
    smallest one that is in z's inner circle; the rows grow with the fingerprints, not with
    their pairs.
    """
    def around(reach: int) -> Column:
        masks = [sum(1 << b for b in c) for r in range(reach + 1) for c in combinations(range(BITS), r)]
        return F.explode(F.transform(signed_longs(masks), lambda m: F.col("fp").bitwiseXOR(m)))

    inner = (crowd.select("fp", around(max_bits // 2).alias("z"))
             .groupBy("z").agg(F.min("fp").alias("a")))
    outer = crowd.select(F.col("fp").alias("b"), around(max_bits - max_bits // 2).alias("z"))
    return outer.join(inner, "z").select("a", "b").distinct()


def equal_runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, bool]]:
    """The fingerprints of each run of equal keys in sorted rows, and whether the run is longer
    than ``most``; such a run comes in pieces."""
    keys = prints = np.zeros(0, np.int64)
    long_key = None
    for batch in batches:
        keys = np.concatenate([keys, batch.column("key").to_numpy()])
        prints = np.concatenate([prints, batch.column("fp").to_numpy()])
        cuts = np.append(0, np.flatnonzero(np.diff(keys)) + 1)
        ends = cuts[1:]
        for i in np.flatnonzero((np.diff(cuts) > 1) | (keys[cuts[:-1]] == long_key)):
            run = prints[cuts[i]:ends[i]]
            yield run, len(run) > most or keys[cuts[i]] == long_key
        keys, prints = keys[cuts[-1]:], prints[cuts[-1]:]
        if len(keys) > most or len(keys) and keys[0] == long_key:
            yield prints, True
            long_key, keys, prints = keys[0], keys[:0], prints[:0]
    if len(keys) > 1:
        yield prints, False


def fingerprint_links(prints: DataFrame, max_bits: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``prints(fp)`` as all pairs at
    most ``max_bits`` bits apart would.

    Each fingerprint is indexed under all its one-wildcard segments; no key gets more than one
    of its rows. Fingerprints that meet under a key are verified bit by bit, up to ``crowd`` of
    them in memory and more through ``crowd_links``.
    """
    masked = F.xxhash64("bit", F.col("fp").bitwiseAND(F.get(signed_longs(segment_masks(max_bits)), "bit")))
    keyed = (prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit"))
             .repartition(masked).select(masked.alias("key"), "fp").sortWithinPartitions("key"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, crowded in equal_runs(batches, crowd):
            found = [(x, None) for x in members.tolist()] if crowded else link_members(members, max_bits)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    links = stored(keyed.mapInArrow(link, "a long, b long"), "simhash-links")
    crowded = links.filter("b IS NULL").select(F.col("a").alias("fp")).distinct()
    return links.filter("b IS NOT NULL").union(crowd_links(crowded, max_bits))


def named_groups(docs: DataFrame, shingle: int, max_bits: int, crowd: int) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, mark, fp)`` of every row, and ``(fp, root, component_id)`` of every fingerprint."""
    signed = stored(fingerprints(docs, shingle), "simhash-prints")
    # Each fingerprint becomes 64 index rows: keep them spread over all tasks.
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = signed.groupBy("fp").agg(F.min("doc_id").alias("first")).repartition(spread, "fp")
    roots = components(fingerprint_links(firsts.select("fp"), max_bits, crowd))
    rooted = stored(firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
                    .withColumn("root", F.coalesce("root", "fp")), "simhash-roots")
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return signed, rooted.join(names, "root").select("fp", "root", "component_id")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3,
                   crowd: int = CROWD) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints at most ``max_bits`` bits apart link; a component's id is its smallest
    ``doc_id``. Equal fingerprints are one node, so thousands of copies cost one. Rows with a
    NULL id belong to their component but never name it.
    """
    signed, named = named_groups(docs, shingle, max_bits, crowd)
    return signed.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: exactly one of each group.

    It is the row with the smallest id, and of several texts with that id the one with the
    smallest hash. Only a group in which no row has an id keeps a row without one.
    """
    signed, named = named_groups(docs, shingle, max_bits, CROWD)
    # Summed up by fingerprint first, so that thousands of copies are one row of the join.
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "mark", "count")
    firsts = signed.groupBy("fp", "doc_id", "mark").count().groupBy("fp").agg(F.min(row).alias("first"))
    # Stored, so that its size is known: a small one is broadcast and no text is moved.
    kept = stored(firsts.join(named, "fp").groupBy("root").agg(F.min("first").alias("first"))
                  .select("first.doc_id", "first.mark", "first.count"), "simhash-kept")

    def rows_of(keys: DataFrame) -> DataFrame:
        return docs.join(keys, docs["doc_id"].cast("long").eqNullSafe(keys["doc_id"])
                         & (F.xxhash64(docs["text"]) == keys["mark"]), "left_semi")

    return rows_of(kept.filter("count = 1")).union(rows_of(kept.filter("count > 1")).dropDuplicates(["doc_id", "text"]))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three bits apart."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
