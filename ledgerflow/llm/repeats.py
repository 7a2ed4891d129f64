"""Removal of long byte strings that occur more than once, by a sparse distributed suffix sort.

Sorting every suffix of a corpus would copy each text hundreds of times. Only suffixes that
begin at *anchors* are handled: the places where a rolling hash of the next ``GRAM`` bytes is
the smallest of its neighbourhood. Every string of ``length`` bytes holds an anchor, chosen by
its content alone, so two equal strings hold the same one and meet when the suffixes at the
anchors are sorted. An anchor stands for all strings around it: its *context*.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, row_key, stored, text_chunks

LENGTH = 400
GRAM = 64
CROWD = 100_000
BATCH = 10_000
SLICE = 500
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
CODES = np.random.default_rng(7).integers(1, 1 << 64, 256, dtype=np.uint64)
TOP = np.uint64((1 << 64) - 1)


def powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: np.uint64) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``values[i:i + width]`` for every i."""
    count = -(-len(values) // width) + 1
    padded = np.full(count * width, fill)
    padded[:len(values)] = values
    blocks = padded.reshape(count, width)
    ahead = pick.accumulate(blocks, axis=1).reshape(-1)
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return pick(behind[:len(values)], ahead[width - 1:width - 1 + len(values)])


def find_anchors(data: np.ndarray, begins: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Anchors of the texts that lie end to end in ``data``, text i from ``begins[i]`` on.

    ``row`` is the text, ``pos`` the place in it, ``before`` and ``after`` the context's reach,
    ``gram`` and ``context`` their hashes.
    """
    n, width = len(data), length - GRAM + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(CODES[data] * powers(FACTOR, n), out=sums[1:])
    back = powers(INVERSE, n)
    end = np.repeat(begins[1:], np.diff(begins))
    at = np.arange(n)
    grams = np.full(n, TOP)
    fits = np.flatnonzero(at + GRAM <= end)
    grams[fits] = (sums[fits + GRAM] - sums[fits]) * back[fits]
    least = sliding(grams, width, np.minimum, TOP)
    least[at + length > end] = 0
    shifted = np.concatenate([np.zeros(width - 1, dtype=np.uint64), least])
    pos = np.flatnonzero(sliding(shifted, width, np.maximum, np.uint64(0))[:n] == grams)
    row = np.searchsorted(begins, pos, side="right") - 1
    low = np.maximum(begins[row], pos - (length - GRAM))
    high = np.minimum(begins[row + 1], pos + length)
    content = (sums[high] - sums[low]) * back[low]
    shape = ((pos - low) * 2 * length + high - pos).astype(np.uint64)
    mixed = (content ^ (content >> np.uint64(29))) * FACTOR + shape
    # Periodic text has an anchor in every period. Of a run with equal contexts, the ends and
    # one anchor in every half context are enough to cover it.
    step = pos // length
    inner = np.zeros(len(pos), dtype=bool)
    inner[1:-1] = ((mixed[1:-1] == mixed[:-2]) & (mixed[1:-1] == mixed[2:]) & (row[:-2] == row[2:])
                   & (step[1:-1] == step[:-2]))
    found = {"row": row, "pos": pos - begins[row], "before": pos - low, "after": high - pos,
             "gram": grams[pos].view(np.int64), "context": mixed.view(np.int64)}
    return {name: values[~inner] for name, values in found.items()}


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins."""
    text = text.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    held = text.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def anchors(texts: DataFrame, length: int) -> DataFrame:
    """All anchors of ``texts(id, mark, text)``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, limit=1 << 20):
            data, begins = text_bytes(part.column("text"))
            if len(data) < length:
                continue
            found = find_anchors(data, begins, length)
            rows = pa.array(found.pop("row"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(rows), part.column("mark").take(rows),
                 *[pa.array(v, pa.int64() if k in ("gram", "context") else pa.int32())
                   for k, v in found.items()]], ["id", "mark", *found])

    return texts.mapInArrow(scan, "id long, mark long, pos int, before int, after int, "
                                  "gram long, context long")


def string_hashes(windows: pa.Array, before: np.ndarray, after: np.ndarray,
                  length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each distance of a string's begin before the anchor: the rows that have such a
    string, and its hash."""
    reach = length - GRAM
    data, begins = text_bytes(windows)
    sizes = np.diff(begins)
    codes = np.zeros((reach + length, len(sizes)), dtype=np.uint8)
    for a in range(0, len(sizes), SLICE):  # two numbers are needed for each byte placed
        b = min(a + SLICE, len(sizes))
        row = np.repeat(np.arange(a, b), sizes[a:b])
        column = np.arange(begins[a], begins[b]) - np.repeat((begins[:-1] + before - reach)[a:b], sizes[a:b])
        codes[column, row] = data[begins[a]:begins[b]]
    weight = powers(FACTOR, length + 1)
    hashes = np.zeros(len(sizes), dtype=np.uint64)
    for j in range(length):
        hashes += CODES[codes[reach + j]] * weight[j]
    for distance in range(reach + 1):
        if distance:
            hashes = (CODES[codes[reach - distance]] + FACTOR * hashes
                      - CODES[codes[reach - distance + length]] * weight[length])
        rows = np.flatnonzero((distance <= before) & (length - distance <= after))
        yield distance, rows, hashes[rows]


def compare_contexts(batch: pa.Table, length: int) -> pa.RecordBatch:
    """Which strings around each anchor also lie around another one of ``batch``."""
    before, after = (batch.column(c).to_numpy() for c in ("before", "after"))
    first, last = np.full(len(before), -1), np.full(len(before), -1)
    for distance, rows, hashes in string_hashes(batch.column("window").combine_chunks(), before,
                                                after, length):
        if not len(rows):
            continue
        order = np.argsort(hashes)
        same = np.diff(hashes[order]) == 0
        shared = rows[order[np.append(same, False) | np.append(False, same)]]
        last[shared] = distance
        first[shared] = np.where(first[shared] < 0, distance, first[shared])
    hit = np.flatnonzero(last >= 0)
    return pa.RecordBatch.from_arrays(
        [batch.column("context").combine_chunks().take(pa.array(hit)),
         pa.array(last[hit], pa.int32()), pa.array(length - first[hit], pa.int32())],
        ["context", "before", "after"])


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted rows into tables of about ``BATCH`` rows, never between equal suffixes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BATCH:
            table = pa.Table.from_batches(held)
            gram = table.column("gram").to_numpy()
            cut = int(np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))[-1])
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held and sum(map(len, held)):
        yield pa.Table.from_batches(held)


def shared_strings(windows: DataFrame, length: int, crowd: int) -> DataFrame:
    """``(context, before, after)``: how far strings that also occur elsewhere reach around the
    anchor of each context of ``windows``.

    Suffixes are range-partitioned by their leading bytes with sampled splitters and sorted,
    so those that begin alike lie side by side in one partition, never across a boundary.
    Where over ``crowd`` contexts begin alike, their strings are counted by hash instead.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            yield compare_contexts(table, length)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after = (batch.column(c).to_numpy() for c in ("before", "after"))
            for distance, rows, hashes in string_hashes(batch.column("window"), before, after, length):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("context").take(pa.array(rows)),
                     pa.array(np.full(len(rows), distance), pa.int32()), pa.array(hashes.view(np.int64))],
                    ["context", "distance", "string"])

    kind = "context long, before int, after int"
    sorted_suffixes = (windows.filter(F.col("alike") <= crowd)
                       .repartitionByRange("lead", "gram").sortWithinPartitions("lead", "gram"))
    strings = windows.filter(F.col("alike") > crowd).mapInArrow(
        spread, "context long, distance int, string long")
    repeated = strings.groupBy("distance", "string").agg(F.count("*").alias("n")).filter("n > 1")
    crowded = strings.join(repeated, ["distance", "string"]).groupBy("context").agg(
        F.max("distance").alias("before"), (length - F.min("distance")).cast("int").alias("after"))
    return sorted_suffixes.mapInArrow(compare, kind).union(crowded)


def repeated_spans(texts: DataFrame, placed: DataFrame, length: int, crowd: int) -> DataFrame:
    """``(id, mark, spans)``: begin and end of the repeated stretches of ``texts(id, mark, text)``.

    ``placed`` holds the same rows, already partitioned by ``id`` and ``mark``.

    Contexts that occur twice as a whole are settled by counting. Only where anchors begin
    alike but their contexts differ, at the edges of repeated stretches, are the bytes fetched
    and compared.
    """
    every = stored(anchors(texts, length), "repeat-anchors")
    # Where no other anchor begins alike, no string around it can occur elsewhere.
    often = stored(every.groupBy("gram").count().filter("count > 1").select("gram"), "repeat-grams")
    found = stored(every.join(often, "gram", "left_semi"), "repeat-candidates")
    contexts = stored(found.groupBy("context").agg(
        F.count("*").alias("n"), F.first("gram").alias("gram"),
        F.min(F.struct("id", "mark", "pos", "before", "after")).alias("at")), "repeat-contexts")
    alike = contexts.groupBy("gram").agg(F.count("*").alias("alike")).filter("alike > 1")
    wanted = (contexts.join(alike, "gram").groupBy("at.id", "at.mark")
              .agg(F.collect_list(F.struct("context", "gram", "alike", "at.pos", "at.before", "at.after"))
                   .alias("wanted")))
    place = F.col("w.pos") - F.col("w.before") + 1
    raw = placed.dropDuplicates(["id", "mark"]).join(wanted, ["id", "mark"]).select(
        F.col("text").cast("binary").alias("raw"), F.explode("wanted").alias("w"))
    windows = raw.select(
        "w.context", "w.gram", "w.alike", "w.before", "w.after",
        F.substring("raw", F.col("w.pos") + 1, F.lit(GRAM)).alias("lead"),
        F.substring("raw", place, F.col("w.before") + F.col("w.after")).alias("window"))
    partly = shared_strings(windows, length, crowd)
    settled = (contexts.filter("n > 1").select("context", "at.before", "at.after")
               .union(partly.join(contexts.filter("n = 1").select("context"), "context")))
    return (found.select("id", "mark", "pos", "context").join(settled, "context")
            .groupBy("id", "mark").agg(F.collect_list(F.struct(
                (F.col("pos") - F.col("before")).alias("a"),
                (F.col("pos") + F.col("after")).alias("b"))).alias("spans")))


def merged(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that overlapping or touching spans cover."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    new = np.append(True, begins[1:] > ends[:-1])
    return begins[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def cut_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also begins elsewhere.

    Texts are UTF-8 bytes; matches never cross documents, may overlap, and count within one
    document too. Returns the rows of ``docs`` with ``text`` replaced by what remains, and
    ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``. Bytes of a character cut in
    half are dropped from ``text``, not from the digest. A NULL text counts as empty and stays
    NULL. Equal rows are copies of each other, so both lose their text if it is long enough.
    """
    extra = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
             "kept_sha256": pa.string()}
    kept_names = [c for c in docs.columns if c not in extra]
    # All but the text travels as one value, so none of its names can clash with those used here.
    others = F.struct(*[F.col(f"`{c}`") for c in kept_names if c != "text"]).alias("others")
    named = docs.select(others, "text", *row_key())
    # The texts are moved once: both joins below read the same exchange.
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = named.repartition(spread, "id", "mark")
    spans = repeated_spans(named.select("id", "mark", "text"), placed.select("id", "mark", "text"), length, crowd)
    joined = placed.join(spans, ["id", "mark"], "left").select("others", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, facts = [], []
            for text, row in zip(batch.column("text"), batch.column("spans")):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                begins = ends = np.zeros(0, np.int64)
                if row.is_valid:
                    pairs = row.values
                    begins, ends = merged(*(pairs.field(i).to_numpy() for i in (0, 1)))
                edges = [0, *np.stack([begins, ends], 1).reshape(-1).tolist(), len(data)]
                rest = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                kept.append(rest.decode("utf-8", "ignore") if text.is_valid else None)
                facts.append((len(data), len(data) - len(rest), len(begins),
                              hashlib.sha256(rest).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("others"), pa.array(kept, pa.string()),
                 *[pa.array(v, t) for v, t in zip(zip(*facts), extra.values())]],
                ["others", "text", *extra])

    schema = joined.drop("spans").schema
    for name, kind in extra.items():
        schema = schema.add(name, "string" if kind == pa.string() else "long")
    return joined.mapInArrow(cut, schema).select(
        *["text" if c == "text" else F.col(f"others.`{c}`") for c in kept_names], *extra)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 400-byte strings takes from every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
