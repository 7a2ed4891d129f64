"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded, gated attention weighs the passages,
and the weighted sum is scored. Only documents carry labels; the attention learns which
passages explain them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored, text_chunks
from ledgerflow.llm.repeats import text_bytes

PASSAGE = 512
#: Most labelled documents that one fit reads.
SAMPLE = 6000
#: Most passages that one fit holds in memory; longer documents mean fewer of them.
PASSAGES = 32 * SAMPLE
HIDDEN = 24
GATE = 12

#: Classes of bytes: small letters, capitals, digits, blank, line break, full stop and comma,
#: exclamation and question marks, bar, other symbols, other punctuation, non-ASCII, controls.
CLASSES = 12


def byte_classes() -> np.ndarray:
    table = np.full(256, 9, dtype=np.int64)
    table[128:] = 10
    table[:32] = 11
    for members, code in ((range(97, 123), 0), (range(65, 91), 1), (range(48, 58), 2), (b" ", 3),
                          (b"\n", 4), (b".,", 5), (b"!?", 6), (b"|", 7), (b"#*$%&<>", 8)):
        table[list(members)] = code
    return table


BYTE_CLASS = byte_classes()
FEATURES = CLASSES * CLASSES + 3


def encode_passages(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each text's passages begin; every text has one.

    A passage is ``PASSAGE`` bytes long, the last one shorter. Its features are the shares of
    byte-class pairs, the share of words whose next 16 bytes the text had before, the number of
    words, and the logarithm of the text's length.
    """
    data, begins = text_bytes(text)
    sizes = np.diff(begins)
    count = np.maximum(-(-sizes // PASSAGE), 1)
    first = np.concatenate([[0], np.cumsum(count)])
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(data)) - begins[row]
    passage = first[row] + at // PASSAGE
    kind = BYTE_CLASS[data]
    before = np.where(at > 0, np.roll(kind, 1), 4)
    table = np.bincount(passage * CLASSES ** 2 + before * CLASSES + kind,
                        minlength=first[-1] * CLASSES ** 2).reshape(first[-1], -1).astype(np.float64)
    length = np.maximum(table.sum(axis=1), 1)
    features = np.zeros((first[-1], FEATURES), dtype=np.float32)
    features[:, :-3] = np.sqrt(table / length[:, None])
    weights = np.random.default_rng(3).integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
    padded = np.append(data, np.zeros(15, dtype=np.uint8))
    grams = sum(padded[i:len(data) + i] * weights[i] for i in range(16))
    inside = np.append(row[15:], np.full(min(15, len(row)), -1)) == row
    starts = np.flatnonzero(inside & ((before == 3) | (before == 4)))
    keys = grams[starts] + row[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(len(starts), dtype=bool)
    seen[order[1:]] = np.diff(keys[order]) == 0
    words = np.maximum(np.bincount(passage[starts], minlength=first[-1]), 1)
    features[:, -3] = np.bincount(passage[starts], weights=seen, minlength=first[-1]) / words
    features[:, -2] = np.minimum(words / length * 4, 2)
    features[:, -1] = np.repeat(np.log1p(sizes) / 10, count)
    return features, first


class AttentionModel:
    """Tanh encoder, gated attention and a logistic score, fitted with Adam."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        shapes = {"W": (FEATURES, HIDDEN), "b": (HIDDEN,), "V": (HIDDEN, GATE), "U": (HIDDEN, GATE),
                  "w": (GATE,), "c": (HIDDEN,), "d": (1,)}
        self.p = {k: draw.normal(0, 0.3 if len(s) > 1 else 0.1, s) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, starts, count = self.p, first[:-1], np.diff(first)
        x = np.clip((x - self.mean) / self.scale, -6, 6)
        h = np.tanh(x @ p["W"] + p["b"])
        t, s = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-h @ p["U"]))
        e = (t * s) @ p["w"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), count))
        a = e / np.repeat(np.add.reduceat(e, starts), count)
        z = np.add.reduceat(a[:, None] * h, starts, axis=0)
        y = 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["d"], -30, 30)))
        return {"x": x, "h": h, "t": t, "s": s, "a": a, "z": z, "y": y}

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, f, count = self.p, self.forward(x, first), np.diff(first)
        error = (f["y"] - label) / len(label)
        back = np.repeat(error, count)[:, None] * p["c"]
        pull = (back * f["h"]).sum(axis=1)
        e = f["a"] * (pull - np.repeat(np.add.reduceat(f["a"] * pull, first[:-1]), count))
        gate = e[:, None] * p["w"]
        v, u = gate * f["s"] * (1 - f["t"] ** 2), gate * f["t"] * f["s"] * (1 - f["s"])
        h = (f["a"][:, None] * back + v @ p["V"].T + u @ p["U"].T) * (1 - f["h"] ** 2)
        return {"W": f["x"].T @ h, "b": h.sum(axis=0), "V": f["h"].T @ v, "U": f["h"].T @ u,
                "w": (f["t"] * f["s"]).T @ e, "c": f["z"].T @ error, "d": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 14, batch: int = 32,
            rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(axis=0), every.std(axis=0) + 0.02
        draw, step = np.random.default_rng(1), 0
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        v = {k: np.zeros_like(x) for k, x in self.p.items()}
        for epoch in range(epochs):
            order = draw.permutation(len(bags))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in chosen])])
                grads = self.gradients(np.concatenate([bags[i] for i in chosen]), first, labels[chosen])
                step += 1
                for k, g in grads.items():
                    g = g + decay * self.p[k]
                    m[k] = 0.9 * m[k] + 0.1 * g
                    v[k] = 0.999 * v[k] + 0.001 * g * g
                    self.p[k] -= (rate * 0.8 ** epoch * (m[k] / (1 - 0.9 ** step))
                                  / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8))
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, passages: int = PASSAGES) -> AttentionModel:
    """Learn from ``labels(doc_id, quality)`` of ``docs(doc_id, text)``.

    The fit reads at most ``sample`` documents, those with the smallest hash of their id, and all
    passages of each. If these are more than ``passages``, it uses fewer documents, at least one. Rows without a text or label teach nothing; a document
    labelled twice counts twice. Without labels the model scores every text about 0.5.
    """
    chosen = (labels.select("doc_id", F.col("quality").cast("double").alias("label"))
              .filter("label IN (0, 1) AND doc_id IS NOT NULL")
              .orderBy(F.xxhash64("doc_id"), "label").limit(sample))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, limit=1 << 19):
            features, first = encode_passages(part.column("text"))
            bags = [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(np.diff(first)), pa.array(bags, pa.binary())],
                                             ["label", "size", "bag"])

    encoded = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text IS NOT NULL")
                     .select("label", "text").mapInArrow(encode, "label double, size long, bag binary")
                     .withColumn("key", F.xxhash64("bag")), "quality-bags")
    sizes = encoded.select("key", "size").orderBy("key").limit(sample).collect()
    model = AttentionModel()
    if not sizes:
        return model
    fitting = max(int(np.searchsorted(np.cumsum([r["size"] for r in sizes]), passages, side="right")), 1)
    rows = encoded.filter(F.col("key") <= sizes[fitting - 1].key).orderBy("key").limit(fitting).collect()
    return model.fit([np.frombuffer(r.bag, np.float32).reshape(-1, FEATURES) for r in rows],
                     np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: AttentionModel, column: str = "score") -> DataFrame:
    """``docs`` with the model's score (0 to 1) of every whole ``text``; NULL counts as empty."""
    rest = docs.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, limit=1 << 19):
            scores = model.forward(*encode_passages(part.column("text")))["y"]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)],
                                             [*part.schema.names, column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(score, f"{fields}, `{column}` double")


def fold(modulus: int) -> Column:
    """The id's fold: CRC-32 of its decimal text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; every fifth id is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(fold(5) != 0)
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
