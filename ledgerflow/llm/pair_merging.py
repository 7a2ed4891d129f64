"""Byte-pair encoding of whole texts, and decoding of the ids.

The merges of a word are found with a segment tree over its adjacent pairs. A leaf holds the
rank of the pair that begins there, together with its place, so the root always shows the
lowest rank and, among equal ranks, the leftmost pair. A merge changes three leaves, which
takes logarithmic time; a word of a million letters is thus no harder per letter than a short one.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, split_words, text_chunks

CACHED_WORDS = 700_000
LONGEST_SHARED = 64  # letters; longer pieces are merged one by one
STEP = 20_000
NO_PAIR = 1 << 62
MARK = "\x01"


class PairMerger:
    """Merge rules of a byte-pair vocabulary, applied to sequences of symbols."""

    def __init__(self, merges: list[list[str]], vocab: dict[str, int]):
        self.width = max(vocab.values()) + 1
        self.made = np.array([vocab[a + b] for a, b in merges])
        self.rank = {vocab[a] * self.width + vocab[b]: r for r, (a, b) in enumerate(merges)}
        self.pairs = np.array(sorted(self.rank))
        self.ranks = np.array([self.rank[p] for p in self.pairs.tolist()])

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the lowest-ranked, leftmost merge until none is left."""
        count, width, rank, made = len(symbols), self.width, self.rank.get, self.made
        if count < 2:
            return symbols
        leaves = 1 << (count - 2).bit_length()
        tree = [NO_PAIR] * (2 * leaves)
        for i in range(count - 1):
            found = rank(symbols[i] * width + symbols[i + 1])
            if found is not None:
                tree[leaves + i] = found * count + i
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, count + 1)), list(range(-1, count))

        def update(place: int, found: int | None) -> None:
            node, value = leaves + place, NO_PAIR if found is None else found * count + place
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        while tree[1] != NO_PAIR:
            order, at = divmod(tree[1], count)
            gone = after[at]
            follower, leader = after[gone], before[at]
            symbols[at], symbols[gone] = int(made[order]), -1
            after[at], before[follower] = follower, at
            if gone < count - 1:
                update(gone, None)
            update(at, rank(symbols[at] * width + symbols[follower]) if follower < count else None)
            if leader >= 0:
                update(leader, rank(symbols[leader] * width + symbols[at]))
        return [s for s in symbols if s >= 0]

    def _keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, count: int) -> np.ndarray:
        """Rank and place of pairs as one number; pairs with a missing symbol have no rank."""
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        held = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(held, self.ranks[at] * count + place, NO_PAIR)

    def merge_many(self, symbols: np.ndarray) -> np.ndarray:
        """``merge`` for many short sequences at once, one a column, with -1 below its end.

        The number of rows is a power of two. All columns take their next merge in the same
        step, each in a segment tree of its own. Merged-away symbols become -1.
        """
        count, columns = symbols.shape
        place = np.arange(count)[:, None]
        symbols = np.vstack([symbols, np.full((1, columns), -1)])
        tree = np.full((2 * count, columns), NO_PAIR)
        tree[count:] = self._keys(symbols[:-1], symbols[1:], place, count)
        half = count // 2
        while half:
            tree[half:2 * half] = np.minimum(tree[2 * half:4 * half:2], tree[2 * half + 1:4 * half:2])
            half //= 2
        after = np.repeat(np.minimum(place + 1, count), columns, axis=1)
        after = np.vstack([after, np.full((1, columns), count)])
        before = np.repeat(np.arange(-1, count)[:, None], columns, axis=1)
        live = np.flatnonzero(tree[1] != NO_PAIR)
        while len(live):
            order, at = np.divmod(tree[1, live], count)
            gone = after[at, live]
            follower, leader = after[gone, live], before[at, live]
            new = self.made[order]
            symbols[at, live], symbols[gone, live] = new, -1
            after[at, live], before[follower, live] = follower, at
            # Where nothing comes before, the row of missing symbols at the end stands in.
            ahead = np.where(leader < 0, symbols[count, live], symbols[leader, live])
            nodes = np.stack([gone, at, np.where(leader < 0, gone, leader)]) + count
            tree[nodes[0], live] = NO_PAIR
            tree[nodes[1], live] = self._keys(new, symbols[follower, live], at, count)
            tree[nodes[2], live] = self._keys(ahead, new, leader, count)
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[nodes, live] = np.minimum(tree[2 * nodes, live], tree[2 * nodes + 1, live])
            live = live[tree[1, live] != NO_PAIR]
        return symbols[:-1]


class TextCodec:
    """Encodes and decodes texts like the tokenizer file it is made from.

    For vocabularies that fold case, and whose tokens span neither white space nor letters and
    punctuation: a text's ids are then its words' ids in a row. Words met before are remembered,
    up to about ``CACHED_WORDS``. Special tokens are matched as written, also inside words. Decoding
    puts a space between tokens, as the tokenizer does when its file names no decoder.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        model = json.loads(tokenizer.to_str())["model"]
        self.normalise = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.mark = self._cut(MARK)[0]
        self.vocab, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.merger = PairMerger(model["merges"], self.vocab)
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.alone = re.compile("|".join(map(re.escape, [MARK, *self.special])))
        every = self.vocab | self.special
        names = [""] * (max(every.values()) + 1)
        for token, number in every.items():
            names[number] = token
        self.tokens = pa.array(names)
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _cut(self, text: str) -> list[str]:
        """The pieces that the tokenizer merges separately."""
        return [piece for piece, _ in self.split(self.normalise(text))]

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Merge new pieces, many short ones of like length at a time."""
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            by_width.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(piece)
        for width, alike in by_width.items():
            for begin in range(0, len(alike), STEP):
                part = alike[begin:begin + STEP]
                letters = [[self.vocab.get(x, -1) for x in (*p[:-1], p[-1] + self.suffix)] for p in part]
                if width > LONGEST_SHARED:
                    merged = [self.merger.merge([x for x in row if x >= 0]) for row in letters]
                    self.pieces.update((p, np.array(m, "<u4").tobytes()) for p, m in zip(part, merged))
                    continue
                rows = np.array([row + [-1] * (width - len(row)) for row in letters])
                merged = self.merger.merge_many(rows.T).T
                raw = merged[merged >= 0].astype("<u4").tobytes()
                ends = (4 * np.cumsum((merged >= 0).sum(axis=1))).tolist()
                self.pieces.update((p, raw[a:b]) for p, a, b in zip(part, [0, *ends], ends))

    def _learn_parts(self, parts: list[str]) -> None:
        """Remember the ids of new parts of words. They are cut in one go, with a mark between
        them; the few that hold the mark or a special token are cut alone."""
        plain = [p for p in parts if not self.alone.search(p)]
        pieces = self._cut(f" {MARK} ".join([*plain, ""]))
        ends = [i for i, piece in enumerate(pieces) if piece == self.mark]
        cut: dict[str, list] = {p: pieces[a:b] for p, a, b in zip(plain, [0, *[e + 1 for e in ends]], ends)}
        for part in parts:
            if part not in cut:
                found, begin = [], 0
                for hit in self.alone.finditer(part):
                    if hit.group() in self.special:
                        found += [*self._cut(part[begin:hit.start()]), self.special[hit.group()]]
                        begin = hit.end()
                cut[part] = found + self._cut(part[begin:])
        new = {p: None for row in cut.values() for p in row if isinstance(p, str) and p not in self.pieces}
        self._learn_pieces(list(new))
        for part, row in cut.items():
            self.known[part] = b"".join([self.pieces[p] if isinstance(p, str) else np.array([p], "<u4").tobytes()
                                         for p in row])

    def _learn_words(self, words: list[str]) -> None:
        """Remember the ids of new words: those of the folded stem, then of the punctuation
        behind it. Other than plain ASCII is left to the tokenizer as it stands."""
        split: dict[str, tuple[str, str]] = {}
        for word in words:
            low = word.lower() if word.isascii() else word
            stem = low.rstrip(string.punctuation) if word.isascii() else word
            if self.alone.search(low):
                split[word] = word, ""
            elif stem and stem[-1].isalnum():
                split[word] = stem, low[len(stem):]
            else:
                split[word] = low, ""
        self._learn_parts(list({p: None for pair in split.values() for p in pair if p not in self.known}))
        for word, (stem, tail) in split.items():
            self.known[word] = self.known[stem] + self.known[tail]

    def encode(self, text: pa.Array) -> pa.ListArray:
        """The ids of every text; an empty list for an empty or missing one."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
            self.pieces.clear()
        flat, begins = split_words(text)
        coded = flat.dictionary_encode()
        words = coded.dictionary.to_pylist()
        self._learn_words([w for w in words if w not in self.known])
        taken = pa.array([self.known[w] for w in words], pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(taken.buffers()[1], np.int64)[:len(taken) + 1] // 4
        ids = np.frombuffer(taken.buffers()[2] or b"", "<i4")[:ends[-1]]
        return pa.ListArray.from_arrays(pa.array(ends[begins], pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of every list of ids, special tokens included."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values))
        return pc.binary_join(tokens, " ")


@functools.lru_cache(maxsize=1)
def text_codec(tokenizer_path: str) -> TextCodec:
    """One codec for each Python worker: later tasks find the words of earlier ones."""
    return TextCodec(tokenizer_path)


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``ids``, which replaces a column of that name.

    NULL and empty texts get an empty list. Rows are independent: repeated ones, NULL ids and
    other columns pass through. ``tokenizer_path`` must be readable on every executor.
    """
    kept = docs.drop("ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = text_codec(tokenizer_path)
        for part in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, codec.encode(part.column("text"))],
                                             [*part.schema.names, "ids"])

    return kept.mapInArrow(encode, kept.withColumn("ids", F.array().cast("array<int>")).schema)


def decode_ids(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """``tokens`` with the text that its ``ids`` stand for in ``decoded``; NULL for missing ids."""
    kept = tokens.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = text_codec(tokenizer_path)
        for part in batches:
            yield pa.RecordBatch.from_arrays([*part.columns, codec.decode(part.column("ids"))],
                                             [*part.schema.names, "decoded"])

    return kept.mapInArrow(decode, kept.withColumn("decoded", F.lit("").cast("string")).schema)


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the text decoded from them.

    The ids are hashed as little-endian unsigned 32-bit integers, the decoded text as UTF-8.
    Encoding and decoding run in one pass, so that no ids leave the task.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = text_codec(tokenizer_path)
        for part in text_chunks(batches):
            ids = codec.encode(part.column("text"))
            ends, raw = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
            texts = codec.decode(ids).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(ends), pa.int64()),
                 pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])],
                          pa.string()),
                 pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in texts], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids under ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(read_table(spark, data_dir, "documents"), path)
