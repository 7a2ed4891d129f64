"""Token-id files: Parquet list columns laid out for selective reads.

Documents are sorted by id, encoded, and written as one row each: ``doc_id`` and
``n_tokens`` (delta-packed, so metadata scans touch a few bytes a row) and ``ids``
(dictionary-packed: about two bytes a token). Row groups hold about 32 MB and pages 64 KB,
and the writer adds page indexes, so a reader that filters on ``doc_id`` opens only the
pages it needs.
"""

from __future__ import annotations

import functools
import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, split_words, text_chunks
from ledgerflow.llm.repeats import text_bytes
from ledgerflow.session import fresh_work_dir

LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}
MARK = "\x01"
SPECIAL = "<|"  # begins the texts of special tokens, which are matched as written
#: Letters and digits that stay single characters when the tokenizer normalises them.
LETTER_LAST = r"[0-9a-zA-Z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}\x{3B1}-\x{3C9}\x{400}-\x{46F}]$"
CACHED_WORDS = 700_000


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words it has met.

    The vocabulary folds case, and none of its tokens spans white space or joins letters with
    punctuation. So a text's ids are its words' ids in a row, and a word's ids are those of
    its stem and of the punctuation behind it. New stems are encoded in one call, with a mark
    between them. The memory is emptied when it holds ``CACHED_WORDS`` words.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.mark_id = self._ids(MARK)[-1]
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        # The batch call leaves out the places of tokens in the text, which nobody needs here.
        coded, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(coded.ids, dtype=np.int32)

    def _learn(self, parts: list[str]) -> None:
        plain = [p for p in parts if MARK not in p]
        ids = self._ids(f" {MARK} ".join([*plain, ""]))
        ends = 4 * np.flatnonzero(ids == self.mark_id)
        raw, begins = ids.tobytes(), np.append(0, ends + 4)
        self.known.update(zip(plain, [raw[a:b] for a, b in zip(begins.tolist(), ends.tolist())]))
        if len(plain) < len(parts):
            self.known.update((p, self._ids(p).tobytes()) for p in parts if MARK in p)

    def _part_ids(self, parts: pa.Array) -> pa.Array:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        texts = parts.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, texts))
        new = [text for text, ids in zip(texts, found) if ids is None]
        if new:
            self._learn(new)
            found = list(map(self.known.get, texts))
        return pa.array(found, pa.large_binary())

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word, as bytes."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        apart = pc.and_not(pc.match_substring_regex(stems, LETTER_LAST), pc.match_substring(words, SPECIAL))
        kept = pc.binary_length(pc.if_else(apart, stems, words)).to_numpy()
        data, begins = text_bytes(words)
        # Each word's stem and punctuation lie side by side, so new offsets are enough to part them.
        edges = np.append(0, np.stack([begins[:-1] + kept, begins[1:]], axis=1))
        parts = pa.LargeStringArray.from_buffers(
            2 * len(words), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        ids = self._part_ids(parts.dictionary).take(parts.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[:len(ids) + 1:2].copy()
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), ids.buffers()[2]])

    def encode(self, text: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in order, each row closed by ``end_id``, and each row's length."""
        flat, begins = split_words(text)
        special = pc.match_substring(flat, SPECIAL)
        if pc.any(pc.match_substring_regex(text, r"\p{M}")).as_py():
            # The tokenizer joins letters and marks before it folds case, so such words stay as they are.
            special = pc.or_(special, pc.match_substring_regex(flat, r"\p{M}"))
        coded = pc.if_else(special, flat, pc.ascii_lower(flat)).dictionary_encode()
        end = pa.array([np.int32(end_id).tobytes()], pa.large_binary())
        pieces = pa.concat_arrays([self._word_ids(coded.dictionary), end])
        codes = np.insert(coded.indices.to_numpy(), begins[1:], len(pieces) - 1)
        taken = pieces.take(pa.array(codes))
        ends = np.frombuffer(taken.buffers()[1], np.int64)[1:len(taken) + 1] // 4
        row_ends = ends[begins[1:] + np.arange(len(text))]
        return np.frombuffer(taken.buffers()[2], np.int32)[:ends[-1]], np.diff(row_ends, prepend=0)


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder for each Python worker: later tasks find the words of earlier ones."""
    return WordEncoder(tokenizer_path)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2) -> None:
    """Encode ``docs(doc_id, text)`` and write token files in ascending ``doc_id`` order.

    A NULL or empty text yields the end id alone. NULL ids come first; rows that share an id
    are ordered by their text's hash. Other columns are ignored. ``tokenizer_path`` must be
    readable on every executor.
    """
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
               .repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for part in text_chunks(batches):
            ids, lengths = encoder.encode(part.column("text"), end_id)
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))],
                ["doc_id", "n_tokens", "ids"])

    (ordered.mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document with the position of its first token and a checksum of its ids.

    ``start`` counts the tokens of all documents before it: a running sum inside each file,
    plus the totals of earlier files (one row a file). The checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """
    rows = spark.read.parquet(path).select(
        "doc_id", "ids", F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            offsets = lists.offsets.to_numpy()
            ids = lists.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), batch.column("row"),
                 pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "file", "row", "n_tokens", "ids_crc32"])

    checked = rows.mapInArrow(
        check, "doc_id long, file string, row long, n_tokens long, ids_crc32 long")
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    totals = (spark.read.parquet(path)
              .groupBy(F.col("_metadata.file_name").alias("file"))
              .agg(F.sum("n_tokens").alias("total")))
    earlier = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy("row")
    return (checked.join(bases, "file")
            .withColumn("start", F.col("base") + F.sum("n_tokens").over(inside) - F.col("n_tokens"))
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to token files and return the index read back from them.

    The vocabulary is ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    path = fresh_work_dir(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_token_index(spark, path)
