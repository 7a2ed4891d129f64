"""The corpus pipeline: from raw documents to sampled token ids, one stored stage at a time.

Every stage takes ``(spark, docs, data_dir)`` and returns a table; all but the last keep the
columns of ``documents``. ``data_dir`` holds ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import mixing, piece_sampling, quality_model, repeats, simhash
from ledgerflow.llm.common import read_table, stored

LOWEST_QUALITY = 0.3
REPEATED_BYTES = 250  # about 45 words


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality model, fitted to the labelled ones, does not reject."""
    model = quality_model.fit_quality(docs, read_table(spark, data_dir, "labels"))
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return quality_model.score_quality(rows, model, "quality").filter(
        F.col("quality") >= LOWEST_QUALITY).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of ``REPEATED_BYTES`` or more that occur more than once; no row is dropped."""
    cut = repeats.cut_repeats(docs, REPEATED_BYTES).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares."""
    return mixing.mix_sources(docs)


def sample_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document of the mix."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_sampling.sample_segmentations(docs, model)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("token ids", sample_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "stage-" + name.replace(" ", "-"))
    return docs
