"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import WORD, read_table, row_key, stored, uniform

BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   cap: float = 3.0) -> DataFrame:
    """Words each source should give, from ``sizes(source, source_size)``, one row a source.

    Sources in code-point order (NULL last) take the ``weights`` in turn and share the total
    size by them. No target passes ``cap`` times its source; the excess goes to the others.
    All capped sources lie below one water level ``w``: target = min(cap * size, w * weight).
    With sources ordered by the level at which they fill up, the level that the first k full
    ones leave rises until it is right and falls after, so it is the largest of them.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    fills = Window.orderBy(cap * F.col("source_size") / F.col("weight"), "source")
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum(cap * F.col("source_size")).over(
        fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn(
        "level", (F.sum("source_size").over(everything) - full_before) / weight_left)
    return levels.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size",
        F.least(cap * F.col("source_size"), F.col("level") * F.col("weight")).alias("target"))


def size_weight() -> Column:
    """What a document's inclusion chance is proportional to."""
    return F.sqrt(F.greatest(F.col("size"), F.lit(1)).cast("double"))


def inclusion_scales(sizes: DataFrame) -> DataFrame:
    """``(scaled, scale)``: each source's factor from ``size_weight`` to the chance of inclusion.

    ``sizes(source, size, n, chance, missing)`` has one row for each size in a source. The chances,
    cut at 1, must give the ``missing`` words on average. From the largest size down, documents are
    certain until those left can share what is still missing without any chance above 1.
    """
    by_size = Window.partitionBy("source").orderBy(F.desc("size"))
    certain = F.coalesce(F.sum(F.col("n") * F.col("size")).over(by_size.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("n") * F.col("size") * size_weight()).over(by_size.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.filter("chance > 0 AND size > 0").withColumn("scale", (F.col("missing") - certain) / rest)
            .filter(F.col("scale") * size_weight() <= 1)
            .groupBy(F.col("source").alias("scaled")).agg(F.max_by("scale", "size").alias("scale")))


def count_copies(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0,
                 seed: int = 17) -> DataFrame:
    """How many copies of each document a mix with the target weights takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns one row per input row:
    ``doc_id``, ``mark`` (a hash of the text), ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken``
    (``copies * size``).

    A source that must give f times its words gives floor(f) whole copies of every document;
    the rest is a sample of fixed size. A document's odds of being in it grow with the root of its
    size, so that long documents, which hold most words, are left out less lightly; those whose
    chance reaches 1 are certain. Documents are ranked by their random odds divided by their
    inclusion odds and taken in that order while they fit into the missing words. One more
    document, the one whose size best fills the gap left, completes the source.
    Random numbers are hashes of id and text, so reruns agree and equal rows are
    interchangeable. The boundary of a large source is found from sums over rank buckets;
    only the one bucket that holds it is sorted.

    NULL and empty texts have size 0 and give no words; an empty table gives an empty mix.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", F.xxhash64("text").alias("mark"), "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        uniform(F.lit(seed), F.col("doc_id"), F.col("text")).alias("u"),
        F.monotonically_increasing_id().alias("row")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (source_targets(sizes, weights, cap)
            .withColumn("whole", F.floor(ratio))
            .withColumn("chance", ratio - F.col("whole"))
            .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumnRenamed("source", "of"))

    def with_plan(left: DataFrame, right: DataFrame) -> DataFrame:
        """Join one row a source. It is stored first, so that its size is known: a small table is
        broadcast, and no source's documents meet in one task."""
        return left.join(stored(right, "mix-by-source"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")

    scales = inclusion_scales(with_plan(rows.groupBy("source", "size").agg(F.count("*").alias("n")), plan))
    odds = F.col("u") / (1 - F.col("u")) * (1 - F.col("own")) / F.col("own")
    ranked = with_plan(rows, plan.join(scales, F.col("of").eqNullSafe(F.col("scaled")), "left").drop("scaled")).withColumn(
        "own", F.coalesce(F.least(F.col("scale") * size_weight(), F.lit(1.0)), F.lit(1.0))).withColumn(
        "rank", F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(1.0)).withColumn(
        "bucket", F.least(F.floor(F.col("rank") * BUCKETS), F.lit(BUCKETS - 1)))

    upto = Window.partitionBy("source").orderBy("bucket")
    filled = (ranked.groupBy("source", "bucket")
              .agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
              .withColumn("until", F.sum("words").over(upto)))
    edges = (filled.filter(F.col("until") > F.col("missing")).groupBy(F.col("source").alias("of"))
             .agg(F.min("bucket").alias("edge"),
                  F.min(F.col("until") - F.col("words")).alias("below")))
    placed = with_plan(ranked, edges).withColumn("edge", F.coalesce("edge", F.lit(BUCKETS)))
    within = Window.partitionBy("source").orderBy("rank", "row")
    at_edge = (placed.filter(F.col("bucket") == F.col("edge"))
               .withColumn("fits", F.col("below") + F.sum("size").over(within) <= F.col("missing")))
    cuts = (at_edge.filter("fits").groupBy(F.col("source").alias("of"))
            .agg(F.max(F.struct("rank", "row")).alias("last"), F.sum("size").alias("more")))
    key = F.struct("rank", "row")
    chosen = with_plan(placed, cuts).withColumn(
        "extra", (F.col("chance") > 0) & (
            (F.col("bucket") < F.col("edge"))
            | F.coalesce((F.col("bucket") == F.col("edge")) & (key <= F.col("last")), F.lit(False))))
    gap = F.col("missing") - F.coalesce("below", F.lit(0)) - F.coalesce("more", F.lit(0))
    fillers = (chosen.filter(~F.col("extra") & F.col("edge").isNotNull() & (F.col("chance") > 0)
                             & F.col("below").isNotNull() & (F.abs(gap - F.col("size")) < gap))
               .groupBy(F.col("source").alias("of"))
               .agg(F.min_by("row", F.struct(F.abs(gap - F.col("size")), "rank", "row")).alias("filler")))
    copies = (F.col("whole") + F.col("extra").cast("long")
              + F.coalesce((F.col("row") == F.col("filler")).cast("long"), F.lit(0)))
    return (with_plan(chosen, fillers).withColumn("copies", copies.cast("long"))
            .select("doc_id", "mark", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``count_copies`` takes it.

    Rows with the same id and text share their copies.
    """
    counts = (count_copies(docs, weights, cap).groupBy(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), "mark")
        .agg(F.sum("copies").alias("copies")).filter("copies > 0"))
    # The rows travel as one value, so none of their names can clash with those used here.
    return (docs.select(F.struct("*").alias("doc"), *row_key()).dropDuplicates(["id", "mark"])
            .join(counts, ["id", "mark"]).select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with source weights 1, 2, 3 in turn; no document is used over 3 times."""
    return count_copies(read_table(spark, data_dir, "documents"))
