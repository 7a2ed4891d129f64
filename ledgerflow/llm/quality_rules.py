"""Quality rules whose limits follow the corpus, per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import WORD, read_table, stored, words

WINDOW = 8
#: Measures that mark boilerplate and junk when they lie far above what is usual, each with
#: the smallest spread that counts as a difference.
MEASURES = {
    "symbol_share": 0.01,
    "capital_share": 0.02,
    "dup_line_share": 0.08,
    "repeat_share": 0.05,
    "chars_per_word": 0.5,
}
FENCE = 6.0
#: A group of so many documents has half the say in its limits, its language the other half.
HALF_TRUST = 20


def repeated_windows() -> Column:
    """Where the windows begin that occur twice or more in ``runs``, in order.

    ``runs`` holds (window hash, position), sorted, so equal windows are neighbours.
    """
    twice = F.filter("runs", lambda x, i: (
        F.coalesce(F.get("runs", i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("runs", i + 1)["h"] == x["h"], F.lit(False))))
    return F.sort_array(F.transform(twice, lambda x: x["i"]))


def measure(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text; zero for NULL."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(WORD))
    covered = F.transform("spots", lambda x, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("spots", i + 1) - x, F.lit(WINDOW))))
    return (
        docs.select("doc_id", "lang", "source", "text", words(F.col("text")).alias("words"))
        .select("doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
                F.aggregate("words", F.lit(0).cast("long"), lambda s, w: s + F.char_length(w)).alias("word_chars"),
                F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
                F.coalesce(F.regexp_count("text", F.lit("[A-Z!]")), F.lit(0)).alias("capitals"),
                lines.alias("lines"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
        .withColumn("windows", F.when(F.size("hashes") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("hashes") - WINDOW), lambda i: F.xxhash64(
                *[F.get("hashes", i + k) for k in range(WINDOW)]))))
        .withColumn("n_lines", F.size("lines"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("runs", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("spots", repeated_windows())
        .withColumn("n_repeat_words", F.coalesce(
            F.aggregate(covered, F.lit(0), lambda s, x: s + x), F.lit(0)).cast("long"))
        .drop("lines", "hashes", "windows", "runs", "spots"))


def limits(measured: DataFrame) -> DataFrame:
    """The highest usual value of each measure for every language and source.

    One pass builds quantile sketches per language and source; merging them gives those of a
    language and of the corpus. A group's limit is the median plus ``FENCE`` times the distance
    to the upper quartile, so up to a quarter of it may be junk without moving the limit. It is
    averaged with its language's limit, and that with the corpus's, each weighted by its number
    of documents: the fewer a group has, the closer it stays to the limits above it.
    """
    cells = stored(measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]), "quality-sketches")

    def fences(groups: DataFrame, prefix: str, *keys: str) -> DataFrame:
        def fence(m: str, spread: float) -> Column:
            middle = F.kll_sketch_get_quantile_double(m, F.lit(0.5))
            upper = F.kll_sketch_get_quantile_double(m, F.lit(0.75))
            return middle + FENCE * F.greatest(upper - middle, F.lit(spread))
        return groups.select(*[F.col(k).alias(prefix + k) for k in keys],
                             (F.col("n") / (F.col("n") + HALF_TRUST)).alias(prefix + "trust"),
                             *[fence(m, spread).alias(prefix + m) for m, spread in MEASURES.items()])

    def merged(*keys: str) -> DataFrame:
        return cells.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    def blend(own: str, above: Column, m: str) -> Column:
        return F.col(own + "trust") * F.col(own + m) + (1 - F.col(own + "trust")) * above

    return (fences(cells, "c_", "lang", "source")
            .join(fences(merged("lang"), "l_", "lang"), F.col("c_lang").eqNullSafe(F.col("l_lang")))
            .join(F.broadcast(fences(merged(), "a_")))
            .select("c_lang", "c_source", *[
                blend("c_", blend("l_", F.col("a_" + m), m), m).alias("max_" + m) for m in MEASURES]))


def judge(docs: DataFrame) -> DataFrame:
    """Measure every document and keep those within the limits of their language and source.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``. Returns the counts, the
    shares and their limits, ``base_failed`` (under 20 words, or over 30% of them repeated)
    and ``kept``. A NULL or empty text has no words and fails; NULL languages and sources form
    groups of their own; equal rows are judged alike.
    """
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    measured = stored(measure(docs).select(
        "*", share("n_symbols", "word_chars").alias("symbol_share"),
        share("capitals", "word_chars").alias("capital_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("word_chars", "n_words").alias("chars_per_word")), "quality-measures")
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.col("max_" + m))
    joined = measured.join(limits(measured), F.col("lang").eqNullSafe(F.col("c_lang"))
                           & F.col("source").eqNullSafe(F.col("c_source")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return joined.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & within).alias("kept"),
        *MEASURES, *["max_" + m for m in MEASURES])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of all documents."""
    return judge(read_table(spark, data_dir, "documents"))
