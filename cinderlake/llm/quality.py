"""Quality rules: line and repetition statistics, then a likelihood-ratio verdict.

Two multinomials over hashed word n-grams (single words and pairs) are counted, one
over trusted documents and one over the whole corpus. A document's score is the
mean log-ratio of its n-grams under the two, so length does not matter, and every
document whose score reaches a fixed threshold is kept. Everything is built
from Spark's own functions; the model is one array of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = "[\\x20\\x09-\\x0D]+"
SIGNS = "#*$%&|<>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def _next_to(first: Column, second: Column) -> Column:
    """A hash of each element with the one behind it in the other array."""
    return F.zip_with(first, second, lambda a, b: F.xxhash64(a, b))


def _pairs(hashes: Column) -> Column:
    rest = F.greatest(F.size(hashes) - 1, F.lit(0))
    return _next_to(F.slice(hashes, 1, rest), F.slice(hashes, 2, rest))


def _bucket(hashed: Column, buckets: int) -> Column:
    return F.pmod(hashed, F.lit(buckets)).cast("int")


def _repeated_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    def covered(windows: Column) -> Column:
        width = F.length(F.bin(F.size(windows)))  # bits that hold a window's place
        place = F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1

        def repeats(ranked: Column) -> Column:
            top = lambda x: F.call_function("shiftright", x, width)
            same = F.filter(ranked, lambda x, k: top(x).eqNullSafe(top(F.get(ranked, k - 1))) | top(x).eqNullSafe(top(F.get(ranked, k + 1))))
            return F.size(F.array_distinct(F.flatten(F.transform(same, lambda x: F.sequence(x.bitwiseAND(place), x.bitwiseAND(place) + 2)))))

        ranked = F.sort_array(F.transform(windows, lambda x, k: F.call_function("shiftleft", x, width).bitwiseOR(k.cast("long"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(ranked, repeats))

    rest = F.greatest(F.size(hashes) - 2, F.lit(0))
    return _let(_next_to(F.slice(_pairs(hashes), 1, rest), F.slice(hashes, 3, rest)), covered)


def ngram_log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = 1 << 16, weight: float = 10.0) -> DataFrame:
    """One row: ``ratios``, the log-ratio of trusted to corpus frequency for each n-gram bucket.

    The corpus counts cover all of ``docs``, and the trusted counts all documents
    whose id is in ``trusted(doc_id)``. ``weight`` pulls rare buckets to zero.
    """
    chosen = trusted.where("doc_id IS NOT NULL").select("doc_id").distinct().withColumn("trusted", F.lit(1))
    hashes = F.transform(_words(F.coalesce("text", F.lit(""))), lambda w: F.xxhash64(w))
    grams = _let(hashes, lambda h: F.concat(h, _pairs(h)))
    # A merge join at every size: how many documents are trusted is not bounded, so their ids are never broadcast.
    counts = (docs.select("doc_id", "text").join(chosen.hint("merge"), "doc_id", "left")
              .select("trusted", F.explode(grams).alias("gram"))
              .groupBy(_bucket(F.col("gram"), buckets).alias("bucket"))
              .agg(F.count(F.lit(1)).alias("seen"), F.count("trusted").alias("good")))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(counts, "bucket", "left").select(
        "bucket", F.coalesce("seen", F.lit(0)).alias("seen"), F.coalesce("good", F.lit(0)).alias("good"))
    return (counts.agg(F.sort_array(F.collect_list(F.struct("bucket", "seen", "good"))).alias("c"),
                       (F.sum("good") / F.greatest(F.sum("seen"), F.lit(1))).alias("share"))
            .select(F.transform("c", lambda x: F.log((x["good"] + weight) / (x["seen"] * F.col("share") + weight))).alias("ratios")))


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = -0.2, buckets: int = 1 << 16,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """``docs(doc_id, text)`` -> one row per row with its statistics, score and verdict.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, score``, then the columns of ``docs`` named in ``carry``. Texts under 50 words, or with more than half of
    their words in repeated three-word windows, fail at once; null and empty texts
    do so too. Without trusted documents all scores are zero and only those rules decide.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    ratios = ngram_log_ratios(docs, trusted, buckets)

    def measure(model: Column, hashes: Column) -> Column:
        look_up = lambda total, h: total + F.get(model, _bucket(h, buckets))
        total = F.aggregate(_pairs(hashes), F.aggregate(hashes, F.lit(0.0), look_up), look_up)
        return F.struct(
            F.size(hashes).cast("long").alias("n_words"), _repeated_words(hashes).cast("long").alias("n_repeat_words"),
            (total / F.greatest(2 * F.size(hashes) - 1, F.lit(1))).alias("score"))

    hashes = F.transform(_words(text), lambda w: F.xxhash64(w))
    found = docs.select("doc_id", "text", *carry).withColumn("model", ratios.scalar()).select(
        "doc_id", *carry,
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SIGNS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(F.struct(F.col("model").alias("m"), hashes.alias("h")), lambda x: measure(x["m"], x["h"])).alias("found"))
    failed = (F.col("found.n_words") < 50) | (100 * F.col("found.n_repeat_words") > 50 * F.col("found.n_words"))
    return found.select(
        "doc_id", "found.n_words", "word_chars", "n_symbols", "n_dup_lines", "found.n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("found.score") >= threshold)).alias("kept"), "found.score", *carry)
