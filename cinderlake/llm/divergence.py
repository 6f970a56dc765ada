"""Audit of how the sources of a language differ in their words, by bitmaps of term counts.

Every source gets smoothed term frequencies, scaled to whole numbers, and two sources
differ by the sum of (p - q)^2 / q over all terms. That value depends only on the two
counts of a term, so terms with the same counts need not be looked at one by one: for
each source and count, a bitmap tells which terms have it. The bits that two bitmaps
share are the terms with that pair of counts, and their number times the value of the
pair is added up. Terms that a source lacks are those in none of its bitmaps.

Terms are numbered by frequency and bitmaps are cut into words of 64 terms, of which only
those with a bit set are stored. Rare terms then share a word and a count, while
frequent ones meet few others. Words are compared independently, wherever Spark puts them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.llm.repeats import _text

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))
SCALE = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``docs(text, lang, source)`` -> ``(lang, source, term, n, docs)``: occurrences of a term and documents with it.

    Terms are runs of letters and non-ASCII characters, with A to Z lower-cased. Each
    task adds up its documents first, so frequent terms cost the shuffle little.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
            for (lang, source), (seen, having) in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array([source] * len(seen), pa.string()),
                     pa.array(list(seen), pa.binary()).view(pa.string()), pa.array(list(seen.values()), pa.int64()),
                     pa.array([having[t] for t in seen], pa.int64())], ["lang", "source", "term", "n", "docs"])

        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for text, lang, source in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                seen, having = held.setdefault((lang, source), (Counter(), Counter()))
                terms = _text(text).tobytes().translate(_LETTERS).split()
                size -= len(seen)
                seen.update(terms)
                having.update(set(terms))
                size += len(seen)
                if size > 500_000:
                    yield from rows(held)
                    held, size = {}, 0
        yield from rows(held)

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")]
    return (docs.select(*named).mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: Column, total: Column) -> Column:
    """Smoothed frequency of a term with that count, as a whole number; exact for counts of any size."""
    scaled = (count.cast("decimal(19,0)") + 1) * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1).cast("long") + F.call_function("div", scaled, total.cast("decimal(19,0)"))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def joint_values(source: np.ndarray, share: np.ndarray, bits: np.ndarray, block: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Values of one bitmap word for all pairs of different sources: (source, other, value).

    Rows are (source, share p, terms with it), sorted by source. Every term is in one row of each source.
    """
    sources, of = np.unique(source, return_inverse=True)
    step = max(1, block // len(of))
    for low in range(0, len(of), step):
        shared = np.bitwise_count(bits[low:low + step, None] & bits[None])
        a, b = np.nonzero(shared)
        times = shared[a, b].astype(np.int64)
        a = a + low
        gap = share[a] - share[b]
        value = gap * gap // share[b] * times
        pair = of[a] * len(sources) + of[b]
        keys, at = np.unique(pair[of[a] != of[b]], return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, at, value[of[a] != of[b]])
        yield sources[keys // len(sources)], sources[keys % len(sources)], total


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """``docs(text, lang, source)`` -> ``(lang, source, part, item, value, rank)``.

    A language keeps the terms found in at least ``least_docs`` of its documents. With
    ``part`` = ``pair``, ``item`` is another source of the language and ``value`` how far
    ``source`` is from it, over all kept terms. With ``part`` = ``term``, ``item`` is a term
    more frequent in the source than in the language as a whole, and ``value`` its
    share of that difference; only the first ``top`` are listed. Ranks start at 1 for each
    source and part, by falling value and then by item. All arithmetic is on whole numbers.

    Null text, language and source count as empty. Every row is a document, repeated or
    not. A source whose documents have no kept terms is listed like any other; if the language
    has none at all, its values are 0. Other columns are ignored.
    """
    counts = term_counts(docs).checkpoint()
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    order = ["lang", F.desc("all"), "term"]
    terms = (kept.select("lang", "term", "all").repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    langs = terms.groupBy("lang").agg(F.sum("all").alias("n"), F.count(F.lit(1)).alias("terms")).select(
        "lang", (F.col("n") + F.col("terms")).alias("lang_total"), "terms")
    known = counts.select("lang", "source", "term", "n").join(terms, ["lang", "term"]).checkpoint()
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    groups = (named.join(known.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", "lang_total", (F.coalesce("n", F.lit(0)) + F.col("terms")).alias("total")).checkpoint())

    # Bitmaps: one row for each source, count and word of 64 terms, and one with all terms of the word for each source.
    word, bit = F.shiftright("id", 6).alias("word"), F.expr("shiftleft(1L, cast(id & 63 as int))")
    levels = known.groupBy("lang", "source", "n", word).agg(F.bit_or(bit).alias("bits"))
    every = terms.groupBy("lang", word).agg(F.bit_or(bit).alias("bits")).join(groups.select("lang", "source"), "lang")
    levels = (levels.unionByName(every.withColumn("n", F.lit(0).cast("long"))).join(groups, ["lang", "source"])
              .select("lang", "word", "source", _share(F.col("n"), F.col("total")).alias("share"), "n", "bits"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Values of all pairs of sources, for one word after the other."""
        held = None
        for batch in chain(batches, [None]):
            last = batch is None
            if not last:
                new = pa.Table.from_batches([batch])
                held = new if held is None else pa.concat_tables([held, new]).combine_chunks()
            if held is None or not held.num_rows:
                continue
            word, lang = held["word"].to_numpy(), held["lang"]
            new_lang = np.asarray(pc.not_equal(lang.slice(1), lang.slice(0, len(lang) - 1)))  # languages may meet inside a word
            first = np.concatenate(([0], np.flatnonzero((word[1:] != word[:-1]) | new_lang) + 1, [len(word)] if last else []))
            for low, high in zip(first[:-1].astype(int), first[1:].astype(int)):
                part = held.slice(low, high - low)
                names = part["source"].combine_chunks().dictionary_encode()
                names = names.chunk(0) if isinstance(names, pa.ChunkedArray) else names
                own, share, n, bits = (np.asarray(x) for x in (names.indices, part["share"], part["n"], part["bits"]))
                bits = bits.view(np.uint64).copy()
                zero = n == 0
                present = np.zeros(len(names.dictionary), np.uint64)
                np.bitwise_or.at(present, own[~zero], bits[~zero])
                bits[zero] &= ~present[own[zero]]
                for source, other, value in joint_values(own.astype(np.int64), share, bits):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part["lang"][0].as_py()] * len(value), pa.string()), names.dictionary.take(pa.array(source)),
                         names.dictionary.take(pa.array(other)), pa.array(value)], ["lang", "source", "item", "value"])
            held = held.slice(int(first[-1]))

    values = (levels.repartition("lang", "word").sortWithinPartitions("lang", "word")
              .mapInArrow(compare, "lang string, source string, item string, value long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = pairs.join(values, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0).cast("long")))

    p, q = _share(F.col("n"), F.col("total")), _share(F.col("all"), F.col("lang_total"))
    telling = (known.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
               .where("p > q").select("lang", "source", "item", _difference(F.col("p"), F.col("q")).alias("value")))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(telling, "term").where(F.col("rank") <= top))
