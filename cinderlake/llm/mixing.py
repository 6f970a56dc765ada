"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: its target amount of text over the amount it
has. A document's number of copies is drawn from a Poisson distribution with that
mean, by inverting the distribution at a uniform number hashed from the seed and the
document's id. Reruns therefore choose the same copies. The copies are then dealt and
sorted by another hash, which shuffles them globally in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rates above this are drawn as a sum of several Poisson numbers, so that exp(-rate) stays exact.
_LARGEST_DRAW = 200


def _uniform(*parts: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0) -> DataFrame:
    """``(source, size, draws, cumulative)`` for each source of ``docs(source, text)``.

    ``weights(source, weight)`` holds the target shares, in any unit; a source that it
    lacks gets none. Without it, a source's share follows the square root of its size.
    ``epochs`` is the size of the mixture over the size of ``docs``. ``cumulative`` is the
    Poisson distribution function at 0, 1, 2 and so on, for each of ``draws`` draws.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit("")))).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.sqrt("size"))
    else:
        given = weights.groupBy(F.col("source").alias("_source")).agg(F.max("weight").cast("double").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").select("source", "size", "weight")
    sizes = sizes.checkpoint()
    all_size = sizes.agg(F.sum("size")).scalar()
    all_weight = sizes.agg(F.sum(F.when(F.col("size") > 0, F.col("weight")))).scalar()
    rate = F.lit(epochs) * F.col("all_size") * F.coalesce("weight", F.lit(0.0)) / (F.col("all_weight") * F.col("size"))
    rated = sizes.withColumns({"all_size": all_size, "all_weight": all_weight}).select(
        "source", "size", F.when((F.col("size") > 0) & (F.col("all_weight") > 0), rate).otherwise(0.0).alias("rate"))
    rated = rated.withColumn("draws", F.greatest(F.ceil(F.col("rate") / _LARGEST_DRAW), F.lit(1)).cast("int"))
    mean = F.col("rate") / F.col("draws")
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")  # beyond it lies less than a double can tell from 1
    chance = F.aggregate(
        F.sequence(F.lit(1), last), F.array(F.exp(-mean)),
        lambda done, k: F.concat(done, F.array(F.element_at(done, -1) * mean / k)))
    total = F.aggregate(F.col("chance"), F.array(F.lit(0.0)), lambda done, p: F.concat(done, F.array(F.element_at(done, -1) + p)))
    return rated.withColumn("chance", chance).select(
        "source", "size", "rate", "draws", F.slice(total, 2, F.size(total) - 1).alias("cumulative"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = 0,
                copy_column: str | None = "copy_number", most_broadcast: int = 100_000) -> DataFrame:
    """``docs(doc_id, source, text, ...)`` in globally shuffled order, each row as often as drawn.

    All columns are kept, and ``copy_column`` numbers a row's copies from 1, in place of a
    column of that name; None leaves it out. See ``repetition_rates`` for the targets.
    Null is a source of its own. Sources without any text are left out. Rows that
    share a ``doc_id`` are drawn alike.
    """
    rates = repetition_rates(docs, weights, epochs).select(F.col("source").alias("_source"), "draws", "cumulative").checkpoint()
    if rates.count() <= most_broadcast:
        rates = F.broadcast(rates)
    rows = docs.select(F.struct("*").alias("row")).join(rates, F.col("row.source").eqNullSafe(F.col("_source")))
    place = lambda draw: _uniform(F.lit(seed), F.col("row.doc_id"), draw)
    copies = F.aggregate(
        F.transform(F.sequence(F.lit(1), F.col("draws")), lambda d: F.aggregate(
            F.transform(F.array(place(d)), lambda u: F.size(F.filter("cumulative", lambda c: c < u))), F.lit(0), lambda a, n: a + n)),
        F.lit(0), lambda a, n: a + n)
    numbered = (rows.withColumn("copies", copies).where("copies > 0")
                .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    order = F.xxhash64(F.lit(seed), F.lit("order"), F.col("row.doc_id"), F.col("copy"))
    shuffled = numbered.withColumn("order", order).repartition(F.col("order")).sortWithinPartitions("order", "copy")
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c != copy_column]
    return shuffled.select(*kept, *([F.col("copy").alias(copy_column)] if copy_column else []))
