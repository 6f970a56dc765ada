"""Exact medians of large groups.

A median needs its group in order, which no single task should have to hold. Values
are counted first, then counted again in coarse bins. The bins tell which of them holds the
middle, and only the values of that bin are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def median_of_counts(counts: DataFrame, key: str, value: str, count: str = "n", width: float = 1.0) -> DataFrame:
    """``counts(key, value, count)``, each value of a key once -> ``(key, n, median)``.

    The median of an even number of values is the mean of the middle two. A window over a
    key's bins holds as many rows as its range of values is wide, whatever its number of rows.
    """
    binned = counts.select(key, F.col(value).alias("_v"), F.col(count).alias("_n"), F.floor(F.col(value) / width).alias("_bin"))
    upto = F.sum("_n").over(Window.partitionBy(key).orderBy("_bin"))
    bins = (binned.groupBy(key, "_bin").agg(F.sum("_n").alias("_n")).withColumn("_upto", upto)
            .withColumn("n", F.sum("_n").over(Window.partitionBy(key))))
    low, high = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")  # ranks of the middle two, the same one if n is odd
    middle = bins.where((F.col("_upto") >= low) & (F.col("_upto") - F.col("_n") < high)).select(
        key, "_bin", "n", (F.col("_upto") - F.col("_n")).alias("_before"))
    place = F.col("_before") + F.sum("_n").over(Window.partitionBy(key, "_bin").orderBy("_v"))
    ranked = binned.join(middle, [key, "_bin"]).withColumn("_last", place)

    def at(rank):
        return F.max(F.when((F.col("_last") >= rank) & (F.col("_last") - F.col("_n") < rank), F.col("_v")))

    return ranked.groupBy(key, "n").agg(at(low).alias("_low"), at(high).alias("_high")).select(
        key, "n", ((F.col("_low") + F.col("_high")) / 2).alias("median"))
