"""Bounded samples of labelled rows, from which classifiers learn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """``rows`` that have text and label; if there are over ``most`` keys, those with the smallest hashes.

    Keys are chosen before any text is read, so only chosen texts move.
    """
    known = rows.where(F.col(label).isNotNull() & F.col("text").isNotNull() & F.col(key).isNotNull())
    chosen = known.select(key).distinct().orderBy(F.xxhash64(key), key).limit(most)
    return known.join(F.broadcast(chosen), key, "left_semi")
