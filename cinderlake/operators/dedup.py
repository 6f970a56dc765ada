"""Top-1 per key.

``first_per_key`` is the scalable form: a grouped ``min``/``max`` over a struct
that leads with the ordering columns. It aggregates partially on the map side,
so a key holding a large share of the rows is reduced before the shuffle,
unlike a window that sends all of a key's rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                  descending: bool = False) -> DataFrame:
    """One row per distinct ``keys`` (NULL equal to NULL): the row first in ``order_by``.

    All ordering columns run in the same direction; NULL sorts lowest, so
    ``descending=True`` prefers non-NULL values. Remaining ties are broken by
    the other columns, so the result is deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    order_exprs = [F.col(o) if isinstance(o, str) else o for o in order_by]
    fields = [e.alias(f"_o{i}") for i, e in enumerate(order_exprs)] + [F.col(c).alias(c) for c in others]
    agg = F.max if descending else F.min
    best = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)


def row_number_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                       out: str = "rn") -> DataFrame:
    """Number the rows of each key in ``order_by`` order (a ranking window)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(out, F.row_number().over(w))


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Top-1 per key with arbitrary (mixed-direction) ordering, via a ranking window.

    Spark plans this with a partial ``WindowGroupLimit`` before the shuffle.
    Prefer :func:`first_per_key` when all orderings share a direction.
    """
    return row_number_per_key(df, keys, order_by, "_rn").where(F.col("_rn") == 1).drop("_rn")
