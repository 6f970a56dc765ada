"""Joins of the incremental writers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: str, right: str, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def null_safe_anti_join(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` with no ``target`` row equal on ``keys``, NULL equal to NULL.

    Null-safe equality still plans as an equi-join (hash or sort-merge), never a
    nested loop. Only the key columns of the target are read.
    """
    t = target.select(*keys).alias("_t")
    b = batch.alias("_b")
    return b.join(t, null_safe_condition("_b", "_t", keys), "left_anti").select(*[F.col(f"_b.{c}") for c in batch.columns])


def partition_scoped(target: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Restrict a table to the partitions holding ``values`` (a literal list, so it prunes).

    Dates are listed in one SQL expression: as single literals, ten thousand of them take half a minute to pass to Spark.
    """
    vals = [v for v in values if v is not None]
    if vals and all(type(v) is dt.date for v in vals):
        cond = F.expr(f"`{col}` IN ({', '.join(f"DATE'{v.isoformat()}'" for v in vals)})")
    else:
        cond = F.col(col).isin(vals) if vals else F.lit(False)
    if len(vals) != len(values):
        cond = cond | F.col(col).isNull()
    return target.where(cond)


def range_scoped(target: DataFrame, col: str, values: Sequence, most_ranges: int = 50) -> DataFrame:
    """Restrict a table to ranges that cover all ``values``, cut at the widest gaps between them.

    Unlike a long list, ranges reach the Parquet reader, which then skips the row groups
    of a table laid out by ``col``. Rows between the values may stay.
    """
    vals = sorted(v for v in values if v is not None)
    gaps = sorted(range(1, len(vals)), key=lambda i: vals[i] - vals[i - 1], reverse=True)[:most_ranges - 1]
    cond = F.col(col).isNull() if len(vals) != len(values) else F.lit(False)
    starts = [0, *sorted(gaps)] if vals else []
    for start, end in zip(starts, [*starts[1:], len(vals)]):
        cond = cond | F.col(col).between(vals[start], vals[end - 1])
    return target.where(cond)
