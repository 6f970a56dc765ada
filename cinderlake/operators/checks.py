"""Data-quality checks. Each returns one row of counts and a ``passed`` flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join two one-row aggregates into one row."""
    return a.withColumn("_one", F.lit(1)).join(b.withColumn("_one", F.lit(1)), "_one").drop("_one")


def check_row_count(df: DataFrame, expected: DataFrame | int, expected_name: str = "raw_rows",
                    actual_name: str = "bronze_rows") -> DataFrame:
    """``actual`` rows against an expected count (a number or another table's rows)."""
    actual = df.agg(F.count(F.lit(1)).cast("bigint").alias(actual_name))
    if isinstance(expected, int):
        exp = actual.sparkSession.range(1).select(F.lit(expected).cast("bigint").alias(expected_name))
    else:
        exp = expected.agg(F.count(F.lit(1)).cast("bigint").alias(expected_name))
    return _side_by_side(exp, actual).select(expected_name, actual_name,
                                        (F.col(expected_name) == F.col(actual_name)).alias("passed"))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows against distinct whole rows and distinct keys; NULL counts as a value.

    Distinct counts are taken over structs, which keeps rows holding NULLs.
    """
    cols = df.columns
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(F.struct(*cols)).cast("bigint").alias("distinct_rows"),
        F.count_distinct(F.struct(*keys)).cast("bigint").alias("distinct_keys"),
    ).select("rows", "distinct_rows", "distinct_keys",
             (F.col("rows") == F.col("distinct_rows")).alias("passed"),
             (F.col("rows") == F.col("distinct_keys")).alias("keys_unique"))


def check_not_null(df: DataFrame, col: str, out: str) -> DataFrame:
    """All rows against rows where ``col`` is set."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.count(F.col(col)).cast("bigint").alias(out)).select(
        "rows", out, (F.col("rows") == F.col(out)).alias("passed"))


def check_grain(parent: DataFrame, child: DataFrame, exploded_col: str,
                parent_name: str = "silver_rows", child_name: str = "gold_records") -> DataFrame:
    """Parent rows against the child's distinct rows once the exploded column is dropped."""
    p = parent.agg(F.count(F.lit(1)).cast("bigint").alias(parent_name))
    c_cols = [c for c in child.columns if c != exploded_col]
    c = child.agg(F.count_distinct(F.struct(*c_cols)).cast("bigint").alias(child_name))
    return _side_by_side(p, c).select(parent_name, child_name, (F.col(parent_name) == F.col(child_name)).alias("passed"))
