"""Row-wise projections and filters of the mart pipelines."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.functions.dates import days_in_interval
from cinderlake.functions.text import lenient_cast, path_part


def file_lineage(df: DataFrame, source_col: str = "FileSource", day_col: str | None = "ExtractionDate",
                 day_index: int = 2) -> DataFrame:
    """Add each row's source file URI and the day folder ``day_index`` levels above the file."""
    out = df.withColumn(source_col, F.col("_metadata.file_path"))
    if day_col:
        out = out.withColumn(day_col, path_part(F.col(source_col), day_index))
    return out


def required_fields(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is neither NULL nor '' (no trimming)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    return df.where(cond)


def typed_projection(df: DataFrame, types: Mapping[str, str | None]) -> DataFrame:
    """Select the listed columns in order, casting leniently where a type is given."""
    return df.select(*[(lenient_cast(F.col(c), t) if t else F.col(c)).alias(c) for c, t in types.items()])


def rename_projection(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Select ``old`` columns in the mapping's order under their ``new`` names."""
    return df.select(*[F.col(old).alias(new) for old, new in names.items()])


def explode_days(df: DataFrame, start: str, end: str, out: str) -> DataFrame:
    """One row per day from ``start`` to ``end``; a reversed interval keeps one row with NULL."""
    return df.withColumn(out, F.explode_outer(days_in_interval(F.col(start), F.col(end), on_error="null")))
