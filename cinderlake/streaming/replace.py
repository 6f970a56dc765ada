"""Replace whole partitions of a Parquet table, safely against crashes.

The new rows are first written to a staging folder, as a few plain files whatever the
number of partitions; Spark writes a ``_SUCCESS`` marker when that job commits. Only then are the table's matching
partitions overwritten (dynamic partition overwrite) from the staged copy, and
an ``_APPLIED`` marker is added. A crash during the overwrite leaves a staged
copy with ``_SUCCESS`` but no ``_APPLIED``; :func:`recover_staged` re-applies
it before the next write, so no partition is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinderlake import storage


def _apply(spark: SparkSession, staged: str, path: str, schema: T.StructType, partition_col: str | None,
           prepare=None) -> None:
    df = spark.read.schema(schema).parquet(staged).select(*schema.fieldNames())
    if prepare is not None:
        df = prepare(df).select(*schema.fieldNames())
    elif partition_col:
        df = df.repartition(partition_col)
    w = df.write.mode("overwrite")
    if partition_col:
        w = w.options(**storage.MANY_FILES).option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
    w.parquet(path)
    storage.touch(spark, f"{staged}/_APPLIED")


def recover_staged(spark: SparkSession, path: str, staging_root: str, schema: T.StructType,
                   partition_col: str | None) -> int:
    """Re-apply staged replacements that committed but were never applied; return how many."""
    n = 0
    for d in storage.list_dirs(spark, staging_root):
        if storage.exists(spark, f"{d}/_SUCCESS") and not storage.exists(spark, f"{d}/_APPLIED"):
            _apply(spark, d, path, schema, partition_col)
            n += 1
    return n


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, staging_root: str,
                       schema: T.StructType, partition_col: str | None = None,
                       prepare=None) -> None:
    """Overwrite the partitions ``df`` holds (or, unpartitioned, the whole table) with ``df``.

    ``prepare`` may reshape the rows (repartition, sort) before the partitions are
    written; otherwise each partition gets one file.
    """
    recover_staged(spark, path, staging_root, schema, partition_col)
    staged = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    df.select(*schema.fieldNames()).write.mode("errorifexists").parquet(staged)
    _apply(spark, staged, path, schema, partition_col, prepare)
    storage.delete_tree(spark, staged)
