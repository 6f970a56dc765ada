"""Small-file compaction of a Parquet table.

A partition should have ``ceil(rows / target_rows)`` files. It is rewritten if it has
more and that number is one, or if it has over twice as many: a large partition that
gains files with every run is thus rewritten rarely, not every time. Routine upkeep
looks only at the partitions that a run added to, and tolerates a few small files in each.
The rewrite goes through :func:`replace_partitions`, so a staged copy is kept
until the overwrite has succeeded. Rows are unchanged.

Consumers that read a compacted table incrementally see the rewritten files as
new; every writer downstream of a compacted table therefore inserts only
absent keys, so redelivered rows add nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinderlake import storage
from cinderlake.operators.joins import partition_scoped
from cinderlake.streaming.replace import replace_partitions


def file_profile(spark: SparkSession, path: str, schema: T.StructType, partition_col: str | None,
                 partitions: list | None = None) -> DataFrame:
    """Rows and files per partition (one row when unpartitioned), of all partitions or the given ones."""
    df = spark.read.schema(schema).parquet(path)
    if partition_col and partitions is not None:
        df = partition_scoped(df, partition_col, partitions)
    df = df.select(
        *( [partition_col] if partition_col else [] ), F.col("_metadata.file_path").alias("_file"))
    group = [partition_col] if partition_col else []
    return df.groupBy(*group).agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                  F.count_distinct("_file").cast("bigint").alias("files"))


def _gather(spark: SparkSession, df: DataFrame, schema: T.StructType, partition_col: str, split: dict,
            tasks: int, sort_by: list[str] | None) -> DataFrame:
    """Bring each partition into one task, or those in ``split`` into at most that many."""
    salt = F.lit(0)
    if split:
        plan = spark.createDataFrame(list(split.items()), T.StructType([
            T.StructField("_value", schema[partition_col].dataType), T.StructField("_files", T.IntegerType())]))
        df = df.join(F.broadcast(plan), F.col(partition_col).eqNullSafe(F.col("_value")), "left")
        salt = F.pmod(F.xxhash64(*schema.fieldNames()), F.coalesce("_files", F.lit(1)))
    df = df.withColumn("_salt", salt).repartition(tasks, partition_col, "_salt")
    return df.sortWithinPartitions(partition_col, *sort_by) if sort_by else df


def compact_table(spark: SparkSession, path: str, schema: T.StructType, partition_col: str | None = None,
                  target_rows: int = 1_000_000, staging_root: str | None = None,
                  sort_by: list[str] | None = None, partitions: list | None = None,
                  spare_files: int = 0) -> DataFrame:
    """Compact ``path``, or only its ``partitions``; return rows, files_before and files_after of each.

    ``spare_files`` is how many files more than the rule allows a partition may have.
    The result is a small table with one row per partition (bounded by the
    number of partitions, not by the data).
    """
    staging_root = staging_root or f"{path.rstrip('/')}_staging"
    if not storage.exists(spark, path):
        return spark.createDataFrame([], "partition_value string, rows bigint, files_before bigint, files_after bigint")
    before = file_profile(spark, path, schema, partition_col, partitions).collect()
    pv = (lambda r: r[partition_col]) if partition_col else (lambda r: None)
    wanted = {pv(r): math.ceil(r["rows"] / target_rows) for r in before}
    fragmented = {pv(r): wanted[pv(r)] for r in before
                  if r["files"] > wanted[pv(r)] * (2 if wanted[pv(r)] > 1 else 1) + spare_files}
    if fragmented:
        df, layout = spark.read.schema(schema).parquet(path), None
        if partition_col:
            df = partition_scoped(df, partition_col, list(fragmented))
            # One task writes many small partitions: a task for each would cost more than its few rows.
            rows = sum(r["rows"] for r in before if pv(r) in fragmented)
            tasks = min(sum(fragmented.values()), max(spark.sparkContext.defaultParallelism, math.ceil(rows / target_rows)))
            split = {value: files for value, files in fragmented.items() if files > 1}
            layout = lambda d: _gather(spark, d, schema, partition_col, split, tasks, sort_by)
        else:
            df = df.repartitionByRange(*fragmented.values(), *sort_by) if sort_by else df.repartition(*fragmented.values())
            if sort_by:
                df = df.sortWithinPartitions(*sort_by)
        replace_partitions(spark, df, path, staging_root, schema, partition_col, prepare=layout)
    after = {}
    if fragmented:
        after = {pv(r): int(r["files"]) for r in file_profile(spark, path, schema, partition_col, list(fragmented)).collect()}
    rows = [(None if k is None else str(k), n, f, after.get(k, f)) for k, (n, f) in
            ((pv(r), (int(r["rows"]), int(r["files"]))) for r in before)]
    return spark.createDataFrame(rows, "partition_value string, rows bigint, files_before bigint, files_after bigint")
