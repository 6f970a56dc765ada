"""Streaming sinks and the insert-only merge.

Without a transactional table format, the merge is an anti-join and an append:
a replayed batch inserts only what is still missing, which also repairs a
partly committed append. This assumes one writer per table; readers get no
snapshot isolation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cinderlake import storage
from cinderlake.operators.joins import null_safe_anti_join, partition_scoped, range_scoped


def partitioned_append_sink(stream: DataFrame, path: str, checkpoint: str,
                            partition_by: Sequence[str] = (), query_name: str | None = None) -> DataStreamWriter:
    """Exactly-once Parquet append through the file sink, which keeps its own commit log."""
    w = (stream.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    return w


def micro_batch_sink(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                     query_name: str | None = None) -> DataStreamWriter:
    """Run a batch-only transform and write on each micro-batch."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
    if query_name:
        w = w.queryName(query_name)
    return w


def drain_available(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available, then stop (``availableNow`` trigger).

    Raises when the query fails, or when it has not finished within
    ``timeout_s`` seconds (the query is stopped first).
    """
    q = writer.trigger(availableNow=True).start()
    finished = q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    if timeout_s and not finished:
        q.stop()
        raise TimeoutError(f"streaming query did not drain within {timeout_s}s")
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def table_exists(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, path)


def distinct_values(df: DataFrame, col: str) -> list:
    """Distinct values of a low-cardinality column (a partition column), collected."""
    return [r[0] for r in df.select(col).distinct().collect()]


def spread_by_partition(df: DataFrame, partition_col: str, spread_cols: Sequence[str] = (),
                        rows_per_task: int = 2_000_000) -> DataFrame:
    """Lay out rows for a partitioned write: contiguous partition ranges per task.

    Range partitioning on the partition column, then ``spread_cols``, gives
    each task a run of partitions, so files number about partitions plus tasks
    rather than partitions times tasks; a partition with many rows is split
    across tasks on ``spread_cols``. The task count grows with the rows
    (``rows_per_task``) and never drops below the cluster's parallelism.
    """
    spark = df.sparkSession
    rows = df.count()
    n = max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))
    return df.repartitionByRange(n, partition_col, *spread_cols)


def absent_rows(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str], schema: T.StructType,
                partition_col: str | None = None, cluster_col: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose key the table at ``path`` lacks.

    The table is read only in the partitions that the batch touches, or else in the ranges of
    ``cluster_col`` that it touches.
    """
    if table_exists(spark, path):
        target = spark.read.schema(schema).parquet(path)
        if partition_col:
            target = partition_scoped(target, partition_col, distinct_values(batch, partition_col))
        elif cluster_col:
            target = range_scoped(target, cluster_col, distinct_values(batch, cluster_col))
        batch = null_safe_anti_join(batch, target, keys)
    return batch.select(*schema.fieldNames())


def insert_if_absent(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                     schema: T.StructType, partition_col: str | None = None,
                     cluster_col: str | None = None, spread_cols: Sequence[str] = ()) -> list:
    """Append the rows of ``batch`` whose key is not in the table at ``path``; return the partitions that grew.

    A table is either partitioned by ``partition_col`` or, with few large files, laid out in
    the order of ``cluster_col``; both keep the search for existing keys small. Writes go
    through :func:`spread_by_partition`. The new rows are worked out once and kept for it.
    """
    layout_col = partition_col or cluster_col
    new_rows = absent_rows(spark, batch, path, keys, schema, partition_col, cluster_col).persist()
    try:
        if new_rows.isEmpty() and table_exists(spark, path):
            return []
        # asked before the write: Spark works cached rows out anew once the path they were compared with changes
        grown = distinct_values(new_rows, partition_col) if partition_col else []
        writer = spread_by_partition(new_rows, layout_col, spread_cols) if layout_col else new_rows
        if cluster_col:
            writer = writer.sortWithinPartitions(cluster_col)
        # Task outputs are moved into place at task commit, so job commit does not
        # rename every file of a many-partition append serially. A failed append
        # may leave some committed files; the next run of the same batch sees
        # their keys and inserts only the rest.
        out = writer.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        if partition_col:
            out = out.options(**storage.MANY_FILES).partitionBy(partition_col)
        out.parquet(path)
        return grown
    finally:
        new_rows.unpersist()


def with_batch_id(df: DataFrame, batch_id: int, col: str = "batch_id") -> DataFrame:
    return df.withColumn(col, F.lit(int(batch_id)).cast("bigint"))
