"""Bronze ingestion that waits for complete files.

A sender announces each file with its number of lines. Files that disagree with their
announcement are held back, and loaded once they agree. A file stream alone cannot do
this: it takes every file that it lists, and never looks at it again. So the stream is only
shown the files that may be loaded, and its checkpoint still loads each of them once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.text import path_from
from cinderlake.plans import schemas as S
from cinderlake.plans.fire_mart import gold_day_grain, register_bronze, silver_cleanse
from cinderlake.plans.generations import current
from cinderlake.plans.layout import MartLayout
from cinderlake.sources.files import day_folder_glob, table_batch_scan, tsv_stream_scan
from cinderlake.operators.transforms import file_lineage
from cinderlake.streaming.sinks import drain_available, partitioned_append_sink

MARKER = "wildfire/"


def _literal(path: str) -> str:
    """A path in which no character has a meaning for file patterns."""
    return re.sub(r"([{}\[\]*?,\\])", r"\\\1", path)


def _relative(path: Column) -> Column:
    """The path from the marker on, with escapes such as %20 resolved."""
    return path_from(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), MARKER)


def delivered_lines(spark: SparkSession, layout: MartLayout, files: list[str]) -> DataFrame:
    """Data lines of each raw file, as ingestion counts them: (file, delivered_rows)."""
    if not files:
        return spark.createDataFrame([], "file string, delivered_rows long")
    raw = (spark.read.schema(S.RAW_SCHEMA).option("sep", "\t").option("header", True).option("quote", "")
           .csv([f"{layout.raw_root.rstrip('/')}/{_literal(f)}" for f in files]))
    return raw.groupBy(_relative(F.col("_metadata.file_path")).alias("file")).agg(F.count(F.lit(1)).alias("delivered_rows"))


def judge_deliveries(spark: SparkSession, layout: MartLayout, manifest: DataFrame) -> DataFrame:
    """Every delivered file not released yet: ``(file, declared_rows, delivered_rows, status)``.

    ``status`` is ``complete``, ``short``, ``excess`` or ``unannounced``. ``manifest`` has
    ``source_file`` and ``declared_rows``, and files match on their path from
    ``wildfire/`` on. Announced files that never arrived are not listed.
    Only names of new files are brought together here; their lines are counted by Spark.
    """
    released = table_batch_scan(spark, layout.released_path, S.RELEASED_SCHEMA)
    listed = spark.read.format("binaryFile").load(day_folder_glob(layout.fires_dir)).select(path_from(F.col("path"), MARKER).alias("file"))
    new = listed.join(released, "file", "left_anti")
    lines = delivered_lines(spark, layout, [r.file for r in new.collect()])
    declared = manifest.select(path_from(F.col("source_file"), MARKER).alias("file"), F.col("declared_rows").cast("long"))
    delivered = F.coalesce("delivered_rows", F.lit(0).cast("long"))
    status = (F.when(F.col("declared_rows").isNull(), "unannounced").when(delivered < F.col("declared_rows"), "short")
              .when(delivered > F.col("declared_rows"), "excess").otherwise("complete"))
    return new.join(lines, "file", "left").join(declared, "file", "left").select(
        "file", "declared_rows", delivered.alias("delivered_rows"), status.alias("status"))


def gated_ingest(spark: SparkSession, layout: MartLayout, manifest: DataFrame, files_per_run: int = 1000,
                 timeout_s: float | None = None) -> DataFrame:
    """Append the complete files to bronze, each once, and return the files held back.

    The list of released files only spares counting them again: if a run stops before it is
    written, the next one shows the stream the same files, which it knows already.
    A mart should be gated from its first run on, for ungated runs load every file.
    """
    judged = judge_deliveries(spark, layout, manifest).checkpoint()
    complete = judged.where("status = 'complete'").select("file")
    files = sorted(r.file for r in complete.collect())
    plain = [f for f in files if _literal(f) == f]  # only these can stand together in one pattern
    patterns = [f"{{{','.join(plain[at:at + files_per_run])}}}" for at in range(0, len(plain), files_per_run)]
    for pattern in patterns + [_literal(f) for f in files if _literal(f) != f]:
        stream = file_lineage(tsv_stream_scan(spark, f"{layout.raw_root.rstrip('/')}/{pattern}", S.RAW_SCHEMA))
        drain_available(partitioned_append_sink(stream.select(*S.BRONZE_COLUMNS), layout.bronze_path, layout.bronze_checkpoint,
                                                ["ExtractionDate"]), timeout_s)
    if files:
        complete.coalesce(1).write.mode("append").parquet(layout.released_path)
        register_bronze(spark, current(spark, layout))
    return judged.where("status != 'complete'")


def gated_refresh(spark: SparkSession, layout: MartLayout, manifest: DataFrame, timeout_s: float | None = None) -> DataFrame:
    """Refresh bronze, silver and gold from complete files alone; return the files held back."""
    held = gated_ingest(spark, layout, manifest, timeout_s=timeout_s)
    silver_cleanse(spark, layout, timeout_s=timeout_s)
    gold_day_grain(spark, layout, timeout_s=timeout_s)
    return held
