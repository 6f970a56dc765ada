"""A day-grain archive that follows corrections: one current record per fire, one row per day it burnt.

The mart's gold table keeps every record it ever saw, so a corrected fire is there in both
forms. Here a correction replaces the fire's old days. A batch rewrites the hash buckets of
the fires that it brings something new about, and no others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinderlake import storage
from cinderlake.functions.text import trim_ws
from cinderlake.operators.dedup import first_per_key
from cinderlake.operators.transforms import explode_days
from cinderlake.plans import schemas as S
from cinderlake.plans.fire_mart import loadable_rows, silver_candidates
from cinderlake.plans.layout import MartLayout
from cinderlake.sources.files import table_batch_scan, table_stream_scan
from cinderlake.streaming.catalog import register_table
from cinderlake.streaming.replace import recover_staged, replace_partitions
from cinderlake.streaming.sinks import distinct_values, drain_available, micro_batch_sink

#: Of a fire's records, the greatest in this order is the current one.
RECORD_ORDER = ["ExtractionDate", "ContDate", "DiscoveryDate", "Latitude", "Longitude"]
RECORD = ["FireID", *RECORD_ORDER]

STORED_SCHEMA = T.StructType(S.GOLD_SCHEMA.fields + [
    T.StructField("ExtractionDate", T.StringType()), T.StructField("buckets", T.IntegerType()), T.StructField("bucket", T.IntegerType())])


def current_records(records: DataFrame) -> DataFrame:
    return first_per_key(records.select(*RECORD), ["FireID"], RECORD_ORDER, descending=True)


def fire_records(bronze: DataFrame) -> DataFrame:
    """Typed records of the bronze rows that silver would load and that name a fire, ids trimmed."""
    rows = silver_candidates(loadable_rows(bronze)).withColumn("FireID", trim_ws("FOD_ID"))
    return rows.where("FireID != ''").select(*RECORD)


def stored_records(days: DataFrame) -> DataFrame:
    """The records behind stored day rows: each fire has exactly one first day, or a row without a day."""
    return days.where("Date IS NULL OR Date = DiscoveryDate").select(*RECORD)


def merge_batch(spark: SparkSession, batch: DataFrame, layout: MartLayout, fires_per_bucket: int) -> None:
    """Bring the archive up to date with a batch of bronze rows; replaying it writes nothing."""
    path, staging = layout.archive_path, layout.archive_staging
    incoming = current_records(fire_records(batch)).persist()
    try:
        if incoming.isEmpty():
            return
        recover_staged(spark, path, staging, STORED_SCHEMA, "bucket")
        if storage.exists(spark, path):
            buckets = spark.read.schema(STORED_SCHEMA).parquet(path).select("buckets").first()[0]
        else:  # the first batch holds all that is available, so the table's size is known from it
            buckets = max(16, math.ceil(incoming.count() / fires_per_bucket))
        bucket = F.pmod(F.xxhash64("FireID"), F.lit(buckets)).cast("int")
        stored = table_batch_scan(spark, path, STORED_SCHEMA)
        state = F.struct(*RECORD_ORDER)
        held = stored_records(stored).select("FireID", state.alias("held"))
        newer = incoming.join(held, "FireID", "left").where(F.col("held").isNull() | (state > F.col("held")))
        touched = distinct_values(newer.select(bucket.alias("bucket")), "bucket")
        if not touched:
            return
        kept = stored_records(stored.where(F.col("bucket").isin(touched)))
        records = current_records(kept.unionByName(incoming.where(bucket.isin(touched))))
        days = explode_days(records, "DiscoveryDate", "ContDate", "Date").withColumn("buckets", F.lit(buckets)).withColumn("bucket", bucket)
        replace_partitions(spark, days, path, staging, STORED_SCHEMA, "bucket", prepare=lambda d: d.repartitionByRange("bucket", "FireID"))
    finally:
        incoming.unpersist()


def update_fire_archive(spark: SparkSession, layout: MartLayout, fires_per_bucket: int = 250_000, timeout_s: float | None = None) -> None:
    """Bring the archive up to date with the bronze rows added since the last run.

    Deliveries may come in any order. A fire's record is that of its latest extraction day; a
    fire contained before its discovery has one row without a day.
    """
    stream = table_stream_scan(spark, layout.bronze_path, S.BRONZE_SCHEMA).select(*S.SILVER_INPUT)

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, layout, fires_per_bucket)

    drain_available(micro_batch_sink(stream, process, layout.archive_checkpoint), timeout_s)
    if storage.exists(spark, layout.archive_path):
        register_table(spark, layout.gold_db, "current_fireday", layout.archive_path, STORED_SCHEMA, "bucket")


def read_fire_archive(spark: SparkSession, layout: MartLayout) -> DataFrame:
    return table_batch_scan(spark, layout.archive_path, STORED_SCHEMA).select("FireID", "DiscoveryDate", "ContDate", "Date", "Latitude", "Longitude")
