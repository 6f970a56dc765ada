"""The history of each fire's attributes: which values held between which extraction days.

Reports made on an earlier day can be reproduced from it. Days may be loaded in any
order, and more than once. For that, a version keeps the days that delivered it: a day
that arrives late may fall inside a version and split it, which needs to know what the
later days said. A batch only rewrites the hash buckets of the fires it touches.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinderlake import storage
from cinderlake.operators.dedup import first_per_key
from cinderlake.plans import schemas as S
from cinderlake.plans.attribute_mart import ATTRIBUTE_INPUT, attribute_rows
from cinderlake.plans.layout import MartLayout
from cinderlake.sources.files import table_batch_scan, table_stream_scan
from cinderlake.streaming.catalog import register_table
from cinderlake.streaming.replace import recover_staged, replace_partitions
from cinderlake.streaming.sinks import distinct_values, drain_available, micro_batch_sink

ATTRIBUTES = [c for c in S.ATTRIBUTE_COLUMNS if c != "FOD_ID"]
#: Among the rows of one day, the greatest in this order counts.
STATE_ORDER = ["cont_doy", "fire_size", "unit_id", "state", "fire_year", "discovery_doy", "cause_code", "size_class", "fire_name"]

HISTORY_COLUMNS = ["FOD_ID", "version", "valid_from", "valid_to", *ATTRIBUTES]
STORED_SCHEMA = T.StructType([
    T.StructField("FOD_ID", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("valid_from", T.StringType()), T.StructField("valid_to", T.StringType()),
    *[S.ATTRIBUTE_SCHEMA[c] for c in ATTRIBUTES],
    T.StructField("delivered_on", T.ArrayType(T.StringType())),
    T.StructField("buckets", T.IntegerType()), T.StructField("bucket", T.IntegerType()),
])


def daily_states(rows: DataFrame) -> DataFrame:
    """One state per fire and extraction day, from cleansed attribute rows."""
    return first_per_key(rows.select("FOD_ID", "ExtractionDate", *ATTRIBUTES), ["FOD_ID", "ExtractionDate"], STATE_ORDER, descending=True)


def versions(states: DataFrame) -> DataFrame:
    """Versions from daily states: consecutive days with equal attributes (NULL equal to NULL) are one.

    A fire has one state per day, so no fire gathers many rows in a task.
    """
    by_day = Window.partitionBy("FOD_ID").orderBy("ExtractionDate")
    now = F.struct(*ATTRIBUTES)
    numbered = states.withColumn("_new", (~now.eqNullSafe(F.lag(now).over(by_day))).cast("int")).withColumn(
        "version", F.sum("_new").over(by_day).cast("int"))
    found = numbered.groupBy("FOD_ID", "version").agg(
        F.min("ExtractionDate").alias("valid_from"), F.min(now).alias("_now"),
        F.array_sort(F.collect_list("ExtractionDate")).alias("delivered_on"))
    until = F.lead("valid_from").over(Window.partitionBy("FOD_ID").orderBy("version"))
    return found.select("FOD_ID", "version", "valid_from", until.alias("valid_to"), "_now.*", "delivered_on")


def delivered_states(history: DataFrame) -> DataFrame:
    """The daily states that a history was made of."""
    return history.select("FOD_ID", F.explode("delivered_on").alias("ExtractionDate"), *ATTRIBUTES)


def merge_batch(spark: SparkSession, batch: DataFrame, layout: MartLayout, fires_per_bucket: int) -> None:
    """Merge a batch of bronze rows into the history; replaying it changes nothing."""
    path, staging = layout.history_path, layout.history_staging
    incoming = daily_states(attribute_rows(batch)).persist()
    try:
        if incoming.isEmpty():
            return
        recover_staged(spark, path, staging, STORED_SCHEMA, "bucket")
        if storage.exists(spark, path):
            buckets = spark.read.schema(STORED_SCHEMA).parquet(path).select("buckets").first()[0]
        else:  # the first batch holds all that is available, so the table's size is known from it
            buckets = max(16, math.ceil(incoming.count() / fires_per_bucket))
        bucket = F.pmod(F.xxhash64("FOD_ID"), F.lit(buckets)).cast("int")
        touched = distinct_values(incoming.select(bucket.alias("bucket")), "bucket")
        stored = table_batch_scan(spark, path, STORED_SCHEMA).where(F.col("bucket").isin(touched))
        merged = versions(daily_states(delivered_states(stored).unionByName(incoming)))
        merged = merged.withColumn("buckets", F.lit(buckets)).withColumn("bucket", bucket)
        replace_partitions(spark, merged, path, staging, STORED_SCHEMA, "bucket", prepare=lambda d: d.repartitionByRange("bucket", "FOD_ID"))
    finally:
        incoming.unpersist()


def fire_attribute_history(spark: SparkSession, layout: MartLayout, fires_per_bucket: int = 1_000_000,
                           timeout_s: float | None = None) -> None:
    """Merge the bronze rows added since the last run into the history."""
    stream = table_stream_scan(spark, layout.bronze_path, S.BRONZE_SCHEMA).select(*ATTRIBUTE_INPUT)

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, layout, fires_per_bucket)

    drain_available(micro_batch_sink(stream, process, layout.history_checkpoint), timeout_s)
    if storage.exists(spark, layout.history_path):
        register_table(spark, layout.attribute_db, "fire_history", layout.history_path, STORED_SCHEMA, "bucket")


def read_history(spark: SparkSession, layout: MartLayout) -> DataFrame:
    return table_batch_scan(spark, layout.history_path, STORED_SCHEMA).select(*HISTORY_COLUMNS)


def attributes_as_of(history: DataFrame, day: str) -> DataFrame:
    """The attributes of every fire as a report of that extraction day showed them."""
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    return history.where(valid).select(*S.ATTRIBUTE_COLUMNS)
