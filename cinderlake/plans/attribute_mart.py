"""A second mart over the same bronze table: one current attribute record per fire id.

It reads bronze with its own checkpoint, independently of the fire mart, and
cleanses its own way: ids are trimmed, codes upper-cased, numbers read
leniently, names tidied. A later extraction replaces a fire's record
(an upsert), so the table is partitioned by a hash bucket of the id and each
micro-batch rewrites only the buckets it touches, through a staged copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinderlake import storage
from cinderlake.functions.text import collapse_spaces, lenient_int, trim_ws
from cinderlake.operators.dedup import first_per_key
from cinderlake.plans import schemas as S
from cinderlake.plans.layout import MartLayout
from cinderlake.sources.files import table_batch_scan, table_stream_scan
from cinderlake.streaming.catalog import register_table
from cinderlake.streaming.replace import recover_staged, replace_partitions
from cinderlake.streaming.sinks import distinct_values, drain_available, micro_batch_sink

ATTRIBUTE_INPUT = ["FOD_ID", "NWCG_REPORTING_UNIT_ID", "STATE", "FIRE_YEAR", "DISCOVERY_DOY", "CONT_DOY",
                   "STAT_CAUSE_CODE", "FIRE_SIZE", "FIRE_SIZE_CLASS", "FIRE_NAME", "ExtractionDate"]

STORED_SCHEMA = T.StructType(S.ATTRIBUTE_SCHEMA.fields + [
    T.StructField("ExtractionDate", T.StringType(), True),
    T.StructField("bucket", T.IntegerType(), True),
])


def attribute_rows(bronze: DataFrame) -> DataFrame:
    """Cleansed attribute columns of bronze rows with a non-blank id."""
    fid = trim_ws(F.col("FOD_ID"))
    rows = bronze.select(*ATTRIBUTE_INPUT).where(F.col("FOD_ID").isNotNull() & (fid != ""))
    return rows.select(
        fid.alias("FOD_ID"),
        F.upper(trim_ws(F.col("NWCG_REPORTING_UNIT_ID"))).alias("unit_id"),
        F.upper(trim_ws(F.col("STATE"))).alias("state"),
        lenient_int(F.col("FIRE_YEAR")).alias("fire_year"),
        lenient_int(F.col("DISCOVERY_DOY")).alias("discovery_doy"),
        lenient_int(F.col("CONT_DOY")).alias("cont_doy"),
        lenient_int(F.col("STAT_CAUSE_CODE")).alias("cause_code"),
        trim_ws(F.col("FIRE_SIZE")).try_cast("double").alias("fire_size"),
        F.upper(trim_ws(F.col("FIRE_SIZE_CLASS"))).alias("size_class"),
        collapse_spaces(F.col("FIRE_NAME")).alias("fire_name"),
        "ExtractionDate")


def latest_records(rows: DataFrame) -> DataFrame:
    """One row per id: latest ExtractionDate, then largest cont_doy, then largest size."""
    return first_per_key(rows, ["FOD_ID"], ["ExtractionDate", "cont_doy", "fire_size"], descending=True)


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("FOD_ID"), F.lit(buckets)).cast("int"))


def upsert_batch(spark: SparkSession, batch: DataFrame, layout: MartLayout, buckets: int) -> None:
    """Merge a batch into the attribute table; replaying it changes nothing."""
    incoming = with_bucket(latest_records(attribute_rows(batch)), buckets).persist()
    try:
        touched = distinct_values(incoming, "bucket")
        if not touched:
            return
        recover_staged(spark, layout.attributes_path, layout.attributes_staging, STORED_SCHEMA, "bucket")
        current = table_batch_scan(spark, layout.attributes_path, STORED_SCHEMA).where(F.col("bucket").isin(touched))
        merged = first_per_key(current.unionByName(incoming).drop("bucket"), ["FOD_ID"],
                               ["ExtractionDate", "cont_doy", "fire_size"], descending=True)
        replace_partitions(spark, with_bucket(merged, buckets), layout.attributes_path, layout.attributes_staging,
                           STORED_SCHEMA, "bucket", prepare=lambda d: d.repartitionByRange("bucket", "FOD_ID"))
    finally:
        incoming.unpersist()


def attribute_mart_cleanse(spark: SparkSession, layout: MartLayout, buckets: int = 16,
                           timeout_s: float | None = None) -> None:
    """Upsert the bronze rows added since the last run into the attribute table."""
    stream = table_stream_scan(spark, layout.bronze_path, S.BRONZE_SCHEMA).select(*ATTRIBUTE_INPUT)

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, layout, buckets)

    drain_available(micro_batch_sink(stream, process, layout.attributes_checkpoint), timeout_s)
    if storage.exists(spark, layout.attributes_path):
        register_table(spark, layout.attribute_db, "fires", layout.attributes_path, STORED_SCHEMA, "bucket")


def read_attributes(spark: SparkSession, layout: MartLayout) -> DataFrame:
    return table_batch_scan(spark, layout.attributes_path, STORED_SCHEMA).select(*S.ATTRIBUTE_COLUMNS)
