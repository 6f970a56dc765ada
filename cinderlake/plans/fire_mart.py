"""The fire mart: bronze ingestion, silver cleansing and the gold day grain.

* **bronze** — lossless, append-only copy of every raw line, partitioned by
  extraction day, with its source file.
* **silver** — one typed record per distinct (DiscoveryDate, ContDate,
  LATITUDE, LONGITUDE), partitioned by DiscoveryDate. A key is inserted once:
  the first extraction delivering it wins, however late it arrives.
* **gold** — one row per silver record and day of its interval.

Each job reads its input incrementally with its own checkpoint and stops once
everything available is processed, so a rerun with no new input adds nothing.

Silver and gold can be rebuilt from bronze as a whole, also with other options or without a
faulty delivery. Readers and later runs then switch to the new tables at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinderlake import storage
from cinderlake.functions.dates import is_valid_day
from cinderlake.functions.text import lenient_int, trim_ws, work_out_once
from cinderlake.operators.dedup import first_per_key
from cinderlake.operators.transforms import explode_days, file_lineage, rename_projection, required_fields
from cinderlake.plans import schemas as S
from cinderlake.plans.field_repair import REPAIR_INPUT, parse_repaired
from cinderlake.plans.generations import current, following, publish
from cinderlake.plans.layout import MartLayout
from cinderlake.sources.files import day_folder_glob, table_batch_scan, table_stream_scan, tsv_stream_scan
from cinderlake.streaming.catalog import register_table
from cinderlake.streaming.compaction import compact_table
from cinderlake.streaming.replace import recover_staged
from cinderlake.streaming.sinks import (
    drain_available,
    insert_if_absent,
    micro_batch_sink,
    partitioned_append_sink,
    spread_by_partition,
)


# ---------------------------------------------------------------- bronze

def bronze_stream(spark: SparkSession, layout: MartLayout, previous_days: int | None = None,
                  as_of: str | None = None, schema=S.RAW_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines with lineage: the raw fields, then ExtractionDate and FileSource."""
    path = day_folder_glob(layout.fires_dir, previous_days, as_of)
    raw = tsv_stream_scan(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return file_lineage(raw).select(*schema.fieldNames(), *S.LINEAGE_FIELDS)


def bronze_ingest(spark: SparkSession, layout: MartLayout, previous_days: int | None = None,
                  as_of: str | None = None, timeout_s: float | None = None) -> None:
    """Append every unseen raw file to bronze, partitioned by ExtractionDate, and register it.

    ``previous_days``/``as_of`` restrict the listing to a look-back window of
    day folders; the checkpoint is shared with unrestricted runs, so a later
    full run adds exactly the other folders.
    """
    stream = bronze_stream(spark, layout, previous_days, as_of)
    drain_available(partitioned_append_sink(stream, layout.bronze_path, layout.bronze_checkpoint,
                                            ["ExtractionDate"]), timeout_s)
    register_bronze(spark, current(spark, layout))


def register_bronze(spark: SparkSession, layout: MartLayout) -> None:
    """Name bronze ``fires``. Once files were withdrawn, that is a view without their rows, over ``fires_loaded``."""
    withdrawn = storage.exists(spark, layout.withdrawn_path)
    name = f"`{layout.bronze_db}`.fires"
    if withdrawn and spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")  # an external table: only the name goes
    register_table(spark, layout.bronze_db, "fires_loaded" if withdrawn else "fires", layout.bronze_path, S.BRONZE_SCHEMA, "ExtractionDate")
    if withdrawn:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT l.* FROM `{layout.bronze_db}`.fires_loaded l "
                  f"LEFT ANTI JOIN parquet.`{layout.withdrawn_path}` w ON l.FileSource = w.FileSource")


def without_withdrawn(spark: SparkSession, bronze: DataFrame, layout: MartLayout) -> DataFrame:
    """Bronze rows whose raw file was not withdrawn as of the layout's generation."""
    if not storage.exists(spark, layout.withdrawn_path):
        return bronze
    return bronze.join(spark.read.schema("FileSource string").parquet(layout.withdrawn_path), "FileSource", "left_anti").select(*bronze.columns)


def read_bronze(spark: SparkSession, layout: MartLayout) -> DataFrame:
    return without_withdrawn(spark, table_batch_scan(spark, layout.bronze_path, S.BRONZE_SCHEMA), current(spark, layout))


# ---------------------------------------------------------------- silver

# Small files that an event date may gather before a run merges them: late rows reach many dates, a few at a time.
UPKEEP_SPARE_FILES = 8


def parse_fire_dates(df: DataFrame, rollover: bool = False) -> DataFrame:
    """Add DiscoveryDate, ContDate and a quarantine ``reason`` to raw fire rows.

    Year and day numbers are read leniently ('2005.0' is 2005). ``reason`` is
    'year', 'discovery_day' or 'containment_day' when the row cannot form valid
    dates, else NULL. A blank CONT_DOY means contained on the discovery day. With
    ``rollover``, a containment day before the discovery day lies in the next year;
    without, it gives a reversed interval.
    """
    cont_blank = F.col("CONT_DOY").isNull() | (F.col("CONT_DOY") == "")

    def dates(read: F.Column) -> F.Column:
        year, doy, cont = read["year"], read["doy"], read["cont"]
        reason = (F.when(~F.coalesce(year.between(1, 9999), F.lit(False)), F.lit("year"))
                  .when(~is_valid_day(year, doy), F.lit("discovery_day"))
                  .when(~cont_blank & ~is_valid_day(year, cont), F.lit("containment_day")))
        jan1 = F.make_date(year, F.lit(1), F.lit(1))
        cont_jan1 = F.when(cont < doy, F.date_add(F.make_date(year, F.lit(12), F.lit(31)), 1)).otherwise(jan1) if rollover else jan1
        discovered = F.date_add(jan1, doy - 1)
        contained = F.when(cont_blank, discovered).otherwise(F.date_add(cont_jan1, cont - 1))
        return F.struct(reason.alias("reason"), F.when(reason.isNull(), discovered).alias("DiscoveryDate"),
                        F.when(reason.isNull(), contained).alias("ContDate"))

    read = {"year": lenient_int("FIRE_YEAR"), "doy": lenient_int("DISCOVERY_DOY"), "cont": lenient_int("CONT_DOY")}
    return df.withColumn("_dates", work_out_once(read, dates)).select(
        *df.columns, "_dates.reason", "_dates.DiscoveryDate", "_dates.ContDate")


def loadable_rows(bronze: DataFrame, extra=(), rollover: bool = False, repair: bool = False) -> DataFrame:
    """Bronze rows that pass the required-field filter, with parsed dates and reason.

    With ``repair``, missing and damaged fields are first replaced from redundant ones of the same row.
    """
    if not repair:
        return parse_fire_dates(required_fields(bronze.select(*S.SILVER_INPUT, *extra), S.REQUIRED_FIELDS), rollover)
    return parse_repaired(bronze.select(*S.SILVER_INPUT, *REPAIR_INPUT, *extra), rollover)


def quarantine_rows(parsed: DataFrame, batch_id: int) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "FOD_ID", "FIRE_YEAR", "DISCOVERY_DOY", "CONT_DOY", "ExtractionDate", "reason", F.lit(int(batch_id)).cast("bigint").alias("batch_id"))


def silver_candidates(parsed: DataFrame, extra=()) -> DataFrame:
    """Typed silver columns of the rows with valid dates, plus ExtractionDate."""
    return parsed.where(F.col("reason").isNull()).select(
        "DiscoveryDate", "ContDate",
        F.trim(F.col("LATITUDE")).try_cast("double").alias("LATITUDE"),
        F.trim(F.col("LONGITUDE")).try_cast("double").alias("LONGITUDE"),
        "FOD_ID", "ExtractionDate", *extra)


def first_arrivals(candidates: DataFrame) -> DataFrame:
    """One row per silver key: earliest ExtractionDate, then smallest FOD_ID, wins."""
    return first_per_key(candidates, S.SILVER_KEY, ["ExtractionDate", "FOD_ID"]).select(*S.SILVER_COLUMNS)


def cleanse_batch(spark: SparkSession, batch: DataFrame, batch_id: int, layout: MartLayout) -> list:
    """Quarantine undatable rows, then insert the batch's new silver keys; return the event dates that gained rows.

    The quarantine write replaces its ``batch_id`` partition, so a replayed
    batch leaves it unchanged. The silver insert is scoped to the event dates
    the batch holds.
    """
    parsed = loadable_rows(batch, rollover=layout.rollover, repair=layout.repair).persist()
    try:
        (quarantine_rows(parsed, batch_id).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(layout.quarantine_path))
        new_keys = first_arrivals(silver_candidates(parsed)).persist()
        try:
            if new_keys.isEmpty():
                return []
            return insert_if_absent(spark, new_keys, layout.silver_path, S.SILVER_KEY, S.SILVER_SCHEMA,
                                    partition_col="DiscoveryDate", spread_cols=["LATITUDE", "LONGITUDE"])
        finally:
            new_keys.unpersist()
    finally:
        parsed.unpersist()


def silver_cleanse(spark: SparkSession, layout: MartLayout, max_files_per_trigger: int | None = None,
                   timeout_s: float | None = None, compact: bool = True) -> None:
    """Cleanse new bronze rows into silver, register silver, then compact the event dates that gained many files.

    A compaction that an earlier run left half applied is finished first.
    """
    layout = current(spark, layout)
    recover_staged(spark, layout.silver_path, layout.silver_staging, S.SILVER_SCHEMA, "DiscoveryDate")
    stream = table_stream_scan(spark, layout.bronze_path, S.BRONZE_SCHEMA, max_files_per_trigger)
    source = ["FileSource"] if storage.exists(spark, layout.withdrawn_path) else []
    if layout.repair:
        stream = required_fields(stream.select(*S.SILVER_INPUT, *REPAIR_INPUT, *source), ["FOD_ID"])
    else:
        stream = required_fields(stream.select(*S.SILVER_INPUT, *source), S.REQUIRED_FIELDS)

    grown = set()

    def process(batch: DataFrame, batch_id: int) -> None:
        grown.update(cleanse_batch(spark, without_withdrawn(spark, batch, layout), batch_id, layout))

    drain_available(micro_batch_sink(stream, process, layout.silver_checkpoint), timeout_s)
    if storage.exists(spark, layout.silver_path):
        register_table(spark, layout.silver_db, "fires", layout.silver_path, S.SILVER_SCHEMA, "DiscoveryDate")
        if compact and grown:
            compact_silver(spark, layout, partitions=list(grown), spare_files=UPKEEP_SPARE_FILES)


def compact_silver(spark: SparkSession, layout: MartLayout, target_rows: int = 1_000_000, **options) -> DataFrame:
    layout = current(spark, layout)
    return compact_table(spark, layout.silver_path, S.SILVER_SCHEMA, "DiscoveryDate", target_rows,
                         layout.silver_staging, **options)


def read_silver(spark: SparkSession, layout: MartLayout) -> DataFrame:
    return table_batch_scan(spark, current(spark, layout).silver_path, S.SILVER_SCHEMA)


def read_quarantine(spark: SparkSession, layout: MartLayout) -> DataFrame:
    return table_batch_scan(spark, current(spark, layout).quarantine_path, S.QUARANTINE_SCHEMA)


# ---------------------------------------------------------------- gold

def day_grain(silver: DataFrame) -> DataFrame:
    """Gold rows of silver records: one per day of the interval, NULL Date when reversed."""
    exploded = explode_days(silver, "DiscoveryDate", "ContDate", "Date")
    return rename_projection(exploded, {"FOD_ID": "FireID", "DiscoveryDate": "DiscoveryDate",
                                        "ContDate": "ContDate", "Date": "Date",
                                        "LATITUDE": "Latitude", "LONGITUDE": "Longitude"})


def expand_batch(spark: SparkSession, batch: DataFrame, layout: MartLayout) -> None:
    """Insert the day rows of a silver batch that gold does not hold yet.

    Silver rows redelivered after silver is compacted find their keys present
    and add nothing.
    """
    rows = day_grain(batch).persist()
    try:
        if not rows.isEmpty():
            insert_if_absent(spark, rows, layout.gold_path, S.GOLD_KEY, S.GOLD_SCHEMA,
                             cluster_col="DiscoveryDate", spread_cols=["Latitude", "Longitude"])
    finally:
        rows.unpersist()


def gold_day_grain(spark: SparkSession, layout: MartLayout, timeout_s: float | None = None,
                   compact: bool = True) -> None:
    """Expand new silver rows into gold, register gold, then compact it.

    A compaction that an earlier run left half applied is finished first.
    """
    layout = current(spark, layout)
    recover_staged(spark, layout.gold_path, layout.gold_staging, S.GOLD_SCHEMA, None)
    stream = table_stream_scan(spark, layout.silver_path, S.SILVER_SCHEMA, ignore_missing_files=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        expand_batch(spark, batch, layout)

    drain_available(micro_batch_sink(stream, process, layout.gold_checkpoint), timeout_s)
    if storage.exists(spark, layout.gold_path):
        register_table(spark, layout.gold_db, "arch_fireday", layout.gold_path, S.GOLD_SCHEMA)
        if compact:
            compact_gold(spark, layout, spare_files=UPKEEP_SPARE_FILES)


def compact_gold(spark: SparkSession, layout: MartLayout, target_rows: int = 4_000_000, **options) -> DataFrame:
    layout = current(spark, layout)
    return compact_table(spark, layout.gold_path, S.GOLD_SCHEMA, None, target_rows, layout.gold_staging,
                         sort_by=["DiscoveryDate"], **options)


def read_gold(spark: SparkSession, layout: MartLayout) -> DataFrame:
    return table_batch_scan(spark, current(spark, layout).gold_path, S.GOLD_SCHEMA)


# ---------------------------------------------------------------- whole mart

JOBS = ("bronze", "silver", "gold")


def run_job(spark: SparkSession, layout: MartLayout, name: str, **kwargs) -> None:
    """Run one mart job by name; an unknown name fails before anything is written."""
    if name not in JOBS:
        raise ValueError(f"unknown job {name!r}; expected one of {', '.join(JOBS)}")
    if name == "bronze":
        bronze_ingest(spark, layout, **{k: v for k, v in kwargs.items() if k in ("previous_days", "as_of", "timeout_s")})
    elif name == "silver":
        silver_cleanse(spark, layout, **{k: v for k, v in kwargs.items()
                                         if k in ("max_files_per_trigger", "timeout_s")})
    else:
        gold_day_grain(spark, layout, **{k: v for k, v in kwargs.items() if k in ("timeout_s",)})


def mart_refresh(spark: SparkSession, layout: MartLayout, jobs=JOBS, **kwargs) -> DataFrame:
    """Run the named jobs in dependency order; return the row count of each table."""
    from cinderlake.session import tune

    tune(spark)
    unknown = [j for j in jobs if j not in JOBS]
    if unknown:
        raise ValueError(f"unknown job(s) {unknown}; expected names from {', '.join(JOBS)}")
    for name in sorted(jobs, key=JOBS.index):
        run_job(spark, layout, name, **kwargs)
    return table_sizes(spark, layout)


def table_sizes(spark: SparkSession, layout: MartLayout) -> DataFrame:
    counts = [("bronze", read_bronze(spark, layout)), ("silver", read_silver(spark, layout)),
              ("gold", read_gold(spark, layout))]
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- batch rebuild

def build_generation(spark: SparkSession, bronze: DataFrame, new: MartLayout) -> DataFrame:
    """Build silver and gold of a new generation from bronze rows, then switch the mart to them; return gold.

    Until the switch nothing in use is touched, so a build that fails leaves the
    mart as it was. Incremental runs then go on from the new tables: their files are marked
    as read in the new gold checkpoint without reading them.
    """
    parsed = loadable_rows(bronze, rollover=new.rollover, repair=new.repair).persist()  # read twice
    silver = first_arrivals(silver_candidates(parsed)).persist()
    try:
        quarantine_rows(parsed, 0).write.mode("errorifexists").partitionBy("batch_id").parquet(new.quarantine_path)
        (spread_by_partition(silver, "DiscoveryDate", ["LATITUDE", "LONGITUDE"]).write.mode("errorifexists")
         .options(**storage.MANY_FILES).partitionBy("DiscoveryDate").parquet(new.silver_path))
    finally:
        silver.unpersist()
        parsed.unpersist()
    gold = day_grain(table_batch_scan(spark, new.silver_path, S.SILVER_SCHEMA))
    (spread_by_partition(gold, "DiscoveryDate", ["Latitude", "Longitude"]).sortWithinPartitions("DiscoveryDate").write
     .mode("errorifexists").parquet(new.gold_path))
    seen = table_stream_scan(spark, new.silver_path, S.SILVER_SCHEMA, ignore_missing_files=True)
    drain_available(micro_batch_sink(seen, lambda batch, batch_id: None, new.gold_checkpoint))

    publish(spark, new)
    register_table(spark, new.silver_db, "fires", new.silver_path, S.SILVER_SCHEMA, "DiscoveryDate")
    register_table(spark, new.gold_db, "arch_fireday", new.gold_path, S.GOLD_SCHEMA)
    return table_batch_scan(spark, new.gold_path, S.GOLD_SCHEMA)


def _keep_withdrawn(spark: SparkSession, old: MartLayout, new: MartLayout) -> None:
    if storage.exists(spark, old.withdrawn_path):
        spark.read.parquet(old.withdrawn_path).write.parquet(new.withdrawn_path)


def mart_backfill(spark: SparkSession, layout: MartLayout, **options) -> DataFrame:
    """Rebuild silver and gold from all of bronze in one batch, and switch the mart to them; return gold.

    Per key, the earliest extraction and then the smallest FOD_ID wins. Incremental runs give
    the same, provided that extraction days arrived in order: a key keeps the id it
    was first loaded with. Options of the mart that are not named stay as they are.
    """
    old, new = current(spark, layout), following(spark, layout, **options)
    _keep_withdrawn(spark, old, new)
    return build_generation(spark, read_bronze(spark, layout), new)


def switch_rollover(spark: SparkSession, layout: MartLayout, rollover: bool = True) -> DataFrame:
    """Switch the mart to New Year rollover, or back, and return the new gold.

    With rollover, a fire contained on a smaller day number than it was discovered on was
    contained in the next year, and gold has all days between. Later runs keep the setting.
    """
    return mart_backfill(spark, layout, rollover=rollover)


def switch_repair(spark: SparkSession, layout: MartLayout, repair: bool = True) -> DataFrame:
    """Switch the mart to repaired fields, or back, and return the new silver.

    Fires whose dates or place are missing or damaged are then loaded with those that the same
    raw row states in other fields. Bronze stays as it is. Later runs keep the setting.
    """
    mart_backfill(spark, layout, repair=repair)
    return read_silver(spark, layout)


def withdraw_extraction_day(spark: SparkSession, layout: MartLayout, day: str) -> DataFrame:
    """Take a faulty delivery out of bronze, silver and gold, as if it had never been loaded; return gold.

    The day's loaded files go on a lasting list. Their rows no longer count in bronze, and
    silver and gold are restated from the rest: a key that another day delivered too stays,
    with the id from there. The raw files stay in place and are not loaded again, while
    files delivered later under other names are. Withdrawing a day again changes nothing.
    Marts that read bronze on their own keep what they have already taken from it.
    """
    old = current(spark, layout)
    faulty = read_bronze(spark, layout).where(F.col("ExtractionDate") == day).select("FileSource").distinct().persist()
    try:
        if faulty.isEmpty():
            return read_gold(spark, layout)
        new = following(spark, layout)
        _keep_withdrawn(spark, old, new)
        faulty.write.mode("append").parquet(new.withdrawn_path)
    finally:
        faulty.unpersist()
    bronze = without_withdrawn(spark, table_batch_scan(spark, layout.bronze_path, S.BRONZE_SCHEMA), new)
    gold = build_generation(spark, bronze, new)
    register_bronze(spark, new)
    return gold


# ---------------------------------------------------------------- ingestion variants

def typed_ingest(spark: SparkSession, layout: MartLayout, path: str, checkpoint: str,
                 timeout_s: float | None = None) -> None:
    """Bronze ingestion reading the certain fields typed (ids as bigint, Julian days and size as double).

    White space around a typed value is ignored. One that does not parse becomes NULL; the row is kept.
    """
    typed = {f.name: trim_ws(F.col(f.name)).try_cast(f.dataType) for f in S.typed_raw_schema() if f.dataType != T.StringType()}
    stream = bronze_stream(spark, layout).withColumns(typed)
    drain_available(partitioned_append_sink(stream, path, checkpoint, ["ExtractionDate"]), timeout_s)


def widened_scan(spark: SparkSession, layout: MartLayout) -> DataFrame:
    """Raw files under the widened schema: older files, lacking the added field, read it as NULL."""
    raw = (spark.read.schema(S.WIDE_RAW_SCHEMA).option("sep", "\t").option("header", True).option("quote", "")
           .csv(day_folder_glob(layout.fires_dir)))
    return file_lineage(raw).select(*S.WIDE_BRONZE_COLUMNS)


# ---------------------------------------------------------------- downstream readers

def consume_new_silver(spark: SparkSession, layout: MartLayout, consumer_root: str, drain_id: int,
                       timeout_s: float | None = None) -> DataFrame:
    """A downstream reader of silver with its own checkpoint; returns the rows new to it in this drain.

    Silver files rewritten by compaction are redelivered by the file source; the
    reader keeps each silver key once, so they add nothing.
    """
    schema = T.StructType(S.SILVER_SCHEMA.fields + [T.StructField("drain_id", T.LongType(), True)])
    path = f"{consumer_root}/data"
    stream = table_stream_scan(spark, current(spark, layout).silver_path, S.SILVER_SCHEMA, ignore_missing_files=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("drain_id", F.lit(int(drain_id)).cast("bigint"))
        insert_if_absent(spark, rows, path, S.SILVER_KEY, schema)

    drain_available(micro_batch_sink(stream, process, f"{consumer_root}/checkpoint"), timeout_s)
    return table_batch_scan(spark, path, schema).where(F.col("drain_id") == drain_id).select(*S.SILVER_COLUMNS)
