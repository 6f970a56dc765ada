"""The live incident feeds: daily status snapshots and the business-event log.

Snapshots are the open, still-changing view of a fire; once a fire's current
status is 'out' it is closed and moves to the immutable archive. The event log
mixes several business event types in one stream, with resent copies and late
arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake import storage
from cinderlake.functions.text import trim_ws
from cinderlake.operators.dedup import first_per_key
from cinderlake.operators.joins import partition_scoped
from cinderlake.sources.files import table_batch_scan, table_stream_scan
from cinderlake.sources.tables import load_table
from cinderlake.streaming.catalog import register_table
from cinderlake.streaming.replace import recover_staged, replace_partitions
from cinderlake.streaming.sinks import (
    distinct_values,
    drain_available,
    insert_if_absent,
    micro_batch_sink,
)

VERSION_ORDER = ["snapshot_date", "revision", "reported_at", "snapshot_id"]
DAY_VERSION_ORDER = ["revision", "reported_at", "snapshot_id"]
STATE_COLUMNS = ["fod_id", "snapshot_date", "revision", "status", "acres", "containment_pct", "reported_at"]


# ------------------------------------------------------------ snapshots

def snapshot_messages(snapshots: DataFrame) -> DataFrame:
    """Each message once (resent copies share a snapshot_id), status trimmed and lower-cased."""
    return (snapshots.dropDuplicates(["snapshot_id"])
            .withColumn("status", F.lower(trim_ws(F.col("status")))))


def current_versions(messages: DataFrame) -> DataFrame:
    """Per fire, the latest version: greatest snapshot_date, revision, reported_at, snapshot_id."""
    return first_per_key(messages.select(*STATE_COLUMNS, "snapshot_id"), ["fod_id"], VERSION_ORDER,
                         descending=True).select(*STATE_COLUMNS)


def daily_versions(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per fire and day, the last report of that day, with ``extra`` columns of it."""
    return first_per_key(messages.select(*STATE_COLUMNS, "snapshot_id", *extra), ["fod_id", "snapshot_date"],
                         DAY_VERSION_ORDER, descending=True).select(*STATE_COLUMNS, *extra)


def split_open_closed(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Closed fires (current status 'out') and open ones; a NULL status counts as open."""
    closed = F.coalesce(F.col("status") == "out", F.lit(False))
    return current.where(closed), current.where(~closed)


def write_open_closed(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Write the archive of closed fires and the table of open ones; return both, labelled."""
    current = current_versions(snapshot_messages(snapshots)).persist()
    try:
        closed, open_ = split_open_closed(current)
        closed.write.mode("overwrite").parquet(f"{root}/archive")
        open_.write.mode("overwrite").parquet(f"{root}/open")
    finally:
        current.unpersist()
    a = spark.read.parquet(f"{root}/archive").withColumn("record_state", F.lit("closed"))
    o = spark.read.parquet(f"{root}/open").withColumn("record_state", F.lit("open"))
    return a.unionByName(o)


def snapshot_write(spark: SparkSession, snapshots: DataFrame, path: str, staging_root: str,
                   database: str = "fire_incidents", table: str = "open_snapshots") -> None:
    """Store open fires per snapshot day, replacing only the days present in ``snapshots``.

    Rerunning a day after late rows arrived rewrites that day from all its rows;
    a day whose fires are now all out is emptied.
    """
    day = daily_versions(snapshot_messages(snapshots)).persist()
    try:
        open_rows = day.where(~F.coalesce(F.col("status") == "out", F.lit(False)))
        written = set(distinct_values(day, "snapshot_date"))
        kept = set(distinct_values(open_rows, "snapshot_date"))
        schema = open_rows.schema
        if kept:
            replace_partitions(spark, open_rows, path, staging_root, schema, "snapshot_date",
                               prepare=lambda d: d.repartitionByRange(
                                   max(spark.sparkContext.defaultParallelism, 1), "snapshot_date", "fod_id"))
        emptied = sorted(written - kept)
        if emptied and storage.exists(spark, path):
            name = register_table(spark, database, table, path, schema, "snapshot_date")
            nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields
                              if f.name != "snapshot_date")
            for d in emptied:
                spark.sql(f"INSERT OVERWRITE {name} PARTITION (snapshot_date = DATE'{d.isoformat()}') "
                          f"SELECT {nulls} FROM range(0)")
    finally:
        day.unpersist()


def open_fires_per_day(snapshot_table: DataFrame) -> DataFrame:
    return snapshot_table.groupBy("snapshot_date").agg(F.count(F.lit(1)).cast("bigint").alias("open_fires"))


def acres_growth_curve(snapshots: DataFrame) -> DataFrame:
    """Daily acres of each fire and the largest size reported up to each day."""
    day = daily_versions(snapshot_messages(snapshots))
    w = Window.partitionBy("fod_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    return day.select("fod_id", "snapshot_date", "acres", F.max("acres").over(w).alias("max_acres_to_date"))


def status_as_of(snapshots: DataFrame, as_of: str) -> DataFrame:
    """Each fire's status as known at ``as_of``: reports that arrived later are ignored."""
    known = snapshot_messages(snapshots).where(F.col("reported_at") <= F.to_timestamp_ntz(F.lit(as_of)))
    return current_versions(known).select("fod_id", "snapshot_date", "revision", "status", "acres")


def archive_upsert(spark: SparkSession, batch: DataFrame, path: str, staging_root: str, buckets: int = 16) -> None:
    """Merge a batch of snapshot messages into the per-fire archive of latest versions.

    Only the hash buckets of the fires in the batch are rewritten. A late
    message older than the stored version, a resent copy or a replayed batch
    leaves the archive unchanged.
    """
    incoming = first_per_key(snapshot_messages(batch).select(*STATE_COLUMNS, "snapshot_id"), ["fod_id"],
                             VERSION_ORDER, descending=True)
    incoming = incoming.withColumn("bucket", F.pmod(F.xxhash64("fod_id"), F.lit(buckets)).cast("int")).persist()
    try:
        touched = distinct_values(incoming, "bucket")
        if not touched:
            return
        schema = incoming.schema
        recover_staged(spark, path, staging_root, schema, "bucket")
        current = table_batch_scan(spark, path, schema).where(F.col("bucket").isin(touched))
        merged = first_per_key(current.unionByName(incoming), ["fod_id"], VERSION_ORDER, descending=True)
        replace_partitions(spark, merged, path, staging_root, schema, "bucket",
                           prepare=lambda d: d.repartitionByRange("bucket", "fod_id"))
    finally:
        incoming.unpersist()


def archive_upsert_job(spark: SparkSession, source_dir: str, schema, path: str, checkpoint: str,
                       staging_root: str, max_files_per_trigger: int | None = None,
                       timeout_s: float | None = None) -> None:
    """Stream arriving snapshot files and upsert each micro-batch into the archive.

    Every batch rewrites the buckets it touches, mostly all of them. So a run takes all
    waiting files as one batch, unless ``max_files_per_trigger`` says otherwise.
    """
    stream = table_stream_scan(spark, source_dir, schema, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        archive_upsert(spark, batch, path, staging_root)

    drain_available(micro_batch_sink(stream, process, checkpoint), timeout_s)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*STATE_COLUMNS)


# ------------------------------------------------------------ event log

LOG_COLUMNS = ["log_id", "fod_id", "event_type", "event_time", "received_at", "unit_id", "acres", "cause_code",
               "detail"]


def log_events(log: DataFrame) -> DataFrame:
    """Each event once (resent copies share a log_id)."""
    return log.dropDuplicates(["log_id"])


def incident_duration_from_log(log: DataFrame) -> DataFrame:
    e = log_events(log).where(F.col("event_time").isNotNull())

    def first(kind):
        return F.min(F.when(F.col("event_type") == kind, F.col("event_time")))

    per_fire = e.groupBy("fod_id").agg(first("discovered").alias("discovered_at"),
                                       first("contained").alias("contained_at"), first("out").alias("out_at"))
    hours = F.timestamp_diff("MICROSECOND", "discovered_at", "contained_at") / F.lit(3_600_000_000.0)
    return per_fire.where(F.col("discovered_at").isNotNull()).select(
        "fod_id", "discovered_at", "contained_at", "out_at", hours.alias("hours_to_containment"))


def log_event_gaps(log: DataFrame) -> DataFrame:
    e = log_events(log).where(F.col("event_time").isNotNull())
    w = Window.partitionBy("fod_id").orderBy("event_time", "log_id")
    prev = F.lag("event_time").over(w)
    return e.select("log_id", "fod_id", "event_type",
                    F.timestamp_diff("SECOND", prev, F.col("event_time")).cast("bigint").alias("gap_seconds"))


def split_log_by_event_type(spark: SparkSession, log: DataFrame, root: str, database: str | None = None) -> DataFrame:
    """Write one table per event type (a folder each, in one pass); return their sizes."""
    events = log_events(log)
    events.write.mode("overwrite").partitionBy("event_type").parquet(root)
    table = spark.read.schema(events.schema).parquet(root)  # else Spark would guess the event types' own type
    types = distinct_values(table.select("event_type"), "event_type")
    if database:
        for t in types:
            safe = "".join(ch if ch.isalnum() else "_" for ch in str(t))
            register_table(spark, database, f"events_{safe}", f"{root}/event_type={t}",
                           events.drop("event_type").schema)
    return table.groupBy("event_type").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                           F.count_distinct("fod_id").cast("bigint").alias("fires"))


def event_month(df: DataFrame) -> DataFrame:
    return df.withColumn("event_month", F.trunc(F.to_date("event_time"), "MM"))


def log_dedup_batch(spark: SparkSession, batch: DataFrame, events_path: str, counts_path: str,
                    counts_staging: str, schema) -> None:
    """Store the batch's unseen events, then refresh the counts of the event months it touched.

    The event table is partitioned by event month; copies of an event share its
    month, so the anti-join reads only the touched months. A few late events reach
    days all over the past, so a partition for each day would gather thousands of tiny
    files with every batch. Counts are recomputed from the stored events of those
    months, so a replayed batch changes nothing.
    """
    first = first_per_key(event_month(batch), ["log_id"], ["received_at"]).persist()
    try:
        months = distinct_values(first, "event_month")
        if not months:
            return
        insert_if_absent(spark, first, events_path, ["log_id"], schema, partition_col="event_month",
                         spread_cols=["log_id"])
        stored = partition_scoped(spark.read.schema(schema).parquet(events_path), "event_month", months)
        counts = stored.groupBy("event_month", F.to_date("event_time").alias("event_date"), "event_type").agg(
            F.count(F.lit(1)).cast("bigint").alias("events"))
        replace_partitions(spark, counts, counts_path, counts_staging, counts.schema, "event_month",
                           prepare=lambda d: d.repartition("event_month"))
    finally:
        first.unpersist()


def log_ingest_job(spark: SparkSession, source_dir: str, source_schema, root: str,
                   max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> dict:
    """Stream the incident log: each event stored once, first arrival winning, none dropped for lateness.

    No watermark and no streaming state: the stored events are the memory of
    what was seen, so deduplication covers all history. Every batch looks up its events
    there, so a run takes all waiting files as one batch, unless ``max_files_per_trigger``
    says otherwise. Returns the paths of the event and count tables.
    """
    paths = {"events": f"{root}/events/data", "counts": f"{root}/event_counts/data",
             "checkpoint": f"{root}/events/checkpoint", "staging": f"{root}/event_counts/staging"}
    stream = table_stream_scan(spark, source_dir, source_schema, max_files_per_trigger).select(*LOG_COLUMNS)
    schema = event_month(spark.createDataFrame([], source_schema).select(*LOG_COLUMNS)).schema

    def process(batch: DataFrame, batch_id: int) -> None:
        log_dedup_batch(spark, batch, paths["events"], paths["counts"], paths["staging"], schema)

    drain_available(micro_batch_sink(stream, process, paths["checkpoint"]), timeout_s)
    paths["schema"] = schema
    return paths


def orphan_unit_refs(reports: DataFrame, units: DataFrame) -> DataFrame:
    """Unit ids in raw reports that match no unit exactly (case and spaces matter)."""
    r = reports.where(F.col("NWCG_REPORTING_UNIT_ID").isNotNull())
    u = units.select(F.col("unit_id").alias("NWCG_REPORTING_UNIT_ID"))
    orphans = r.join(u, "NWCG_REPORTING_UNIT_ID", "left_anti")
    return orphans.groupBy(F.col("NWCG_REPORTING_UNIT_ID").alias("unit_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_distinct("FOD_ID").cast("bigint").alias("fires"))


# ------------------------------------------------------------ (spark, tables_dir) queries

def q_acres_growth_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acres_growth_curve(load_table(spark, tables_dir, "incident_snapshots"))


def q_incident_status_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2018-08-01 00:00:00") -> DataFrame:
    return status_as_of(load_table(spark, tables_dir, "incident_snapshots"), as_of)


def q_split_open_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = storage.workspace(spark, "incident_state")
    return write_open_closed(spark, load_table(spark, tables_dir, "incident_snapshots"), root)


def q_snapshot_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = storage.workspace(spark, "incident_snapshots")
    snapshot_write(spark, load_table(spark, tables_dir, "incident_snapshots"), f"{root}/data", f"{root}/staging")
    return spark.read.parquet(f"{root}/data").select(*STATE_COLUMNS)


def q_open_fires_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_fires_per_day(q_snapshot_write(spark, tables_dir))


def q_incident_duration_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_duration_from_log(load_table(spark, tables_dir, "incident_log"))


def q_log_event_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_event_gaps(load_table(spark, tables_dir, "incident_log"))


def q_split_log_by_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = storage.workspace(spark, "incident_log_by_type")
    return split_log_by_event_type(spark, load_table(spark, tables_dir, "incident_log"), root)


def q_orphan_unit_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_unit_refs(load_table(spark, tables_dir, "fire_reports"),
                            load_table(spark, tables_dir, "reporting_units"))


# ------------------------------------------------------------ reference SQL (DuckDB, over the raw tables)

_STATUS = "lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g'))"
MESSAGES_SQL = f"""messages AS (
  SELECT snapshot_id, fod_id, snapshot_date, revision, {_STATUS} AS status, acres, containment_pct, reported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id) AS k FROM incident_snapshots) WHERE k = 1)"""

CURRENT_STATUS_SQL = f"""WITH {MESSAGES_SQL}
SELECT fod_id, snapshot_date, revision, status, acres, containment_pct, reported_at,
       CASE WHEN coalesce(status = 'out', false) THEN 'closed' ELSE 'open' END AS record_state
FROM (SELECT *, row_number() OVER (PARTITION BY fod_id
        ORDER BY snapshot_date DESC, revision DESC, reported_at DESC, snapshot_id DESC) AS rn FROM messages)
WHERE rn = 1"""

LATEST_ARCHIVE_SQL = f"""SELECT fod_id, snapshot_date, revision, status, acres, containment_pct, reported_at
FROM ({CURRENT_STATUS_SQL})"""

DAILY_OPEN_SNAPSHOTS_SQL = f"""WITH {MESSAGES_SQL}
SELECT fod_id, snapshot_date, revision, status, acres, containment_pct, reported_at
FROM (SELECT *, row_number() OVER (PARTITION BY fod_id, snapshot_date
        ORDER BY revision DESC, reported_at DESC, snapshot_id DESC) AS rn FROM messages)
WHERE rn = 1 AND NOT coalesce(status = 'out', false)"""

OPEN_FIRES_PER_DAY_SQL = f"""SELECT snapshot_date, COUNT(*) AS open_fires FROM ({DAILY_OPEN_SNAPSHOTS_SQL}) GROUP BY 1"""

ACRES_GROWTH_SQL = f"""WITH {MESSAGES_SQL},
daily AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fod_id, snapshot_date
            ORDER BY revision DESC, reported_at DESC, snapshot_id DESC) AS rn FROM messages) WHERE rn = 1)
SELECT fod_id, snapshot_date, acres,
       max(acres) OVER (PARTITION BY fod_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS max_acres_to_date
FROM daily"""

STATUS_AS_OF_SQL = f"""WITH {MESSAGES_SQL}
SELECT fod_id, snapshot_date, revision, status, acres
FROM (SELECT *, row_number() OVER (PARTITION BY fod_id
        ORDER BY snapshot_date DESC, revision DESC, reported_at DESC, snapshot_id DESC) AS rn
      FROM messages WHERE reported_at <= TIMESTAMP '2018-08-01 00:00:00')
WHERE rn = 1"""

LOG_EVENTS_SQL = """events AS (
  SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY log_id) AS k FROM incident_log) WHERE k = 1)"""

FIRST_ARRIVAL_EVENTS_SQL = f"""WITH {LOG_EVENTS_SQL}
SELECT log_id, fod_id, event_type, event_time, received_at, unit_id, acres, cause_code, detail FROM events"""

EVENT_COUNTS_SQL = f"""WITH {LOG_EVENTS_SQL}
SELECT CAST(event_time AS DATE) AS event_date, event_type, COUNT(*) AS events FROM events GROUP BY 1, 2"""

EVENTS_BY_TYPE_SQL = f"""WITH {LOG_EVENTS_SQL}
SELECT event_type, COUNT(*) AS rows, COUNT(DISTINCT fod_id) AS fires FROM events GROUP BY 1"""

INCIDENT_DURATION_SQL = f"""WITH {LOG_EVENTS_SQL},
per_fire AS (SELECT fod_id, min(event_time) FILTER (WHERE event_type = 'discovered') AS discovered_at,
                    min(event_time) FILTER (WHERE event_type = 'contained') AS contained_at,
                    min(event_time) FILTER (WHERE event_type = 'out') AS out_at
             FROM events WHERE event_time IS NOT NULL GROUP BY 1)
SELECT fod_id, discovered_at, contained_at, out_at,
       (epoch_us(contained_at) - epoch_us(discovered_at)) / 3600000000.0 AS hours_to_containment
FROM per_fire WHERE discovered_at IS NOT NULL"""

EVENT_GAPS_SQL = f"""WITH {LOG_EVENTS_SQL}
SELECT log_id, fod_id, event_type,
       CAST(trunc((epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY fod_id
             ORDER BY event_time, log_id))) / 1000000.0) AS BIGINT) AS gap_seconds
FROM events WHERE event_time IS NOT NULL"""

ORPHAN_UNIT_REFS_SQL = """SELECT NWCG_REPORTING_UNIT_ID AS unit_id, COUNT(*) AS rows, COUNT(DISTINCT FOD_ID) AS fires
FROM fire_reports r WHERE NWCG_REPORTING_UNIT_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reporting_units u WHERE u.unit_id = r.NWCG_REPORTING_UNIT_ID)
GROUP BY 1"""

REFERENCE_SQL = {
    "split_open_closed": CURRENT_STATUS_SQL,
    "incident_archive_upsert": LATEST_ARCHIVE_SQL,
    "snapshot_write": DAILY_OPEN_SNAPSHOTS_SQL,
    "open_fires_per_day": OPEN_FIRES_PER_DAY_SQL,
    "acres_growth_curve": ACRES_GROWTH_SQL,
    "incident_status_as_of": STATUS_AS_OF_SQL,
    "log_first_arrival_dedup": FIRST_ARRIVAL_EVENTS_SQL,
    "log_event_counts_stream": EVENT_COUNTS_SQL,
    "split_log_by_event_type": EVENTS_BY_TYPE_SQL,
    "incident_duration_from_log": INCIDENT_DURATION_SQL,
    "log_event_gaps": EVENT_GAPS_SQL,
    "orphan_unit_refs": ORPHAN_UNIT_REFS_SQL,
}
