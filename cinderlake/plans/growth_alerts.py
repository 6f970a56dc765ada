"""Alerts for fires whose reported size at least doubled within a day.

The stored incident events are the input: each event once, partitioned by event month. An
event can be late, and then it may raise an alert for an event that came long before it.
So the alerts of the months that a new event can change are worked out anew from the stored
events. Months, because alerts are rare: a partition for each day would hold a few rows. More events can only lower the size that a report is compared
with, so an alert that was raised once stays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinderlake.operators.joins import partition_scoped
from cinderlake.session import tune
from cinderlake.sources.files import table_batch_scan, table_stream_scan
from cinderlake.streaming.replace import replace_partitions
from cinderlake.streaming.sinks import distinct_values, drain_available, micro_batch_sink

ALERT_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("fod_id", T.LongType()), T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("acres", T.DoubleType()), T.StructField("base_acres", T.DoubleType()), T.StructField("event_month", T.DateType()),
])
ALERT_COLUMNS = ["log_id", "fod_id", "event_time", "acres", "base_acres"]


def size_reports(events: DataFrame) -> DataFrame:
    """Size updates that count: with a time and a size above zero."""
    return events.where((F.col("event_type") == "size_update") & F.col("event_time").isNotNull() & (F.col("acres") > 0))


def growth_alerts(events: DataFrame, hours: int = 24, factor: float = 2.0) -> DataFrame:
    """Size reports of at least ``factor`` times the smallest one of the ``hours`` before, that moment excluded.

    ``events`` holds each event once.
    """
    at = F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("event_time"))
    before = Window.partitionBy("fod_id").orderBy("_at").rangeBetween(-hours * 3_600_000_000, -1)
    return (size_reports(events).withColumn("_at", at).withColumn("base_acres", F.min("acres").over(before))
            .where(F.col("acres") >= factor * F.col("base_acres")).select(*ALERT_COLUMNS))


def refresh_alerts(spark: SparkSession, batch: DataFrame, events_path: str, events_schema: T.StructType, root: str) -> None:
    """Work out the alerts of the days that new events can change; replaying a batch changes nothing."""
    month = lambda moment: F.trunc(moment, "MM")
    day = F.to_date("event_time")
    reports = size_reports(batch).select(F.explode(F.array(day, F.date_add(day, 1))).alias("day"))
    changed = distinct_values(reports.select(month(F.col("day")).alias("month")), "month")
    if not changed:
        return
    before = {(first - dt.timedelta(days=1)).replace(day=1) for first in changed}  # the last day of the month before counts too
    events = partition_scoped(table_batch_scan(spark, events_path, events_schema), "event_month", list(before.union(changed)))
    events = events.where(month(day).isin(changed) | month(F.date_add(day, 1)).isin(changed))
    alerts = growth_alerts(events).withColumn("event_month", month(F.col("event_time"))).where(F.col("event_month").isin(changed))
    replace_partitions(spark, alerts, f"{root}/data", f"{root}/staging", ALERT_SCHEMA, "event_month",
                       prepare=lambda d: d.repartitionByRange("event_month", "fod_id"))


def growth_alerts_job(spark: SparkSession, events_path: str, events_schema: T.StructType, root: str,
                      max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> None:
    """Stream the events stored since the last run and keep the alerts below ``root`` up to date."""
    tune(spark)
    stream = table_stream_scan(spark, events_path, events_schema, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        refresh_alerts(spark, batch, events_path, events_schema, root)

    drain_available(micro_batch_sink(stream, process, f"{root}/checkpoint"), timeout_s)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return table_batch_scan(spark, f"{root}/data", ALERT_SCHEMA).select(*ALERT_COLUMNS)
