"""The live incident feeds beside the archive: closed fires checked against it, live fires by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.dates import date_from_year_day
from cinderlake.functions.sql import register_day_table_function, sql_in
from cinderlake.plans.incidents import current_versions, incident_duration_from_log, snapshot_messages, split_open_closed
from cinderlake.sources.tables import load_table


def archive_dates(attributes: DataFrame) -> DataFrame:
    """Attribute records with their discovery and containment dates, NULL where a day number is not in its year.

    A containment day below the discovery day lies in the next year.
    """
    wraps = (F.col("cont_doy") < F.col("discovery_doy")).cast("int")
    discovered = date_from_year_day("fire_year", "discovery_doy", on_error="null")
    contained = date_from_year_day(F.col("fire_year") + wraps, "cont_doy", on_error="null")
    return attributes.select("FOD_ID", "fire_size", discovered.alias("discovery_date"),
                             F.when(discovered.isNotNull(), contained).alias("containment_date"))


def live_archive_reconciliation(snapshots: DataFrame, log: DataFrame, attributes: DataFrame) -> DataFrame:
    """Each closed fire of the live feeds: is it in the archive, and how far do size and dates differ?

    Differences are live minus archive, in acres and whole calendar days; NULL when either
    side is missing.
    """
    closed, _ = split_open_closed(current_versions(snapshot_messages(snapshots)))
    live = closed.select("fod_id", "acres").join(
        incident_duration_from_log(log).select("fod_id", "discovered_at", "contained_at"), "fod_id", "left")
    archive = archive_dates(attributes).withColumnRenamed("FOD_ID", "archive_id")
    both = live.join(archive, F.col("fod_id").cast("string") == F.col("archive_id"), "left")
    return both.select(
        "fod_id", F.col("archive_id").isNotNull().alias("archived"), (F.col("acres") - F.col("fire_size")).alias("acres_diff"),
        F.datediff(F.to_date("discovered_at"), "discovery_date").alias("discovery_diff_days"),
        F.datediff(F.to_date("contained_at"), "containment_date").alias("containment_diff_days"))


# LEFT JOIN LATERAL would lose fires without a day: Spark 4.1 plans it as an inner join here.
LIVE_FIRE_DAYS = """
WITH spans AS (SELECT fod_id, CAST(discovered_at AS DATE) AS DiscoveryDate,
                      CAST(coalesce(contained_at, discovered_at) AS DATE) AS ContDate FROM {fires})
SELECT fod_id, DiscoveryDate, ContDate, day AS Date FROM spans, LATERAL each_day(DiscoveryDate, ContDate)
UNION ALL
SELECT fod_id, DiscoveryDate, ContDate, CAST(NULL AS DATE) FROM spans WHERE ContDate < DiscoveryDate
"""


def live_fire_days(spark: SparkSession, log: DataFrame, database: str = "fire_incidents") -> DataFrame:
    """One row per fire of the event log and day it burnt, in SQL through the table function ``each_day``.

    A fire not yet contained has its discovery day; one contained before its discovery has one row without a day.
    """
    register_day_table_function(spark, database)
    return sql_in(spark, database, LIVE_FIRE_DAYS, fires=incident_duration_from_log(log))


def q_live_fire_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_fire_days(spark, load_table(spark, tables_dir, "incident_log"))


#: The same result in DuckDB's SQL, for comparison in tests.
LIVE_FIRE_DAYS_SQL = """
WITH fires AS (SELECT fod_id, CAST(min(event_time) FILTER (WHERE event_type = 'discovered') AS DATE) AS d,
                      CAST(min(event_time) FILTER (WHERE event_type = 'contained') AS DATE) AS c
               FROM incident_log GROUP BY 1),
spans AS (SELECT fod_id, d AS DiscoveryDate, coalesce(c, d) AS ContDate FROM fires WHERE d IS NOT NULL)
SELECT fod_id, DiscoveryDate, ContDate, CAST(unnest(CASE WHEN ContDate < DiscoveryDate THEN [NULL]
  ELSE generate_series(DiscoveryDate, ContDate, INTERVAL 1 DAY) END) AS DATE) AS Date FROM spans
"""
