"""The daily situation report of the live feed, per geographic area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.plans.incidents import daily_versions, snapshot_messages, split_open_closed
from cinderlake.plans.units import areas_of_units
from cinderlake.sources.tables import load_table


def daily_situation_report(snapshots: DataFrame, units: DataFrame) -> DataFrame:
    """Open and new fires, acres and personnel per area and day; fires outside every area have a NULL area.

    A fire that reports no acres or personnel on a day counts with its last reported figure.
    Sums are NULL where no fire ever reported one. The window holds one row per day of a fire.
    """
    _, reports = split_open_closed(daily_versions(snapshot_messages(snapshots), ("unit_id", "personnel")))
    so_far = Window.partitionBy("fod_id").orderBy("snapshot_date")
    known = reports.select("unit_id", "snapshot_date", (F.row_number().over(so_far) == 1).cast("int").alias("new"),
                           *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("acres", "personnel")])
    by_unit = known.groupBy("unit_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("open_fires"), F.sum("new").alias("new_fires"), F.sum("acres").alias("acres"), F.sum("personnel").alias("personnel"))
    sums = [F.sum(c).alias(c) for c in ("open_fires", "new_fires", "acres", "personnel")]
    return by_unit.join(areas_of_units(units), "unit_id", "left").groupBy("area_id", "snapshot_date").agg(*sums)


def q_daily_situation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_situation_report(load_table(spark, tables_dir, "incident_snapshots"), load_table(spark, tables_dir, "reporting_units"))


#: The area of each unit in DuckDB's SQL; it holds for trees of up to 20 levels.
AREAS_SQL = """up AS (
  SELECT unit_id, unit_id AS node, 0 AS steps, [unit_id] AS seen FROM reporting_units
  UNION ALL SELECT a.unit_id, p.unit_id, steps + 1, list_append(a.seen, p.unit_id) FROM up a
  JOIN reporting_units u ON u.unit_id = a.node JOIN reporting_units p ON p.unit_id = u.parent_unit_id
  WHERE NOT list_contains(a.seen, p.unit_id) AND steps < 20),
areas AS (SELECT up.unit_id, arg_min(node, steps) AS area_id FROM up JOIN reporting_units r ON r.unit_id = node
          WHERE unit_level = 'area' GROUP BY 1)"""

#: The report in DuckDB's SQL, for comparison in tests.
DAILY_SITUATION_SQL = f"""WITH RECURSIVE {AREAS_SQL},
reports AS (
  SELECT * FROM (SELECT DISTINCT * FROM incident_snapshots)
  QUALIFY row_number() OVER (PARTITION BY fod_id, snapshot_date ORDER BY revision DESC, reported_at DESC, snapshot_id DESC) = 1),
opened AS (SELECT * FROM reports WHERE coalesce(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')), '') <> 'out'),
known AS (
  SELECT unit_id, snapshot_date, row_number() OVER w AS nth, last_value(acres IGNORE NULLS) OVER w AS acres,
         last_value(personnel IGNORE NULLS) OVER w AS personnel
  FROM opened WINDOW w AS (PARTITION BY fod_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING))
SELECT area_id, snapshot_date, count(*) AS open_fires, count(*) FILTER (WHERE nth = 1) AS new_fires,
       sum(acres) AS acres, sum(personnel) AS personnel
FROM known LEFT JOIN areas USING (unit_id) GROUP BY 1, 2"""
