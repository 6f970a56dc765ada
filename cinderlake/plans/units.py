"""The reporting-unit tree: unit, dispatch zone, geographic area, nation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.operators.hierarchy import walk_to_root
from cinderlake.operators.medians import median_of_counts
from cinderlake.plans.incidents import incident_duration_from_log, log_events
from cinderlake.sources.tables import load_table


def unit_hierarchy_paths(units: DataFrame) -> DataFrame:
    """Each unit's root, depth, '/'-joined path from the root, and whether the walk broke."""
    return walk_to_root(units, "unit_id", "parent_unit_id").drop("ancestors")


def areas_of_units(units: DataFrame) -> DataFrame:
    """``(unit_id, area_id)``: the first unit of level 'area' on the way up from each unit, itself included."""
    above = walk_to_root(units).select("unit_id", F.posexplode("ancestors").alias("depth", "area_id"))
    areas = units.where("unit_level = 'area'").select(F.col("unit_id").alias("area_id"))
    return above.join(areas, "area_id").groupBy("unit_id").agg(F.max_by("area_id", "depth").alias("area_id"))


def unit_containment_hours(log: DataFrame, units: DataFrame) -> DataFrame:
    """Median hours from discovery to containment, per unit and all units below it.

    A fire belongs to the unit of its first ``discovered`` event. The median is taken over the
    fires themselves: counts of equal durations add up along the tree, medians would not.
    """
    found = log_events(log).where((F.col("event_type") == "discovered") & F.col("event_time").isNotNull())
    unit = found.groupBy("fod_id").agg(F.min(F.struct("event_time", "log_id", "unit_id")).alias("first")).select("fod_id", "first.unit_id")
    fires = incident_duration_from_log(log).where("hours_to_containment IS NOT NULL").join(unit, "fod_id")
    own = fires.groupBy("unit_id", F.col("hours_to_containment").alias("hours")).agg(F.count(F.lit(1)).alias("n"))
    above = walk_to_root(units).select("unit_id", F.explode("ancestors").alias("above"))
    counts = own.join(above, "unit_id").groupBy(F.col("above").alias("unit_id"), "hours").agg(F.sum("n").alias("n"))
    return units.select("unit_id", "unit_level").join(median_of_counts(counts, "unit_id", "hours"), "unit_id", "left").select(
        "unit_id", "unit_level", F.coalesce("n", F.lit(0)).cast("bigint").alias("fires"), F.col("median").alias("median_hours"))


#: The same result in DuckDB's SQL, for comparison in tests; it holds for trees of up to 20 levels.
UNIT_CONTAINMENT_SQL = """
WITH RECURSIVE events AS (SELECT DISTINCT log_id, fod_id, event_type, event_time, unit_id FROM incident_log WHERE event_time IS NOT NULL),
fires AS (SELECT fod_id, arg_min(unit_id, (event_time, log_id)) FILTER (WHERE event_type = 'discovered') AS unit_id,
                 epoch_us(min(event_time) FILTER (WHERE event_type = 'contained'))
                 - epoch_us(min(event_time) FILTER (WHERE event_type = 'discovered')) AS us FROM events GROUP BY 1),
above AS (SELECT unit_id, unit_id AS node, [unit_id] AS seen FROM reporting_units
          UNION ALL SELECT a.unit_id, p.unit_id, list_append(a.seen, p.unit_id) FROM above a
          JOIN reporting_units u ON u.unit_id = a.node JOIN reporting_units p ON p.unit_id = u.parent_unit_id
          WHERE NOT list_contains(a.seen, p.unit_id) AND len(a.seen) < 20)
SELECT r.unit_id, r.unit_level, count(f.us) AS fires, median(f.us / 3600000000.0) AS median_hours
FROM reporting_units r LEFT JOIN above a ON a.node = r.unit_id LEFT JOIN fires f ON f.unit_id = a.unit_id AND f.us IS NOT NULL
GROUP BY 1, 2"""


def q_unit_containment_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_containment_hours(load_table(spark, tables_dir, "incident_log"), load_table(spark, tables_dir, "reporting_units"))


def q_unit_hierarchy_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_hierarchy_paths(load_table(spark, tables_dir, "reporting_units"))
