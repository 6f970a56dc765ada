"""Assigns fires without a known reporting unit to the nearest one."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.functions.text import trim_ws

EARTH_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def fires_without_unit(silver: DataFrame, attributes: DataFrame, units: DataFrame) -> DataFrame:
    """Silver rows with usable coordinates whose fire has no record, no unit, or one missing from ``units``."""
    known = attributes.join(units.select("unit_id"), "unit_id", "left_semi").select(F.col("FOD_ID").alias("known_id"))
    usable = F.col("LATITUDE").between(-90, 90) & F.col("LONGITUDE").between(-180, 180)
    return silver.where(usable).join(known, trim_ws("FOD_ID") == F.col("known_id"), "left_anti")


def unit_from_location(silver: DataFrame, attributes: DataFrame, units: DataFrame, cell: float = 0.25, most_units: int = 100_000) -> DataFrame:
    """The nearest unit of each silver row without a known one, and its great-circle distance; ties go to the smaller id.

    Fires are first grouped into cells of ``cell`` degrees. A cell, of which there are at most a
    million, is compared with all units once and keeps those that can be nearest to some point in it; a fire is compared
    with these only. The dimension of units travels as one value, so more than ``most_units`` stop the job.
    """
    fires = fires_without_unit(silver, attributes, units)
    places = units.where("unit_level = 'unit' AND centroid_lat IS NOT NULL AND centroid_lon IS NOT NULL")
    every = places.agg(F.when(F.count(F.lit(1)) > most_units, F.raise_error(F.lit("too many units for one value"))).otherwise(
        F.collect_list(F.struct("unit_id", "centroid_lat", "centroid_lon")))).scalar()

    fires = fires.withColumns({"row": F.floor(F.col("LATITUDE") / cell), "col": F.floor(F.col("LONGITUDE") / cell)})
    middle = [(F.col(c) + 0.5) * cell for c in ("row", "col")]
    far = F.transform("every", lambda u: F.struct(great_circle_km(*middle, u.centroid_lat, u.centroid_lon).alias("km"), u.alias("unit")))
    across = 2 * EARTH_KM * math.radians(cell) + 0.001  # twice the way from a cell's middle to its farthest point, at most
    cells = fires.select("row", "col").distinct().withColumn("every", every).select("row", "col", far.alias("far"))
    within = F.transform(F.array(F.array_min("far")), lambda best: F.filter("far", lambda u: u.km <= best.km + across))  # finds the best once
    near = cells.select("row", "col", within[0].unit.alias("near"))

    nearest = F.array_min(F.transform("near", lambda u: F.struct(
        great_circle_km(F.col("LATITUDE"), F.col("LONGITUDE"), u.centroid_lat, u.centroid_lon).alias("km"), u.unit_id.alias("unit_id"))))
    return fires.join(near, ["row", "col"]).withColumn("nearest", nearest).where("nearest IS NOT NULL").select(
        "DiscoveryDate", "ContDate", "LATITUDE", "LONGITUDE", "FOD_ID", "nearest.unit_id", F.col("nearest.km").alias("distance_km"))
