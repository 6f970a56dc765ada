"""Season outlook: how many fires each geographic area must expect per month of a coming year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.functions.dates import date_from_year_day
from cinderlake.plans.units import areas_of_units

#: Years after which an earlier year counts half, and how far an area follows the months of all areas.
HALF_LIVES = [3.0, 8.0, 20.0, 100.0]
SHARED = [0.0, 0.5, 1.0]


def monthly_fires(attributes: DataFrame, units: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """``(area_id, year, month, fires)`` with a row for every month of every area, also without fires."""
    day = date_from_year_day("fire_year", "discovery_doy", on_error="null")
    by_unit = attributes.where(F.col("fire_year").between(first_year, last_year) & day.isNotNull()).groupBy(
        "unit_id", F.col("fire_year").alias("year"), F.month(day).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    found = by_unit.join(areas_of_units(units), "unit_id").groupBy("area_id", "year", "month").agg(F.sum("n").alias("n"))
    months = units.where("unit_level = 'area'").select(
        F.col("unit_id").alias("area_id"), F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")).select(
        "area_id", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return months.join(found, ["area_id", "year", "month"], "left").select("area_id", "year", "month", F.coalesce("n", F.lit(0)).alias("fires"))


def forecasts(monthly: DataFrame, first_target: int) -> DataFrame:
    """A forecast of every year from ``first_target`` on, by each setting, from the years before it alone.

    It is the mean of the earlier years, recent ones weighing more, partly moved towards the
    area's yearly total spread over the months as in all areas together.
    """
    targets = monthly.where(F.col("year") >= first_target).withColumn("half_life", F.explode(F.array(*map(F.lit, HALF_LIVES))))
    past = monthly.select("area_id", "month", F.col("year").alias("past_year"), F.col("fires").alias("past_fires"))
    weight = F.pow(F.lit(0.5), (F.col("year") - F.col("past_year")) / F.col("half_life"))
    mean = targets.join(past, ["area_id", "month"]).where("past_year < year").groupBy("area_id", "month", "year", "half_life").agg(
        F.first("fires").alias("fires"), (F.sum(weight * F.col("past_fires")) / F.sum(weight)).alias("own"))
    total = lambda *by: F.sum("own").over(Window.partitionBy("year", "half_life", *by))
    spread = F.coalesce(F.try_divide(total("area_id") * total("month"), total()), F.lit(0.0))
    both = mean.withColumn("spread", spread).withColumn("shared", F.explode(F.array(*map(F.lit, SHARED))))
    return both.withColumn("expected", (1 - F.col("shared")) * F.col("own") + F.col("shared") * F.col("spread"))


def fire_season_outlook(attributes: DataFrame, units: DataFrame, year: int = 2021, first_year: int = 1992, trial_years: int = 10) -> DataFrame:
    """``(area_id, month, expected_fires, actual_fires)`` of ``year``, learned from the years before it.

    The setting is the one that would have forecast the last ``trial_years`` earlier years
    best, each from the years before it. Records of ``year`` only fill ``actual_fires``. After
    the first count, the tables have a row per area, year and month, however many fires there are.
    """
    tried = forecasts(monthly_fires(attributes, units, first_year, year).checkpoint(), year - trial_years).persist()
    error = F.sum(F.pow(F.col("expected") - F.col("fires"), 2))
    best = tried.where(F.col("year") < year).groupBy("half_life", "shared").agg(error.alias("error")).orderBy("error", "half_life", "shared").limit(1)
    return tried.where(F.col("year") == year).join(best, ["half_life", "shared"]).select(
        "area_id", "month", F.col("expected").alias("expected_fires"), F.col("fires").alias("actual_fires"))
