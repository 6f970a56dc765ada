"""Repairs raw fire rows from their own redundant fields.

A raw row states its dates twice, as year and day number and as Julian day, and its place
twice, as two numbers and as a point. Where the first statement is missing or damaged, the
second one takes its place, so that the row isn't lost to the mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.functions.dates import date_from_julian_day, date_from_year_day, is_valid_day
from cinderlake.functions.text import lenient_int, work_out_once

#: Raw fields that repairs read beside those of silver.
REPAIR_INPUT = ["DISCOVERY_DATE", "CONT_DATE", "Shape"]

POINT_TEXT = r"(?i)^\s*POINT\s*\(\s*(\S+)\s+([^\s)]+)\s*\)\s*$"


def _coordinate(field: str, place: int) -> Column:
    """The field itself, or the point's coordinate where the field is no number and the point has one."""
    number = F.trim(F.col(field)).try_cast("double")
    spare = F.regexp_extract("Shape", POINT_TEXT, place)
    return F.when((number.isNull() | F.isnan(number)) & spare.try_cast("double").isNotNull(), spare).otherwise(F.col(field))


def parse_repaired(rows: DataFrame, rollover: bool = False) -> DataFrame:
    """Loadable raw rows with DiscoveryDate, ContDate and a quarantine ``reason``, as the mart adds them, from repaired fields.

    LATITUDE and LONGITUDE are repaired in place. Where the redundant field is missing or
    unreadable too, the mart's rule for the original value holds: the row is dropped for a blank
    required field, set aside for an invalid date, or keeps its unreadable coordinate.
    """
    blank = lambda c: F.coalesce(F.col(c) == "", F.lit(True))
    absent = lambda value: F.coalesce(value == "", F.lit(True))

    def repaired(read: Column) -> Column:
        year, doy, cont = read["year"], read["doy"], read["cont"]
        discovered = F.coalesce(date_from_year_day(year, doy, on_error="null"), read["discovered"])
        undated = discovered.isNull() & (blank("FIRE_YEAR") | blank("DISCOVERY_DOY"))
        loadable = ~(blank("FOD_ID") | absent(read["latitude"]) | absent(read["longitude"]) | undated)
        return F.struct(discovered.alias("discovered"), loadable.alias("loadable"), year.alias("year"), cont.alias("cont"),
                        read["contained"].alias("contained"), read["latitude"].alias("latitude"), read["longitude"].alias("longitude"))

    def dated(row: Column) -> Column:
        discovered, cont = row["discovered"], row["cont"]
        start = F.year(discovered)
        year = start + (cont < F.dayofyear(discovered)).cast("int") if rollover else start
        stated = F.when(is_valid_day(start, cont), date_from_year_day(year, cont, on_error="null"))
        contained = F.coalesce(stated, row["contained"], F.when(blank("CONT_DOY"), discovered))
        no_day = F.when(row["year"].between(1, 9999), "discovery_day").otherwise("year")
        reason = F.when(discovered.isNull(), no_day).when(contained.isNull(), "containment_day")
        return F.struct(row["loadable"].alias("loadable"), row["latitude"].alias("LATITUDE"), row["longitude"].alias("LONGITUDE"),
                        discovered.alias("DiscoveryDate"), contained.alias("ContDate"), reason.alias("reason"))

    read = {"year": lenient_int("FIRE_YEAR"), "doy": lenient_int("DISCOVERY_DOY"), "cont": lenient_int("CONT_DOY"),
            "discovered": date_from_julian_day("DISCOVERY_DATE"), "contained": date_from_julian_day("CONT_DATE"),
            "latitude": _coordinate("LATITUDE", 2), "longitude": _coordinate("LONGITUDE", 1)}
    row = work_out_once({"row": work_out_once(read, repaired)}, lambda found: dated(found["row"]))
    kept = [F.col(f"_row.{c}").alias(c) if c in ("LATITUDE", "LONGITUDE") else F.col(c) for c in rows.columns if c not in REPAIR_INPUT]
    return rows.withColumn("_row", row).where("_row.loadable").select(*kept, "_row.DiscoveryDate", "_row.ContDate", "_row.reason")
