"""Reports by geographic area, the season outlook, and units found by location."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from cinderlake.plans import schemas as S
from cinderlake.plans.outlook import fire_season_outlook
from cinderlake.plans.situation import daily_situation_report
from cinderlake.plans.unit_location import unit_from_location
from cinderlake.plans.units import areas_of_units

UNITS = "unit_id string, unit_level string, parent_unit_id string, centroid_lat double, centroid_lon double"
# A made-up tree: C's zone doesn't exist.
TREE = [("N", "nation", None, 0.0, 0.0), ("A1", "area", "N", 0.0, 0.0), ("A2", "area", "N", 0.0, 0.0), ("Z", "zone", "A1", 0.0, 0.0),
        ("A", "unit", "Z", 10.0, 10.0), ("B", "unit", "A2", 10.0, 12.0), ("B2", "unit", "A2", 10.0, 12.0),
        ("C", "unit", "gone", -5.0, 179.9), ("D", "unit", "A2", None, 11.0)]


@pytest.fixture(scope="module")
def units(spark):
    return spark.createDataFrame(TREE, UNITS)


def test_area_of_each_unit(units):
    assert dict(map(tuple, areas_of_units(units).collect())) == {"A1": "A1", "A2": "A2", "Z": "A1", "A": "A1", "B": "A2", "B2": "A2", "D": "A2"}


def test_situation_report_fills_gaps_from_earlier_reports(spark, units):
    day = lambda n: dt.date(2020, 5, n)
    rows = [  # snapshot_id, fod_id, unit_id, day, revision, status, acres, personnel
        (1, 1, "A", 1, 1, "active", 5.0, 7), (1, 1, "A", 1, 1, "active", 5.0, 7), (2, 1, "A", 2, 1, "active", 9.0, 9),
        (3, 1, "A", 2, 2, None, None, None), (4, 1, "A", 3, 1, " OUT", 100.0, 1), (5, 1, "B", 9, 1, "active", None, 3),
        (6, 2, "A", 2, 1, "contained", None, None), (7, 3, "C", 2, 1, "active", 1.5, None)]
    at = dt.datetime(2020, 6, 1)
    snapshots = spark.createDataFrame(
        [(i, f, u, day(d), at, r, s, a, None, p, None) for i, f, u, d, r, s, a, p in rows],
        "snapshot_id long, fod_id long, unit_id string, snapshot_date date, reported_at timestamp_ntz, revision int, status string, "
        "acres double, containment_pct int, personnel int, notes string")
    assert set(map(tuple, daily_situation_report(snapshots, units).collect())) == {
        ("A1", day(1), 1, 1, 5.0, 7), ("A1", day(2), 2, 1, 5.0, 7), (None, day(2), 1, 1, 1.5, None), ("A2", day(9), 1, 0, 5.0, 3)}


def attributes(spark, rows):
    """Attribute records from (FOD_ID, unit_id, fire_year, discovery_doy)."""
    made = [dict(FOD_ID=i, unit_id=u, fire_year=y, discovery_doy=d) for i, u, y, d in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in S.ATTRIBUTE_COLUMNS) for r in made], S.ATTRIBUTE_SCHEMA)


def test_outlook_learns_the_season_and_ignores_the_year_itself(spark, units):
    season = lambda year: [("x", "A", year, 200 + k) for k in range(8)] + [("x", "B", year, 20), ("x", "C", year, 20), ("x", None, year, 20), ("x", "A", year, 400)]
    past = [r for year in range(2008, 2021) for r in season(year)]
    quiet, busy = (fire_season_outlook(attributes(spark, past + now), units, first_year=2008, trial_years=4).collect()
                   for now in ([], [("x", "A", 2021, 1)] * 50))
    assert len(quiet) == 24
    expected = {(r.area_id, r.month): r.expected_fires for r in quiet}
    assert expected == pytest.approx({(r.area_id, r.month): r.expected_fires for r in busy})
    assert {k: round(v, 6) for k, v in expected.items() if v} == {("A1", 7): 8.0, ("A2", 1): 1.0}
    assert {(r.area_id, r.month): r.actual_fires for r in busy if r.actual_fires} == {("A1", 1): 50}


def test_nearest_unit_equals_brute_force(spark, units):
    places = [(float(y), float(x)) for y in (-90, -5.1, 0, 9.9, 10, 90) for x in (-180, -179.95, 10.9, 11, 11.1, 180)]
    rows = [(None, None, y, x, str(n)) for n, (y, x) in enumerate(places)]
    rows += [(None, None, 91.0, 0.0, "far"), (None, None, None, 0.0, "nowhere"), (None, None, 1.0, 1.0, " known "), (None, None, 10.0, 10.0, "unknown")]
    known = attributes(spark, [("known", "A", 2005, 1), ("unknown", "a", 2005, 1), ("0", None, 2005, 1)])
    got = {r.FOD_ID: (r.unit_id, r.distance_km) for r in unit_from_location(spark.createDataFrame(rows, S.SILVER_SCHEMA), known, units).collect()}

    def km(a, b):
        (y, x), (v, u) = (map(math.radians, p) for p in (a, b))
        dot = math.sin(y) * math.sin(v) + math.cos(y) * math.cos(v) * math.cos(x - u)
        return round(6371 * math.acos(max(-1, min(1, dot))), 4)

    spots = {u: (lat, lon) for u, level, _, lat, lon in TREE if level == "unit" and lat is not None}
    assert set(got) == {str(n) for n in range(len(places))} | {"unknown"}
    for n, place in enumerate(places):
        best = min(km(place, p) for p in spots.values())
        unit, distance = got[str(n)]
        assert distance == pytest.approx(best, abs=1e-3) and km(place, spots[unit]) == pytest.approx(best, abs=1e-3) and unit != "B2"
    assert got["unknown"] == ("A", 0.0)
