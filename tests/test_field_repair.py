"""Silver with fields repaired from the same raw row: each rule by hand, and as a lasting option of the mart."""

import datetime as dt

from cinderlake.plans import fire_mart as M
from cinderlake.plans import schemas as S
from cinderlake.plans.generations import current
from cinderlake.plans.layout import MartLayout

FIELDS = ["FOD_ID", "FIRE_YEAR", "DISCOVERY_DOY", "CONT_DOY", "LATITUDE", "LONGITUDE", "DISCOVERY_DATE", "CONT_DATE", "Shape"]
D = dt.date
POINT = "POINT (-90.5 30.25)"
# Made-up rows; 2453371.5 is 2005-01-01 and 2453736.5 is 2006-01-01.
ROWS = [
    ("whole", "2005", "2", "3", "1.0", "2.0", "2453736.5", "2453736.5", POINT),
    ("no year", None, "2", "3", "1.0", "2.0", "2453371.5", None, POINT),
    ("bad day", "2005", "366", "", "1.0", "2.0", " 2453372.9 ", "2453736.5", None),
    ("bad containment", "2005", "1", "x", "1.0", "2.0", None, "2453736.5", None),
    ("not contained", "2005", "1", None, "1.0", "2.0", None, "soon", None),
    ("no place", "2005", "1", "1", "n/a", "", None, None, POINT),
    ("unreadable place", "2005", "1", "1", "n/a", "2.0", None, None, "POINT (x y)"),
    ("dropped: no place", "2005", "1", "1", "", "2.0", None, None, "POINT EMPTY"),
    ("dropped: no date", "", "1", "1", "1.0", "2.0", "unk", None, None),
    ("", "2005", "1", "1", "1.0", "2.0", None, None, POINT),
    ("set aside: year", "unk", "1", "1", "1.0", "2.0", "1e99", None, None),
    ("set aside: day", "2005", "0", "1", "1.0", "2.0", None, None, None),
    ("set aside: containment", "2005", "1", "400", "1.0", "2.0", None, "NaN", None),
]
SILVER = {
    "whole": (D(2005, 1, 2), D(2005, 1, 3), 1.0, 2.0), "no year": (D(2005, 1, 1), D(2005, 1, 3), 1.0, 2.0),
    "bad day": (D(2005, 1, 2), D(2006, 1, 1), 1.0, 2.0), "bad containment": (D(2005, 1, 1), D(2006, 1, 1), 1.0, 2.0),
    "not contained": (D(2005, 1, 1), D(2005, 1, 1), 1.0, 2.0), "no place": (D(2005, 1, 1), D(2005, 1, 1), 30.25, -90.5),
    "unreadable place": (D(2005, 1, 1), D(2005, 1, 1), None, 2.0),
}
SET_ASIDE = {"set aside: year": "year", "set aside: day": "discovery_day", "set aside: containment": "containment_day"}


def deliver(spark, layout, day, rows):
    values = [dict(zip(FIELDS, r), ExtractionDate=day, FileSource=f"{day}.tsv") for r in rows]
    bronze = spark.createDataFrame([tuple(v.get(c) for c in S.BRONZE_COLUMNS) for v in values], S.BRONZE_SCHEMA)
    bronze.write.mode("append").partitionBy("ExtractionDate").parquet(layout.bronze_path)


def test_rebuild_and_later_runs_repair_fields(spark, tmp_path):
    layout = MartLayout(raw_root=str(tmp_path / "raw"), curated_root=str(tmp_path / "curated"),
                        bronze_db="f_bronze", silver_db="f_silver", gold_db="f_gold", attribute_db="f_attr")
    deliver(spark, layout, "2022-10-01", ROWS)
    found = {r.FOD_ID: tuple(r)[:4] for r in M.switch_repair(spark, layout).collect()}
    assert found == SILVER
    assert {r.FOD_ID: r.reason for r in M.read_quarantine(spark, layout).collect()} == SET_ASIDE

    deliver(spark, layout, "2022-10-02", [("late", None, None, None, None, None, "2453371.5", "2453372.5", POINT)])
    M.silver_cleanse(spark, layout)
    assert current(spark, layout).repair
    found = {r.FOD_ID: tuple(r)[:4] for r in M.read_silver(spark, layout).collect()}
    assert found == SILVER | {"late": (D(2005, 1, 1), D(2005, 1, 2), 30.25, -90.5)}


def test_rollover_moves_a_repaired_fire_s_containment_past_new_year(spark):
    row = dict(zip(FIELDS, ("1", None, None, "2", "1.0", "2.0", "2453735.5", None, None)), ExtractionDate="2022-10-01")
    bronze = spark.createDataFrame([tuple(row.get(c) for c in S.BRONZE_COLUMNS)], S.BRONZE_SCHEMA)
    ends = [M.loadable_rows(bronze, rollover=r, repair=True).first().ContDate for r in (False, True)]
    assert ends == [D(2005, 1, 2), D(2006, 1, 2)]


def test_repaired_fields_are_parsed_once_for_all_that_use_them(spark):
    bronze = spark.range(1).selectExpr(*[f"CAST(id AS STRING) AS {c}" for c in S.BRONZE_COLUMNS])
    plan = M.silver_candidates(M.loadable_rows(bronze, repair=True))._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("[+-]?[0-9]+") <= 9, plan  # three numbers, for the rows and for two filters
