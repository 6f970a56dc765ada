"""The fire mart end to end over a hand-made edge table delivered in two extraction days."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cinderlake.operators import checks
from cinderlake.plans import attribute_mart as A
from cinderlake.plans import fire_mart as M
from cinderlake.plans import schemas as S
from cinderlake.plans.layout import MartLayout

# Made-up fire records covering the edge cases: (day, FOD_ID, FIRE_YEAR, DISCOVERY_DOY, CONT_DOY, LAT, LON).
BATCH_1 = [
    ("1", "2005", "33", "35", "40.5", "-121.0"),      # ordinary, three days
    ("2", "2005", "33", "35", "40.50", "-121"),       # same key as id 1 after casting
    ("3", "2004", "59", "61", "38.9", "-120.4"),      # spans a leap day
    ("4", "2004", "366", None, "35.0", "-80.0"),      # day 366 and no end day
    ("5", "2005", "364", "2", "33.0", "-97.0"),       # crosses New Year: one row, NULL Date
    ("6", "2005", "100", "", "n/a", "-90.0"),         # latitude becomes NULL
    ("7", "2005", "100", "101", "", "-90.0"),         # blank latitude: dropped
    (None, "2005", "10", "10", "30.0", "-90.0"),      # missing id: dropped
    ("10", "", "10", "10", "30.0", "-90.0"),          # blank year: dropped, not an error
]
BATCH_2 = [
    ("1", "2005", "33", "35", "40.5", "-121.0"),      # redelivered
    ("8", "2005", "100", None, "bad", "-90.0"),       # NULL key part matches id 6
    ("1", "2005", "33", "36", "40.5", "-121.0"),      # a correction adds a second row
    ("9", "1992", "1", "1", "45.0", "-110.0"),        # very late, still accepted
]
BAD = [("20", "abc", "10", "10", "1.0", "1.0"), ("21", "2005", "0", "10", "1.0", "1.0"),
       ("22", "2005", " ", "10", "1.0", "1.0"), ("23", "2005", "366", "10", "1.0", "1.0")]


def write_tsv(root, day, name, rows):
    folder = os.path.join(root, "wildfire", "fires", day, "in")
    os.makedirs(folder, exist_ok=True)
    idx = {c: i for i, c in enumerate(S.RAW_FIELDS)}
    with open(os.path.join(folder, name), "w") as f:
        f.write("\t".join(S.RAW_FIELDS) + "\n")
        for n, (fid, year, doy, cont, lat, lon) in enumerate(rows):
            vals = [""] * len(S.RAW_FIELDS)
            vals[idx["OBJECTID"]] = str(n + 1)
            for c, v in (("FOD_ID", fid), ("FIRE_YEAR", year), ("DISCOVERY_DOY", doy), ("CONT_DOY", cont),
                         ("LATITUDE", lat), ("LONGITUDE", lon)):
                vals[idx[c]] = "" if v is None else v
            f.write("\t".join(vals) + "\n")


@pytest.fixture()
def layout(tmp_path):
    return MartLayout(raw_root=str(tmp_path / "raw"), curated_root=str(tmp_path / "curated"),
                      bronze_db="t_bronze", silver_db="t_silver", gold_db="t_gold", attribute_db="t_attr")


def sizes(spark, layout):
    return {r.table_name: r.row_count for r in M.table_sizes(spark, layout).collect()}


def test_edge_table_two_batches(spark, layout):
    write_tsv(layout.raw_root, "2022-10-01", "a.tsv", BATCH_1 + BAD)
    M.mart_refresh(spark, layout)
    write_tsv(layout.raw_root, "2022-10-02", "b.tsv", BATCH_2)
    assert sizes(spark, layout)["bronze"] == len(BATCH_1) + len(BAD)
    M.mart_refresh(spark, layout)
    assert sizes(spark, layout) == {"bronze": 17, "silver": 7, "gold": 14}

    silver = {r.FOD_ID: r for r in M.read_silver(spark, layout).collect() if r.FOD_ID != "1"}
    assert silver["3"].DiscoveryDate == dt.date(2004, 2, 28) and silver["3"].ContDate == dt.date(2004, 3, 1)
    assert silver["4"].DiscoveryDate == silver["4"].ContDate == dt.date(2004, 12, 31)
    assert silver["5"].ContDate == dt.date(2005, 1, 2)
    assert silver["6"].LATITUDE is None and "8" not in silver and "2" not in silver
    ones = [r for r in M.read_silver(spark, layout).collect() if r.FOD_ID == "1"]
    assert sorted(r.ContDate for r in ones) == [dt.date(2005, 2, 4), dt.date(2005, 2, 5)]

    gold = M.read_gold(spark, layout)
    assert gold.where(F.col("Date").isNull()).select("FireID").collect()[0][0] == "5"
    assert checks.check_grain(M.read_silver(spark, layout), gold, "Date").collect()[0].passed
    assert checks.check_unique(M.read_silver(spark, layout), S.SILVER_KEY).collect()[0].keys_unique

    reasons = sorted((r.FOD_ID, r.reason) for r in M.read_quarantine(spark, layout).collect())
    assert reasons == [("20", "year"), ("21", "discovery_day"), ("22", "discovery_day"), ("23", "discovery_day")]


def test_rerun_and_replay_add_nothing(spark, layout):
    write_tsv(layout.raw_root, "2022-10-01", "a.tsv", BATCH_1)
    first = M.mart_refresh(spark, layout).collect()
    assert {r.table_name: r.row_count for r in M.mart_refresh(spark, layout).collect()} == {
        r.table_name: r.row_count for r in first}
    write_tsv(layout.raw_root, "2022-10-01", "a-again.tsv", BATCH_1)
    after = sizes(spark, layout) | {}
    M.mart_refresh(spark, layout)
    again = sizes(spark, layout)
    assert again["bronze"] == after["bronze"] + len(BATCH_1)
    assert again["silver"] == after["silver"] and again["gold"] == after["gold"]


def table_rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_backfill_equals_incremental(spark, layout):
    write_tsv(layout.raw_root, "2022-10-01", "a.tsv", BATCH_1 + BAD)
    M.mart_refresh(spark, layout)
    write_tsv(layout.raw_root, "2022-10-02", "b.tsv", BATCH_2)
    M.mart_refresh(spark, layout)
    tables = (M.read_silver, M.read_gold, lambda *a: M.read_quarantine(*a).drop("batch_id"))
    before = [table_rows(t(spark, layout)) for t in tables]
    assert table_rows(M.mart_backfill(spark, layout)) == before[1]
    assert [table_rows(t(spark, layout)) for t in tables] == before
    assert table_rows(spark.table("t_silver.fires").select(*S.SILVER_COLUMNS)) == before[0]
    M.mart_refresh(spark, layout)
    assert [table_rows(t(spark, layout)) for t in tables] == before


def test_attribute_mart_latest_extraction_wins(spark, layout):
    write_tsv(layout.raw_root, "2022-10-01", "a.tsv", [("7", "2005", "100", "101", "1.0", "1.0")])
    M.bronze_ingest(spark, layout)
    A.attribute_mart_cleanse(spark, layout)
    write_tsv(layout.raw_root, "2022-10-02", "b.tsv", [(" 7 ", "2005", "100", "140", "1.0", "1.0")])
    M.bronze_ingest(spark, layout)
    A.attribute_mart_cleanse(spark, layout)
    A.attribute_mart_cleanse(spark, layout)
    rows = A.read_attributes(spark, layout).collect()
    assert len(rows) == 1 and rows[0].FOD_ID == "7" and rows[0].cont_doy == 140


def test_lookback_then_full_run(spark, layout):
    write_tsv(layout.raw_root, "2022-09-20", "old.tsv", BATCH_1[:2])
    write_tsv(layout.raw_root, "2022-10-03", "new.tsv", BATCH_1[2:4])
    M.bronze_ingest(spark, layout, previous_days=7, as_of="2022-10-04")
    assert sorted(r[0] for r in M.read_bronze(spark, layout).select("ExtractionDate").distinct().collect()) == [
        "2022-10-03"]
    M.bronze_ingest(spark, layout)
    days = [r[0] for r in M.read_bronze(spark, layout).groupBy("ExtractionDate").count().orderBy("ExtractionDate")
            .select("count").collect()]
    assert days == [2, 2]


def test_years_and_days_are_parsed_once_for_all_that_use_them(spark):
    bronze = spark.range(1).selectExpr(*[f"CAST(id AS STRING) AS {c}" for c in S.BRONZE_COLUMNS])
    rows = M.silver_candidates(M.loadable_rows(bronze))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("regexp_extract(") <= 6, plan  # three fields, for the rows and for their filter
