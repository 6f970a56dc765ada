"""The archive of current records: corrections replace days, in any order of delivery."""

import datetime as dt
import itertools

import pytest

from cinderlake.plans import fire_archive as R
from cinderlake.plans import schemas as S
from cinderlake.plans.layout import MartLayout

# Made-up deliveries: day -> (FOD_ID, DISCOVERY_DOY, CONT_DOY, LATITUDE), all of 2005.
DAYS = {
    "2022-10-01": [("1", "1", "5", "1.0"), (" 2 ", "10", None, "1.0"), ("3", "9", "8", "1.0"), ("4", "1", "1", "1.0")],
    "2022-10-02": [("1", "2", "3", "1.0"), ("1", "2", "3", "n/a"), ("1", "1", "2", "9.0"), (" ", "1", "1", "1.0")],
    "2022-10-03": [("2", "12", "13", "1.0"), ("4", "x", "1", "1.0"), ("3", "9", "8", "1.0")],
}
EXPECTED = {("1", 2, 1.0), ("1", 3, 1.0), ("2", 12, 1.0), ("2", 13, 1.0), ("3", None, 1.0), ("4", 1, 1.0)}


@pytest.fixture()
def layout(tmp_path):
    return MartLayout(raw_root=str(tmp_path / "raw"), curated_root=str(tmp_path / "curated"),
                      bronze_db="r_bronze", silver_db="r_silver", gold_db="r_gold", attribute_db="r_attr")


def bronze(spark, *days):
    rows = [dict(FOD_ID=i, FIRE_YEAR="2005", DISCOVERY_DOY=d, CONT_DOY=c, LATITUDE=y, LONGITUDE="2", ExtractionDate=day)
            for day in days for i, d, c, y in DAYS[day]]
    return spark.createDataFrame([tuple(r.get(c) for c in S.BRONZE_COLUMNS) for r in rows], S.BRONZE_SCHEMA)


def stored(spark, layout):
    rows = R.read_fire_archive(spark, layout).collect()
    found = {(r.FireID, r.Date and (r.Date - dt.date(2004, 12, 31)).days, r.Latitude) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_any_order_of_delivery_gives_the_same_days(spark, layout, order):
    for k in order:
        R.merge_batch(spark, bronze(spark, list(DAYS)[k]), layout, 1_000_000)
    assert stored(spark, layout) == EXPECTED


def test_a_replay_writes_nothing(spark, layout, monkeypatch):
    for days in itertools.batched(DAYS, 2):
        bronze(spark, *days).write.mode("append").partitionBy("ExtractionDate").parquet(layout.bronze_path)
        R.update_fire_archive(spark, layout)
    assert stored(spark, layout) == EXPECTED
    monkeypatch.setattr(R, "replace_partitions", None)
    R.merge_batch(spark, bronze(spark, *DAYS), layout, 1_000_000)
    assert spark.table("r_gold.current_fireday").count() == len(EXPECTED)
