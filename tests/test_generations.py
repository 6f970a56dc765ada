"""Rebuilding the mart: New Year rollover, withdrawn deliveries, and rebuilds that fail."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinderlake.plans import fire_mart as M
from cinderlake.plans import schemas as S
from cinderlake.plans.generations import current
from cinderlake.plans.layout import MartLayout
from tests.test_fire_mart import BATCH_1, BATCH_2, table_rows, write_tsv


@pytest.fixture()
def layout(tmp_path):
    return MartLayout(raw_root=str(tmp_path / "raw"), curated_root=str(tmp_path / "curated"),
                      bronze_db="n_bronze", silver_db="n_silver", gold_db="n_gold", attribute_db="n_attr")


def tables(spark, layout):
    return table_rows(M.read_silver(spark, layout)), table_rows(M.read_gold(spark, layout))


def test_rollover_fills_the_days_across_new_year_and_lasts(spark, layout):
    write_tsv(layout.raw_root, "2022-10-01", "a.tsv", BATCH_1 + [("30", "2005", "365", "400", "1.0", "1.0")])
    M.mart_refresh(spark, layout)
    silver, gold = tables(spark, layout)
    switched = M.switch_rollover(spark, layout)
    days = sorted(r.Date for r in switched.where("FireID = '5'").collect())
    assert days == [dt.date(2005, 12, 30) + dt.timedelta(days=k) for k in range(4)]
    assert switched.where("Date IS NULL").isEmpty()
    assert M.read_quarantine(spark, layout).select("FOD_ID").collect() == [("30",)]
    new = tables(spark, layout)
    assert [r for r in new[1] if r[0] != "5"] == [r for r in gold if r[0] != "5"]
    assert sorted(r[4] for r in new[0]) == sorted(r[4] for r in silver)

    write_tsv(layout.raw_root, "2022-10-02", "b.tsv", [("31", "2003", "365", "1", "2.0", "2.0")])
    M.mart_refresh(spark, layout)
    assert sorted(r.Date for r in M.read_gold(spark, layout).where("FireID = '31'").collect()) == [dt.date(2003, 12, 31), dt.date(2004, 1, 1)]
    assert table_rows(M.switch_rollover(spark, layout, False).where("FireID != '31'")) == gold


def test_a_failed_rebuild_changes_nothing(spark, layout, monkeypatch):
    write_tsv(layout.raw_root, "2022-10-01", "a.tsv", BATCH_1)
    M.mart_refresh(spark, layout)
    before = tables(spark, layout)

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(M, "publish", stop)
    for rebuild in (M.switch_rollover, lambda *a: M.withdraw_extraction_day(*a, "2022-10-01")):
        with pytest.raises(KeyboardInterrupt):
            rebuild(spark, layout)
        assert tables(spark, layout) == before and M.read_bronze(spark, layout).count() == len(BATCH_1)
    monkeypatch.undo()
    M.switch_rollover(spark, layout)
    assert current(spark, layout).rollover and M.read_gold(spark, layout).where("Date IS NULL").isEmpty()


def test_a_withdrawn_day_leaves_no_trace(spark, layout, tmp_path):
    other = MartLayout(raw_root=str(tmp_path / "raw2"), curated_root=str(tmp_path / "curated2"),
                       bronze_db="o_bronze", silver_db="o_silver", gold_db="o_gold", attribute_db="o_attr")
    faulty = [("0", "2005", "33", "35", "40.5", "-121.0"), ("40", "2001", "5", "9", "3.0", "3.0"), ("41", "x", "5", "9", "3.0", "3.0")]
    write_tsv(layout.raw_root, "2022-10-01", "faulty.tsv", faulty)
    for one in (layout, other):
        write_tsv(one.raw_root, "2022-10-02", "a.tsv", BATCH_1)
        write_tsv(one.raw_root, "2022-10-03", "b.tsv", BATCH_2)
        M.mart_refresh(spark, one)
    assert {"0", "40"} <= {r.FOD_ID for r in M.read_silver(spark, layout).collect()}

    for _ in range(2):  # the second time changes nothing
        M.withdraw_extraction_day(spark, layout, "2022-10-01")
        assert tables(spark, layout) == tables(spark, other)
        assert current(spark, layout).generation == 1
    M.mart_refresh(spark, layout)
    assert tables(spark, layout) == tables(spark, other)
    assert M.read_quarantine(spark, layout).isEmpty()
    assert M.read_bronze(spark, layout).count() == spark.table("n_bronze.fires").count() == len(BATCH_1 + BATCH_2)

    write_tsv(layout.raw_root, "2022-10-01", "corrected.tsv", faulty[1:2])
    M.mart_refresh(spark, layout)
    assert M.read_silver(spark, layout).where("FOD_ID = '40'").count() == 1
    assert M.read_bronze(spark, layout).where(F.col("ExtractionDate") == "2022-10-01").count() == 1
    assert table_rows(M.mart_backfill(spark, layout)) == tables(spark, layout)[1]
    M.withdraw_extraction_day(spark, layout, "2022-10-01")
    assert tables(spark, layout) == tables(spark, other)
