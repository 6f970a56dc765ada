"""Attribute history: late, repeated and reordered days give the same versions."""

import itertools

import pytest

from cinderlake.plans import attribute_history as H
from cinderlake.plans import attribute_mart as A
from cinderlake.plans import schemas as S
from cinderlake.plans.layout import MartLayout


@pytest.fixture()
def layout(tmp_path):
    return MartLayout(raw_root=str(tmp_path / "raw"), curated_root=str(tmp_path / "curated"),
                      bronze_db="v_bronze", silver_db="v_silver", gold_db="v_gold", attribute_db="v_attr")


# Made-up deliveries: day -> (FOD_ID, CONT_DOY, FIRE_SIZE, FIRE_NAME).
DAYS = {
    "2022-10-01": [("1", "10", "1.0", "Old"), (" 2 ", None, None, None)],
    "2022-10-02": [("1", "12", "1.0", "Old"), ("1", "11", "9.0", "Other row of the day"), ("2", "x", "", " ")],
    "2022-10-03": [("1", "10", "1.0", "Old"), ("3", "1", "2.5", "b"), ("3", "1", "2.5", "a"), ("", "1", "1", "no id")],
    "2022-10-04": [("1", "10.0", "1", " Old "), ("2", "5", None, None)],
}
EXPECTED = [
    ("1", 1, "2022-10-01", "2022-10-02", 10, 1.0, "Old"), ("1", 2, "2022-10-02", "2022-10-03", 12, 1.0, "Old"),
    ("1", 3, "2022-10-03", None, 10, 1.0, "Old"), ("2", 1, "2022-10-01", "2022-10-04", None, None, None),
    ("2", 2, "2022-10-04", None, 5, None, None), ("3", 1, "2022-10-03", None, 1, 2.5, "b"),
]


def bronze(spark, *days):
    rows = [{"FOD_ID": i, "CONT_DOY": c, "FIRE_SIZE": s, "FIRE_NAME": n, "ExtractionDate": d} for d in days for i, c, s, n in DAYS[d]]
    return spark.createDataFrame([tuple(r.get(c) for c in S.BRONZE_COLUMNS) for r in rows], S.BRONZE_SCHEMA)


def stored(spark, layout):
    rows = H.read_history(spark, layout).select("FOD_ID", "version", "valid_from", "valid_to", "cont_doy", "fire_size", "fire_name")
    return sorted(map(tuple, rows.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2, 1), (2, 3, 0, 0, 1)])
def test_any_order_of_delivery_gives_the_same_history(spark, layout, order):
    days = list(DAYS)
    for k in order:
        H.merge_batch(spark, bronze(spark, days[k]), layout, 1_000_000)
    assert stored(spark, layout) == EXPECTED


def test_the_stream_takes_each_row_once_and_ends_at_the_current_record(spark, layout):
    for days in itertools.batched(DAYS, 2):
        bronze(spark, *days).write.mode("append").partitionBy("ExtractionDate").parquet(layout.bronze_path)
        H.fire_attribute_history(spark, layout)
    H.fire_attribute_history(spark, layout)
    assert stored(spark, layout) == EXPECTED
    history = H.read_history(spark, layout)
    latest = A.latest_records(A.attribute_rows(bronze(spark, *DAYS))).select(*S.ATTRIBUTE_COLUMNS).where("FOD_ID != '3'")
    assert sorted(map(str, H.attributes_as_of(history, "2022-10-09").where("FOD_ID != '3'").collect())) == sorted(map(str, latest.collect()))
    assert {r.FOD_ID: r.cont_doy for r in H.attributes_as_of(history, "2022-10-02").collect()} == {"1": 12, "2": None}
