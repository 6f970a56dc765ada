"""Raw files with unusual content or dates, and jobs that were stopped half-way."""

import os
import time

import pytest
from pyspark.sql import functions as F

from cinderlake import storage
from cinderlake.functions.text import path_from
from cinderlake.plans import fire_mart as M
from cinderlake.plans import schemas as S
from cinderlake.plans.incidents import incident_duration_from_log
from cinderlake.plans.layout import MartLayout
from cinderlake.streaming.replace import replace_partitions


@pytest.fixture()
def layout(tmp_path):
    return MartLayout(raw_root=str(tmp_path / "raw"), curated_root=str(tmp_path / "curated"),
                      bronze_db="d_bronze", silver_db="d_silver", gold_db="d_gold", attribute_db="d_attr")


def deliver(layout, day, **fields):
    """One made-up record in a file of its own."""
    folder = os.path.join(layout.raw_root, "wildfire", "fires", day, "in")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{len(os.listdir(folder))}.tsv")
    own = dict(FOD_ID="1", FIRE_YEAR="2005", DISCOVERY_DOY="33", CONT_DOY="34", LATITUDE="40.5", LONGITUDE="-121.0") | fields
    with open(path, "w") as f:
        f.write("\t".join(S.RAW_FIELDS) + "\n" + "\t".join(own.get(c, "") for c in S.RAW_FIELDS) + "\n")
    return path


def test_a_file_with_an_old_date_is_not_skipped(spark, layout):
    deliver(layout, "2022-10-01")
    old = deliver(layout, "2022-09-01", FOD_ID="2")
    long_ago = time.time() - 20 * 86_400
    os.utime(old, (long_ago, long_ago))
    M.bronze_ingest(spark, layout, previous_days=2, as_of="2022-10-01")
    assert M.read_bronze(spark, layout).count() == 1
    M.bronze_ingest(spark, layout)
    assert M.read_bronze(spark, layout).count() == 2


def test_quotes_and_blanks_are_text(spark, layout):
    deliver(layout, "2022-10-01", FIRE_NAME='"X"', STATE="CA", OBJECTID=" 3", FIRE_SIZE=" 0.5 ")
    deliver(layout, "2022-10-01", FIRE_NAME='"open', STATE="NV", OBJECTID="4")
    M.bronze_ingest(spark, layout)
    M.typed_ingest(spark, layout, f"{layout.curated_root}/typed", f"{layout.curated_root}/typed_checkpoint")
    for table in (M.read_bronze(spark, layout), spark.read.parquet(f"{layout.curated_root}/typed"), M.widened_scan(spark, layout)):
        assert {(r.FIRE_NAME, r.STATE) for r in table.collect()} == {('"X"', "CA"), ('"open', "NV")}
    assert {r.OBJECTID for r in M.read_bronze(spark, layout).collect()} == {" 3", "4"}
    assert {(r.OBJECTID, r.FIRE_SIZE) for r in spark.read.parquet(f"{layout.curated_root}/typed").collect()} == {(3, 0.5), (4, None)}


@pytest.mark.parametrize("table", ["silver", "gold"])
def test_a_half_applied_replacement_loses_no_later_row(spark, layout, monkeypatch, table):
    for k in range(2):
        deliver(layout, "2022-10-01", FOD_ID=str(k), DISCOVERY_DOY="33", LATITUDE=str(40 + k))
    M.mart_refresh(spark, layout)
    path, staging, schema, column = {
        "silver": (layout.silver_path, layout.silver_staging, S.SILVER_SCHEMA, "DiscoveryDate"),
        "gold": (layout.gold_path, layout.gold_staging, S.GOLD_SCHEMA, None)}[table]
    whole = spark.read.schema(schema).parquet(path)
    rows = whole.count()

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr("cinderlake.streaming.replace._apply", stop)
    with pytest.raises(KeyboardInterrupt):
        replace_partitions(spark, whole, path, staging, schema, column)
    monkeypatch.undo()
    storage.delete_tree(spark, path)  # the overwrite had emptied the table when it stopped

    deliver(layout, "2022-10-02", FOD_ID="9", LATITUDE="50")
    M.mart_refresh(spark, layout)
    M.mart_refresh(spark, layout)
    assert M.read_silver(spark, layout).count() == 3
    assert M.read_gold(spark, layout).count() == 6 and rows in (2, 4)


def test_path_below_a_folder_of_the_same_name(spark):
    path = spark.range(1).select(path_from(F.lit("/wildfire/lake/wildfire/fires/a.tsv"), "wildfire/")).first()[0]
    assert path == "wildfire/fires/a.tsv"


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    rows = [(1, "a", "discovered", "2022-03-12 12:00:00"), (2, "a", "contained", "2022-03-13 12:00:00")]
    log = spark.createDataFrame(rows, "log_id long, fod_id string, event_type string, t string").select(
        "*", F.col("t").cast("timestamp_ntz").alias("event_time"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert incident_duration_from_log(log).first().hours_to_containment == 24.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
