"""Closed live fires against the archive, and live fires by day."""

import datetime as dt
import os

import duckdb
import pytest

from cinderlake.functions.sql import register_day_table_function, sql_in
from cinderlake.plans import live_archive as R
from tests.test_incidents import SCHEMA, snap

LOG = "log_id long, fod_id long, event_type string, event_time timestamp_ntz"
ATTRIBUTES = "FOD_ID string, fire_year int, discovery_doy int, cont_doy int, fire_size double"


def events(*fires):
    """Made-up log events: (fire, type, time)."""
    return [(n, *fire) for n, fire in enumerate(fires)]


def test_reconciliation_covers_each_missing_side(spark):
    snapshots = spark.createDataFrame(
        [snap(n, n, 1, 1, "active" if n == 9 else "out", None if n == 5 else 10.0) for n in range(1, 10)], SCHEMA)
    log = spark.createDataFrame(events(
        (1, "discovered", dt.datetime(2019, 12, 30, 23, 59)), (1, "contained", dt.datetime(2020, 1, 3, 0, 1)),
        (2, "discovered", dt.datetime(2020, 3, 1)), (3, "contained", dt.datetime(2020, 3, 1)),
        (4, "discovered", dt.datetime(2020, 3, 1)), (4, "contained", dt.datetime(2020, 3, 2)),
        (6, "discovered", dt.datetime(2019, 3, 1)), (6, "contained", dt.datetime(2019, 3, 2)),
        (7, "discovered", dt.datetime(2019, 12, 31)), (7, "contained", dt.datetime(2020, 12, 31))), LOG)
    attributes = spark.createDataFrame([
        ("1", 2019, 363, 2, 4.0),        # contained after New Year
        ("2", 2020, 60, None, None),     # 29 February; neither contained nor measured
        ("3", 2020, 60, 61, 12.0),       # the log lacks its discovery
        ("5", 2020, 60, 61, 1.0),        # no events and no acres on the live side
        ("6", 2019, 366, 60, 10.0),      # no day 366 in 2019, so no containment either
        ("7", 2019, 365, 366, 10.0),     # no day 366 in 2019
        ("08", 2020, 1, 1, 1.0),         # another id than 8
        ("9", 2020, 1, 1, 1.0)], ATTRIBUTES)
    got = {r[0]: tuple(r)[1:] for r in R.live_archive_reconciliation(snapshots, log, attributes).collect()}
    assert got == {
        1: (True, 6.0, 1, 1), 2: (True, None, 1, None), 3: (True, -2.0, None, None), 4: (False, None, None, None),
        5: (True, None, None, None), 6: (True, 0.0, None, None), 7: (True, 0.0, 0, None), 8: (False, None, None, None)}


def test_live_fires_by_day(spark):
    log = spark.createDataFrame(events(
        (1, "discovered", dt.datetime(2020, 2, 28, 12)), (1, "contained", dt.datetime(2020, 3, 1, 1)),
        (2, "discovered", dt.datetime(2020, 5, 5)),
        (3, "discovered", dt.datetime(2020, 5, 5)), (3, "contained", dt.datetime(2020, 5, 4)),
        (4, "contained", dt.datetime(2020, 5, 4))), LOG)
    before = spark.catalog.currentDatabase()
    rows = R.live_fire_days(spark, log, "t_live_days").select("fod_id", "Date").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, dt.date(2020, 2, 28)), (1, dt.date(2020, 2, 29)), (1, dt.date(2020, 3, 1)), (2, dt.date(2020, 5, 5)), (3, None)]
    assert spark.catalog.currentDatabase() == before


def test_day_table_function_persists_and_rejects_null(spark):
    register_day_table_function(spark, "t_live_days")
    register_day_table_function(spark, "t_live_days")
    later = spark.newSession()
    assert sql_in(later, "t_live_days", "SELECT * FROM each_day(DATE'2021-12-31', DATE'2022-01-01')").count() == 2
    assert sql_in(later, "t_live_days", "SELECT * FROM each_day(DATE'2022-01-02', DATE'2022-01-01')").count() == 0
    with pytest.raises(Exception, match="non-NULL"):
        sql_in(later, "t_live_days", "SELECT * FROM each_day(DATE'2022-01-02', NULL)").collect()


def test_live_fire_days_match_reference_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW incident_log AS SELECT * FROM read_parquet('{folder}/incident_log.parquet')")
    want = con.execute(R.LIVE_FIRE_DAYS_SQL).fetchall()
    assert sorted(map(tuple, R.q_live_fire_days(spark, folder).collect()), key=str) == sorted(want, key=str)
