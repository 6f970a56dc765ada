import datetime as dt

from pyspark.sql import functions as F

from cinderlake.plans import incidents as I

SCHEMA = ("snapshot_id long, fod_id long, unit_id string, snapshot_date date, reported_at timestamp_ntz, "
          "revision int, status string, acres double, containment_pct int, personnel int, notes string")


def snap(i, fod, day, rev, status, acres, hour=0):
    d = dt.date(2020, 7, day)
    return (i, fod, "U", d, dt.datetime(2020, 7, day, hour), rev, status, acres, 10, 5, None)


def test_current_versions_and_split(spark):
    rows = [snap(1, 1, 1, 1, " Active", 5.0), snap(2, 1, 2, 1, "OUT ", 9.0), snap(2, 1, 2, 1, "OUT ", 9.0),
            snap(3, 2, 3, 1, None, 1.0), snap(4, 2, 3, 2, "active", 2.0, hour=1)]
    df = spark.createDataFrame(rows, SCHEMA)
    closed, open_ = I.split_open_closed(I.current_versions(I.snapshot_messages(df)))
    assert [(r.fod_id, r.status) for r in closed.collect()] == [(1, "out")]
    assert [(r.fod_id, r.revision, r.status) for r in open_.collect()] == [(2, 2, "active")]


def test_snapshot_write_replaces_only_written_days(spark, tmp_path):
    path, staging = str(tmp_path / "snap"), str(tmp_path / "staging")
    first = spark.createDataFrame([snap(1, 1, 1, 1, "active", 1.0), snap(2, 2, 2, 1, "active", 1.0)], SCHEMA)
    I.snapshot_write(spark, first, path, staging)
    late = spark.createDataFrame([snap(3, 1, 1, 2, "out", 3.0, hour=2)], SCHEMA)
    I.snapshot_write(spark, first.unionByName(late).where(F.col("snapshot_date") == dt.date(2020, 7, 1)), path,
                     staging)
    got = sorted((r.fod_id, r.snapshot_date.day) for r in spark.read.parquet(path).collect())
    assert got == [(2, 2)]


def test_archive_upsert_ignores_late_and_replayed(spark, tmp_path):
    path, staging = str(tmp_path / "archive"), str(tmp_path / "staging")
    b1 = spark.createDataFrame([snap(1, 1, 5, 1, "active", 1.0), snap(2, 2, 5, 1, "active", 1.0)], SCHEMA)
    b2 = spark.createDataFrame([snap(3, 1, 6, 1, "out", 4.0), snap(4, 2, 4, 3, "active", 0.5)], SCHEMA)
    for b in (b1, b2, b2, b1):
        I.archive_upsert(spark, b, path, staging)
    got = {r.fod_id: (r.snapshot_date.day, r.status) for r in I.read_archive(spark, path).collect()}
    assert got == {1: (6, "out"), 2: (5, "active")}


def test_orphan_unit_refs_over_tables(spark, data_dir):
    import pandas as pd

    d = f"{data_dir}/sf0.001"
    got = {r.unit_id: (r.rows, r.fires) for r in I.q_orphan_unit_refs(spark, d).collect()}
    reports = pd.read_parquet(f"{d}/fire_reports.parquet")
    units = set(pd.read_parquet(f"{d}/reporting_units.parquet")["unit_id"])
    o = reports[reports["NWCG_REPORTING_UNIT_ID"].notna() & ~reports["NWCG_REPORTING_UNIT_ID"].isin(units)]
    want = {k: (len(g), g["FOD_ID"].dropna().nunique()) for k, g in o.groupby("NWCG_REPORTING_UNIT_ID")}
    assert got == want
