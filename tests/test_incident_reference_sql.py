"""Library live-feed queries against their DuckDB reference SQL over the sf0.001 tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from cinderlake.plans import incidents as I
from cinderlake.plans import situation as D
from cinderlake.plans import units as U

QUERIES = {
    "split_open_closed": I.q_split_open_closed,
    "snapshot_write": I.q_snapshot_write,
    "open_fires_per_day": I.q_open_fires_per_day,
    "acres_growth_curve": I.q_acres_growth_curve,
    "incident_status_as_of": I.q_incident_status_as_of,
    "split_log_by_event_type": I.q_split_log_by_event_type,
    "incident_duration_from_log": I.q_incident_duration_from_log,
    "log_event_gaps": I.q_log_event_gaps,
    "orphan_unit_refs": I.q_orphan_unit_refs,
    "unit_containment_hours": U.q_unit_containment_hours,
    "daily_situation_report": D.q_daily_situation_report,
}
REFERENCE_SQL = I.REFERENCE_SQL | {"unit_containment_hours": U.UNIT_CONTAINMENT_SQL, "daily_situation_report": D.DAILY_SITUATION_SQL}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, name):
    d = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for t in ("incident_snapshots", "incident_log", "fire_reports", "reporting_units"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = sorted((tuple(norm(v) for v in r) for r in con.execute(REFERENCE_SQL[name]).fetchall()), key=repr)
    df = QUERIES[name](spark, d)
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)
    assert got == want
