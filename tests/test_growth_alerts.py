"""Growth alerts from late, repeated and reordered events, and exact medians up a tree."""

import datetime as dt
import statistics

import numpy as np
import pytest

from cinderlake import storage
from cinderlake.operators.medians import median_of_counts
from cinderlake.plans.growth_alerts import growth_alerts_job, read_alerts
from cinderlake.plans.incidents import log_ingest_job
from cinderlake.plans.units import unit_containment_hours

LOG = ("log_id long, fod_id long, event_type string, event_time timestamp_ntz, received_at timestamp_ntz, unit_id string, "
       "acres double, cause_code int, detail string")
START = dt.datetime(2020, 7, 1)


def event(log_id, fod, kind, hours, acres=None, unit="u", minutes=0):
    at = None if hours is None else START + dt.timedelta(hours=hours, minutes=minutes)
    return (log_id, fod, kind, at, START, unit, acres, None, None)


def made_up_log():
    rng = np.random.default_rng(4)
    rows = [event(k, int(rng.integers(4)), "size_update", int(rng.integers(200)), float(rng.integers(0, 30))) for k in range(300)]
    rows += [event(1000, 9, "size_update", 0, 1.0), event(1001, 9, "size_update", 24, 2.0), event(1002, 9, "size_update", 48, 3.9),
             event(1003, 9, "size_update", 48, 50.0), event(1004, 9, "size_update", None, 99.0), event(1005, 9, "contained", 49, 500.0),
             event(1006, 9, "size_update", 50, None)]
    return rows


def expected(rows):
    size = {r[0]: r for r in rows if r[2] == "size_update" and r[3] and r[6] and r[6] > 0}.values()
    out = set()
    for r in size:
        before = [o[6] for o in size if o[1] == r[1] and dt.timedelta(0) < r[3] - o[3] <= dt.timedelta(hours=24)]
        if before and r[6] >= 2 * min(before):
            out.add((r[0], r[1], r[3], r[6], min(before)))
    return out


@pytest.mark.parametrize("seed", [0, 1])
def test_alerts_do_not_depend_on_the_order_of_arrival(spark, tmp_path, seed):
    rows = made_up_log()
    order = np.random.default_rng(seed).permutation(len(rows))
    source = str(tmp_path / "arrivals")
    for part in np.array_split(order, 3):
        new = [rows[k] for k in part] + [rows[order[0]]]  # one event is sent again each time
        spark.createDataFrame(new, LOG).coalesce(1).write.mode("append").parquet(source)
        schema = spark.createDataFrame([], LOG).schema
        paths = log_ingest_job(spark, source, schema, str(tmp_path / "log"))
        growth_alerts_job(spark, paths["events"], paths["schema"], str(tmp_path / "alerts"))
    growth_alerts_job(spark, paths["events"], paths["schema"], str(tmp_path / "alerts"))
    found = [tuple(r) for r in read_alerts(spark, str(tmp_path / "alerts")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows) and {1001, 1003} <= {r[0] for r in found}


def test_late_events_reach_few_partitions_in_one_batch(spark, tmp_path):
    source, root = str(tmp_path / "arrivals"), str(tmp_path / "log")
    rows = [event(k, k, "contained", 24 * k) for k in range(59)] + [event(100, 1, "out", None), event(3, 3, "contained", 72)]
    for part in (rows[:30], rows[20:]):
        spark.createDataFrame(part, LOG).coalesce(1).write.mode("append").parquet(source)
    paths = log_ingest_job(spark, source, spark.createDataFrame([], LOG).schema, root)
    assert len(storage.list_dirs(spark, paths["events"])) == 3  # July, August and events without a time
    assert len(storage.list_dirs(spark, paths["counts"])) == 3
    assert len([f for f in storage.list_files(spark, f"{paths['checkpoint']}/commits") if "." not in f.rsplit("/", 1)[-1]]) == 1
    counts = {(r.event_date, r.event_type): r.events for r in spark.read.parquet(paths["counts"]).collect()}
    days = {((START + dt.timedelta(days=k)).date(), "contained"): 1 for k in range(59)}
    assert counts == days | {(None, "out"): 1}


def test_medians(spark):
    rng = np.random.default_rng(5)
    values = {f"k{n}": (rng.normal(0, 3, n).round(1) + 0.0).tolist() for n in (1, 2, 3, 10, 101, 400)} | {"wide": [-1e6, 5.0], "same": [2.5] * 8}
    rows = [(k, v, vs.count(v)) for k, vs in values.items() for v in set(vs)]
    found = {r.key: (r.n, r.median) for r in median_of_counts(spark.createDataFrame(rows, "key string, v double, n long"), "key", "v").collect()}
    assert found == {k: (len(vs), statistics.median(vs)) for k, vs in values.items()}


def test_containment_hours_up_the_tree(spark):
    units = spark.createDataFrame([("top", "nation", None), ("a", "unit", "top"), ("b", "unit", "top"), ("lost", "unit", "nowhere")],
                                  "unit_id string, unit_level string, parent_unit_id string")
    hours = {"a": [1, 2, 9], "b": [30, -4], "lost": [7], "unknown": [100]}
    rows, k = [], 0
    for unit, values in hours.items():
        for h in values:
            k += 1
            rows += [event(10 * k, k, "discovered", 10, unit=unit), event(10 * k + 1, k, "discovered", 11, unit="a"),
                     event(10 * k + 2, k, "discovered", 10, unit="b"), event(10 * k + 3, k, "contained", 10 + h)]
    rows += [event(900, 90, "discovered", 3, unit="a"), rows[0]]
    found = {r.unit_id: (r.fires, r.median_hours) for r in unit_containment_hours(spark.createDataFrame(rows, LOG), units).collect()}
    assert found == {"top": (5, 2.0), "a": (3, 2.0), "b": (2, 13.0), "lost": (1, 7.0)}
