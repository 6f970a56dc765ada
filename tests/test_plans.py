"""Plan shape of the silver merge: pruned target scan, equi-join, no Python in the hot path."""

import datetime as dt
import re

from cinderlake.plans import fire_mart as M
from cinderlake.plans import schemas as S
from cinderlake.operators.joins import range_scoped
from cinderlake import storage
from cinderlake.streaming.compaction import compact_table
from cinderlake.streaming.sinks import absent_rows, insert_if_absent


def explain(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_prunes_target_partitions(spark, tmp_path):
    path = str(tmp_path / "silver")
    rows = [(dt.date(2005, 1, d), dt.date(2005, 1, d), 1.0 * d, 2.0, str(d)) for d in range(1, 20)]
    spark.createDataFrame(rows, S.SILVER_SCHEMA).write.partitionBy("DiscoveryDate").parquet(path)
    batch = spark.createDataFrame([(dt.date(2005, 1, 3), dt.date(2005, 1, 3), 3.0, 2.0, "x"),
                                   (dt.date(2005, 2, 1), dt.date(2005, 2, 1), None, 2.0, "y")], S.SILVER_SCHEMA)
    new = absent_rows(spark, batch, path, S.SILVER_KEY, S.SILVER_SCHEMA, "DiscoveryDate")
    plan = explain(new)
    assert re.search(r"PartitionFilters: \[[^\]]*DiscoveryDate#\d+ IN \(2005-01-03,2005-02-01\)", plan), plan
    assert "ReadSchema: struct<ContDate:date,LATITUDE:double,LONGITUDE:double>" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan
    assert sorted(r.FOD_ID for r in new.collect()) == ["y"]


def test_merge_into_gold_skips_row_groups_between_scattered_dates(spark, tmp_path):
    path = str(tmp_path / "gold")
    first = dt.date(1992, 1, 1)
    days = [first + dt.timedelta(days=d) for d in range(0, 10_000, 100)]
    row = lambda day: ("1", day, day, day, 1.0, 2.0)
    insert_if_absent(spark, spark.createDataFrame([row(d) for d in days], S.GOLD_SCHEMA), path, S.GOLD_KEY, S.GOLD_SCHEMA, cluster_col="DiscoveryDate")
    batch = spark.createDataFrame([row(d) for d in days] + [row(days[5] + dt.timedelta(days=1)), row(None)], S.GOLD_SCHEMA)
    new = absent_rows(spark, batch, path, S.GOLD_KEY, S.GOLD_SCHEMA, cluster_col="DiscoveryDate")
    assert "PushedFilters: [Or(" in explain(new), explain(new)
    assert sorted((r.DiscoveryDate for r in new.collect()), key=str) == [days[5] + dt.timedelta(days=1), None]


def test_ranges_cover_all_values_and_leave_wide_gaps_out(spark):
    table = spark.range(0, 1000).toDF("n")
    kept = lambda values, most: [r.n for r in range_scoped(table, "n", values, most).collect()]
    assert kept([1, 3, 500, 502, 990], 3) == [1, 2, 3, 500, 501, 502, 990]
    assert kept([7], 1) == [7] and kept([], 3) == [] and kept([None], 3) == []
    assert kept([5, 9], 1) == [5, 6, 7, 8, 9]


def test_insert_returns_the_partitions_that_grew(spark, tmp_path):
    path = str(tmp_path / "silver")
    rows = [(dt.date(2005, 1, d), dt.date(2005, 1, d), 1.0 * d, 2.0, str(d)) for d in range(1, 5)]
    insert = lambda part: sorted(insert_if_absent(spark, spark.createDataFrame(part, S.SILVER_SCHEMA), path, S.SILVER_KEY,
                                                  S.SILVER_SCHEMA, partition_col="DiscoveryDate"))
    assert insert(rows[:2]) == [dt.date(2005, 1, 1), dt.date(2005, 1, 2)]
    assert insert(rows[1:]) == [dt.date(2005, 1, 3), dt.date(2005, 1, 4)]
    assert insert(rows) == []


def test_upkeep_tolerates_spare_files_and_looks_only_at_given_partitions(spark, tmp_path):
    path = str(tmp_path / "silver")
    day, other = dt.date(2005, 1, 1), dt.date(2005, 1, 2)
    for n in range(4):
        part = [(d, d, float(n), 2.0, str(n)) for d in (day, other)]
        insert_if_absent(spark, spark.createDataFrame(part, S.SILVER_SCHEMA), path, S.SILVER_KEY, S.SILVER_SCHEMA, partition_col="DiscoveryDate")
    compact = lambda **how: [tuple(r) for r in compact_table(spark, path, S.SILVER_SCHEMA, "DiscoveryDate", **how).collect()]
    assert compact(partitions=[day], spare_files=3) == [("2005-01-01", 4, 4, 4)]
    assert compact(partitions=[day], spare_files=2) == [("2005-01-01", 4, 4, 1)]
    assert sorted(compact()) == [("2005-01-01", 4, 1, 1), ("2005-01-02", 4, 4, 1)]
    assert spark.read.schema(S.SILVER_SCHEMA).parquet(path).distinct().count() == 8


def test_compaction_stages_many_partitions_in_few_files(spark, tmp_path, monkeypatch):
    path, staged = str(tmp_path / "silver"), []
    first = dt.date(2005, 1, 1)
    rows = [(first + dt.timedelta(days=d),) * 2 + (float(n), 2.0, str(n)) for d in range(30) for n in range(2)]
    rows += [(first, first, float(n), 2.0, str(n)) for n in range(2, 40)]
    for part in (rows[::3], rows[1::3], rows[2::3]):
        spark.createDataFrame(part, S.SILVER_SCHEMA).repartition(4).write.mode("append").partitionBy("DiscoveryDate").parquet(path)
    delete = storage.delete_tree
    monkeypatch.setattr(storage, "delete_tree", lambda s, folder: (staged.append(storage.list_dirs(s, folder)), delete(s, folder)))
    done = {r.partition_value: r for r in compact_table(spark, path, S.SILVER_SCHEMA, "DiscoveryDate", target_rows=10).collect()}
    assert staged == [[]]  # one replacement, without a folder for each partition
    assert done["2005-01-01"].rows == 40 and 1 < done["2005-01-01"].files_after <= 4
    assert len(done) == 30 and all(r.files_after == 1 for day, r in done.items() if day != "2005-01-01")
    assert sorted(map(tuple, spark.read.schema(S.SILVER_SCHEMA).parquet(path).select(*S.SILVER_COLUMNS).collect())) == sorted(rows)


def test_silver_batch_plan_is_native(spark):
    df = spark.createDataFrame([("1", "2005", "33", "35", "40.5", "-121.0", "2022-10-01")],
                               ", ".join(f"{c} string" for c in S.SILVER_INPUT))
    plan = explain(M.first_arrivals(M.silver_candidates(M.loadable_rows(df))))
    assert "EvalPython" not in plan and "Window" not in plan
    assert "HashAggregate" in plan or "SortAggregate" in plan or "ObjectHashAggregate" in plan
