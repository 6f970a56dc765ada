import datetime as dt
import random
import time

from pyspark.sql import functions as F

from cinderlake.operators.dedup import dedup_by_key, first_per_key
from cinderlake.operators.hierarchy import walk_to_root
from cinderlake.operators.joins import null_safe_anti_join, partition_scoped
from cinderlake.plans import schemas as S


def test_first_per_key_nulls_and_hot_key(spark):
    rows = [("k", "2022-10-02", "1")] * 500 + [("k", "2022-10-01", "9"), ("k", "2022-10-01", "3"),
                                                (None, "2022-10-05", "x"), (None, "2022-10-04", "y")]
    df = spark.createDataFrame(rows, "key string, day string, id string")
    got = {r.key: r.id for r in first_per_key(df, ["key"], ["day", "id"]).collect()}
    assert got == {"k": "3", None: "y"}
    got_desc = {r.key: r.id for r in first_per_key(df, ["key"], ["day", "id"], descending=True).collect()}
    assert got_desc == {"k": "1", None: "x"}
    assert {r.key: r.id for r in dedup_by_key(df, ["key"], [F.col("day"), F.col("id")]).collect()} == got


def test_null_safe_anti_join(spark):
    batch = spark.createDataFrame([(1, None), (2, 5.0), (3, None)], "a int, b double")
    target = spark.createDataFrame([(1, None), (2, 6.0)], "a int, b double")
    assert sorted(r.a for r in null_safe_anti_join(batch, target, ["a", "b"]).collect()) == [2, 3]


def test_walk_to_root_breaks_and_cycles(spark):
    units = spark.createDataFrame([("N", None), ("A", "N"), ("Z", "A"), ("U", "Z"), ("X", "GONE"),
                                   ("C1", "C2"), ("C2", "C1"), ("S", "S")], "unit_id string, parent_unit_id string")
    got = {r.unit_id: (r.root_id, r.depth, r.path, r.broken) for r in walk_to_root(units).collect()}
    assert got["U"] == ("N", 3, "N/A/Z/U", False)
    assert got["N"] == ("N", 0, "N", False)
    assert got["X"] == ("X", 0, "X", True)
    assert got["C1"] == ("C2", 1, "C2/C1", True)
    assert got["S"] == ("S", 0, "S", True)


def brute_components(points, reach):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a

    for i, (ia, da, ya, xa) in enumerate(points):
        find(ia)
        for ib, db, yb, xb in points[i + 1:]:
            if da == db and abs(ya - yb) <= reach and abs(xa - xb) <= reach:
                parent[find(ia)] = find(ib)
    groups = {}
    for i, *_ in points:
        groups.setdefault(find(i), set()).add(i)
    return {frozenset(g) for g in groups.values()}


def test_thousands_of_dates_select_their_partitions_quickly(spark):
    first = dt.date(2000, 1, 1)
    days = spark.range(6000).selectExpr("date_add(DATE'1999-12-31', CAST(id AS INT)) AS day").unionByName(
        spark.createDataFrame([(None,)], "day date"))
    wanted = [first + dt.timedelta(days=i) for i in range(0, 10_000, 2)]
    began = time.monotonic()
    found = partition_scoped(days, "day", wanted), partition_scoped(days, "day", [*wanted, None])
    assert time.monotonic() - began < 8
    assert [f.count() for f in found] == [3000, 3001]
