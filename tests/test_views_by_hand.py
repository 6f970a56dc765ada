"""Query-time views over hand-written rows."""

import datetime as dt

from cinderlake.operators.hierarchy import roll_up, walk_to_root
from cinderlake.plans import schemas as S
from cinderlake.plans import views as V


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_fire_starts_of_archive_and_live_log(spark):
    day = dt.date(2020, 5, 1)
    silver = spark.createDataFrame([(day, day, 1.0, 2.0, " 7 "), (day, day, None, 2.0, "x7")], S.SILVER_SCHEMA)
    at = dt.datetime(2020, 5, 1, 23, 59)
    log = spark.createDataFrame([(1, 7, "discovered", at, "A"), (1, 7, "discovered", at, "A"), (2, 7, "contained", at, "A"), (3, 8, "discovered", None, "A")],
                                "log_id long, fod_id long, event_type string, event_time timestamp_ntz, unit_id string")
    assert rows(V.fire_starts_union(silver, log)) == sorted(
        [(7, day, 1.0, None, "archive"), (None, day, None, None, "archive"), (7, day, None, "A", "live")], key=repr)


def test_manifest_against_bronze_file_by_file(spark):
    name = lambda root, f: f"{root}/wildfire/fires/2022-10-01/in/{f}.tsv"
    announced = {"ok": 2, "short": 3, "excess": 1, "missing": 4, "empty": 0}
    loaded = {"ok": 2, "short": 2, "excess": 2, "new": 1}
    manifest = spark.createDataFrame([(name("file:/sender", f), n) for f, n in announced.items()], "source_file string, declared_rows long")
    bronze = spark.createDataFrame([(name("hdfs:/lake", f),) for f, n in loaded.items() for _ in range(n)], "FileSource string")
    status = {"ok": "ok", "short": "short", "excess": "excess", "missing": "missing", "empty": "missing", "new": "unannounced"}
    assert rows(V.manifest_reconciliation(manifest, bronze)) == sorted(
        [(name("file:/sender", f), "2022-10-01", announced.get(f), loaded.get(f, 0), s) for f, s in status.items()], key=repr)


def test_fire_names_match_regardless_of_case_and_composition(spark):
    names = [("Café", 2001), ("CAFÉ", 1999), ("cafe", 2005), (None, 2005)]
    attributes = spark.createDataFrame(names, "fire_name string, fire_year int")
    assert rows(V.named_fire_index(attributes)) == sorted([("café", 2, 1999, 2001), ("cafe", 1, 2005, 2005)], key=repr)


def test_counts_roll_up_the_tree(spark):
    tree = spark.createDataFrame([("N", None), ("A", "N"), ("B", "A"), ("C", "gone")], "unit_id string, parent_unit_id string")
    counts = spark.createDataFrame([("B", 2), ("A", 1), ("C", 5), ("not a unit", 9)], "unit_id string, n long")
    assert rows(roll_up(walk_to_root(tree), counts, "unit_id", "n", "total")) == [("A", 3), ("B", 2), ("C", 5), ("N", 3)]
