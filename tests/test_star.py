"""The star schema: views of a session, and permanent ones that follow the mart."""

import pytest

from cinderlake.plans import attribute_mart as A
from cinderlake.plans import fire_mart as M
from cinderlake.plans import star
from cinderlake.plans.layout import MartLayout
from tests.test_fire_mart import BATCH_1, BATCH_2, write_tsv


@pytest.fixture()
def layout(tmp_path):
    return MartLayout(raw_root=str(tmp_path / "raw"), curated_root=str(tmp_path / "curated"),
                      bronze_db="t_star_bronze", silver_db="t_star_silver", gold_db="t_star_gold", attribute_db="t_star_attr")


@pytest.fixture()
def dimensions(spark, tmp_path):
    """Made-up units and causes; the fires of these tests have neither."""
    units = spark.createDataFrame([("U1", " North ", "A", "CA", "unit", None), ("U2", "South", "A", "CA", "unit", "U1")],
                                  "unit_id string, unit_name string, agency_code string, state string, unit_level string, parent_unit_id string")
    causes = spark.createDataFrame([(1, "Lightning", "natural")], "cause_code int, cause_descr string, cause_class string")
    units.write.parquet(str(tmp_path / "units"))
    causes.write.parquet(str(tmp_path / "causes"))
    return str(tmp_path / "units"), str(tmp_path / "causes")


def refresh(spark, layout):
    M.mart_refresh(spark, layout)
    A.attribute_mart_cleanse(spark, layout)


def audit(spark, database):
    return {r.view_name: tuple(r)[1:] for r in star.audit_star_views(spark, database).collect()}


def test_published_views_follow_new_rows_and_rebuilds(spark, layout, dimensions):
    write_tsv(layout.raw_root, "2022-10-01", "a.tsv", BATCH_1)
    refresh(spark, layout)
    database = star.publish_star_views(spark, layout, *dimensions)
    gold = M.read_gold(spark, layout)
    days = gold.where("Date IS NOT NULL").select("Date").distinct().count()
    assert audit(spark, database) == {"fire_day": (gold.count(),) * 3, "unit": (2, 2, 0), "cause": (1, 1, 0),
                                      "date": (days, days, gold.where("Date IS NOT NULL").count())}
    write_tsv(layout.raw_root, "2022-10-02", "b.tsv", BATCH_2)
    refresh(spark, layout)
    assert audit(spark, database)["fire_day"] == (M.read_gold(spark, layout).count(),) * 3
    M.switch_rollover(spark, layout)
    facts = spark.newSession().table(f"{database}.fire_day")
    assert facts.count() == M.read_gold(spark, layout).count() and facts.where("Date IS NULL").count() == 0


def test_facts_find_their_members(spark):
    gold = spark.sql("SELECT ' 7 ' AS FireID, DATE'2020-01-01' AS DiscoveryDate, DATE'2020-01-02' AS ContDate, "
                     "explode(array(DATE'2020-01-01', DATE'2020-01-02')) AS Date, 1D AS Latitude, 2D AS Longitude")
    attributes = spark.sql("SELECT '7' AS FOD_ID, 'U1' AS unit_id, 1 AS cause_code, 'CA' AS state, 5D AS fire_size")
    units = spark.sql("SELECT 'U1' AS unit_id, ' North ' AS unit_name, 'A' AS agency_code, 'CA' AS state, 'unit' AS unit_level, 'Z' AS parent_unit_id")
    causes = spark.sql("SELECT 1 AS cause_code, 'Lightning' AS cause_descr, 'natural' AS cause_class")
    views = star.star_schema(gold, attributes, units, causes)
    fact = views["fact_fire_day"]
    for dimension, key, rows in (("dim_unit", "unit_sk", 1), ("dim_cause", "cause_sk", 1), ("dim_date", "date_sk", 2)):
        assert views[dimension].count() == rows and fact.join(views[dimension], key).count() == 2
    star.register_star_views(spark, views, "t_star_")
    assert [tuple(r) for r in spark.sql(star.fire_days_by_cause_class_sql("t_star_")).collect()] == [("natural", 2020, 2)]
