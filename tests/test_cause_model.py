"""The saved cause model, used again by another job."""

import datetime as dt

from cinderlake.plans import cause_model as C
from cinderlake.plans import schemas as S

CAUSES = [(1, "Lightning", "natural"), (2, "Campfire", "human"), (3, "Missing", "unknown")]


def test_share_uses_the_saved_model_for_every_row(spark, tmp_path):
    # Made-up fires: those above 45 degrees north are natural.
    fires = [(str(i), 30.0 + i % 30, 1 if i % 30 > 15 else 2) for i in range(1, 301)]
    attributes = spark.createDataFrame(
        [(f, "U", "CA", 2005, 100, 101, cause, 1.0, "A", None) for f, _, cause in fires], S.ATTRIBUTE_SCHEMA)
    day = dt.date(2005, 4, 10)
    silver = spark.createDataFrame([(day, day, lat, -100.0, f) for f, lat, _ in fires], S.SILVER_SCHEMA)
    path = str(tmp_path / "model")
    C.cause_classifier(attributes, silver, spark.createDataFrame(CAUSES, "cause_code int, cause_descr string, cause_class string"), path)

    lineage = spark.createDataFrame(
        [(day, day, 55.0, -100.0, " 20 ", "2022-10-01"), (day, day, 55.0, -100.0, "unseen", "2022-10-01"),
         (day, day, 31.0, -100.0, "1", "2022-10-02")],
        "DiscoveryDate date, ContDate date, LATITUDE double, LONGITUDE double, FOD_ID string, ExtractionDate string")
    first, again = ({r.ExtractionDate: (r.fires, r.natural_share) for r in
                     C.cause_share_by_extraction_day(lineage, attributes, path).collect()} for _ in range(2))
    assert first == again
    assert first["2022-10-01"][0] == 2 and first["2022-10-01"][1] > 0.8
    assert first["2022-10-02"][0] == 1 and first["2022-10-02"][1] < 0.2


def test_training_takes_few_tasks_however_many_parts_the_joins_leave(spark):
    # Boosting makes a hundred passes: with 60 parts for 1,000 fires, nearly all of the time went to starting tasks.
    fires = spark.range(1000).withColumnRenamed("id", "FOD_ID").repartition(60).persist()
    together = C.in_few_tasks(fires)
    assert together.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.FOD_ID for r in together.collect()) == list(range(1000))


def test_many_fires_are_trained_on_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(C, "FIRES_PER_TASK", 50)
    assert C.in_few_tasks(spark.range(1000).repartition(60)).rdd.getNumPartitions() == 20
