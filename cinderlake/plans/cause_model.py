"""Natural versus human cause, learned from place, season, size and unit.

Labels come from the cause dimension through the attribute mart's cause code
('unknown' and unmatched codes are left out). Features never include a raw
cause field; the reporting unit is left out, since its many levels let the
trees memorise small training sets. Fires whose numeric id is divisible by 5 are held out for
scoring; the rest train a gradient-boosted tree model, which is saved so new
fires can be scored later.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.functions.text import trim_ws

CATEGORICAL = ["state", "size_class"]
NUMERIC = ["fire_year", "discovery_doy", "cont_doy", "log_size", "lat", "lon", "month", "duration", "records"]

#: Fires that one training task may hold. Boosting passes over them a hundred times, so each task should have work to do.
FIRES_PER_TASK = 250_000


def silver_profile(silver: DataFrame) -> DataFrame:
    """Place, season and duration of each fire id, over its silver rows."""
    return silver.withColumn("FOD_ID", trim_ws(F.col("FOD_ID"))).groupBy("FOD_ID").agg(
        F.avg("LATITUDE").alias("lat"), F.avg("LONGITUDE").alias("lon"),
        F.min(F.month("DiscoveryDate")).alias("month"),
        F.max(F.datediff("ContDate", "DiscoveryDate")).alias("duration"),
        F.count(F.lit(1)).alias("records"))


def _features(fires: DataFrame) -> DataFrame:
    """The model's columns; a missing number is -1, a missing category a level of its own."""
    return fires.withColumn("log_size", F.log1p(F.col("fire_size"))).select(
        "FOD_ID", "cause_code", *CATEGORICAL, *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in NUMERIC])


def cause_features(attributes: DataFrame, silver: DataFrame) -> DataFrame:
    """Attribute columns (no cause) with the fire's silver dates and coordinates."""
    a = attributes.where(F.col("FOD_ID").rlike(r"^[0-9]+$"))
    return _features(a.join(silver_profile(silver), "FOD_ID", "left"))


def labelled(features: DataFrame, causes: DataFrame) -> DataFrame:
    c = causes.select("cause_code", "cause_class").where(F.col("cause_class").isin("natural", "human"))
    return features.join(c, "cause_code").withColumn(
        "label", F.when(F.col("cause_class") == "natural", 1.0).otherwise(0.0))


def is_test(col: str = "FOD_ID") -> F.Column:
    return F.pmod(F.col(col).cast("decimal(38,0)"), F.lit(5)) == 0


def fit(train: DataFrame) -> PipelineModel:
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    stages.append(VectorAssembler(inputCols=[f"{c}_ix" for c in CATEGORICAL] + NUMERIC, outputCol="features",
                                  handleInvalid="keep"))
    stages.append(GBTClassifier(labelCol="label", featuresCol="features", maxIter=50, maxDepth=2,
                                stepSize=0.1, subsamplingRate=0.8, maxBins=128, seed=7))
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    p = model.transform(df).withColumn("p_natural", vector_to_array("probability")[1])
    return p.select("FOD_ID", F.when(F.col("p_natural") >= 0.5, "natural").otherwise("human").alias("predicted_class"),
                    "p_natural")


def in_few_tasks(fires: DataFrame) -> DataFrame:
    """``fires`` in as many tasks as the cluster runs at once, or more if there are many fires."""
    return fires.coalesce(max(fires.sparkSession.sparkContext.defaultParallelism, math.ceil(fires.count() / FIRES_PER_TASK)))


def cause_classifier(attributes: DataFrame, silver: DataFrame, causes: DataFrame, model_path: str) -> DataFrame:
    """Train on non-held-out fires, save the model, score the held-out ones."""
    # on disk: training keeps a compact copy of its own, which needs the memory
    data = labelled(cause_features(attributes, silver), causes).persist(StorageLevel.DISK_ONLY)
    model = fit(in_few_tasks(data.where(~is_test())))
    model.write().overwrite().save(model_path)
    return score(PipelineModel.load(model_path), data.where(is_test()))


def cause_share_by_extraction_day(lineage: DataFrame, attributes: DataFrame, model_path: str) -> DataFrame:
    """Predicted share of natural causes among the silver rows that each extraction day brought.

    ``lineage`` holds silver rows with the extraction day they came from. The saved model
    scores each fire id once, also one whose cause is known or whose attributes are
    missing; each of its silver rows then counts with that score.
    """
    fires = _features(silver_profile(lineage).join(attributes, "FOD_ID", "left"))
    scores = score(PipelineModel.load(model_path), fires).select("FOD_ID", "p_natural")
    rows = lineage.where("ExtractionDate IS NOT NULL").select("ExtractionDate", trim_ws(F.col("FOD_ID")).alias("FOD_ID"))
    return (rows.groupBy("ExtractionDate", "FOD_ID").agg(F.count(F.lit(1)).alias("n")).join(scores, "FOD_ID")
            .groupBy("ExtractionDate").agg(F.sum("n").cast("bigint").alias("fires"),
                                           (F.sum(F.col("n") * F.col("p_natural")) / F.sum("n")).alias("natural_share")))
