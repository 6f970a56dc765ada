"""Session settings the mart jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tune(spark: SparkSession) -> None:
    """Apply settings that suit tables with many daily partitions, unless already set.

    Spark lists a table's partition folders with one task per folder (up to
    10,000). Silver holds one folder per event day, so listing is capped at
    the cluster's parallelism: each task then lists a run of folders.
    """
    if spark.conf.get(LISTING_PARALLELISM, "10000") == "10000":
        spark.conf.set(LISTING_PARALLELISM, str(max(8, spark.sparkContext.defaultParallelism)))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` saved in the session's checkpoint folder, without the shuffle files that led to it.

    Spark else keeps those until its driver happens to collect garbage, so the files of all
    steps of a long job would lie on disk together.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()  # a query of its own: the setting counts when a query is made
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
