"""Session helpers."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from cinderlake.session import checkpointed


def shuffle_files(spark) -> set[str]:
    dirs = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {name for d in dirs for _, _, names in os.walk(str(d)) for name in names if name.startswith("shuffle_") and name.endswith(".data")}


def test_settled_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = checkpointed(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    deadline = time.time() + 20
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert sorted(rows.collect()) == [(k, 100) for k in range(10)]
