"""File sources.

Raw extraction files arrive as ``<fires_dir>/<yyyy-MM-dd>/in/<name>.tsv``.
Streams remember which files they have read in their checkpoint, so a rerun
reads only files it has not seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Spark's file streams skip files much older than the newest one seen, unless told otherwise.
ANY_AGE = "36500d"


def day_folder_glob(fires_dir: str, previous_days: int | None = None, as_of: str | dt.date | None = None) -> str:
    """Glob of the ``in`` folders to list.

    With ``previous_days`` set, only the day folders from ``as_of -
    previous_days`` to ``as_of`` (both included) are listed; otherwise every day
    folder is.
    """
    root = fires_dir.rstrip("/")
    if previous_days is None:
        return f"{root}/*/in"
    if as_of is None:
        as_of = dt.date.today()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    days = [(as_of - dt.timedelta(days=i)).isoformat() for i in range(previous_days, -1, -1)]
    return f"{root}/{{{','.join(days)}}}/in"


def tsv_stream_scan(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                    max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE) -> DataFrame:
    """Incremental read of delimited files with a header, bound to ``schema`` by position.

    Fields are taken as they are: quotes are text, and nothing is trimmed. An empty
    field is NULL, short rows are padded with NULL and extra fields are dropped.
    """
    reader = spark.readStream.schema(schema).option("sep", sep).option("header", True).option("quote", "").option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.csv(path)


def table_stream_scan(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None, ignore_missing_files: bool = False) -> DataFrame:
    """Incremental read of the rows added to a Parquet table since the last run."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if ignore_missing_files:
        reader = reader.option("ignoreMissingFiles", "true")
    return reader.parquet(path)


def table_batch_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current contents of a Parquet table, empty when it does not exist yet."""
    from cinderlake import storage

    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
