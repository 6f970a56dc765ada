"""Naming tables in the session catalog over existing locations."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from cinderlake import storage


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def register_table(spark: SparkSession, database: str, table: str, path: str, schema: T.StructType,
                   partition_by: str | None = None) -> str:
    """Create the database and an external Parquet table at ``path`` when absent.

    Existing partitions on disk are then made visible; without that, a
    partitioned table reads as empty. Running it again changes nothing. A name
    that already points elsewhere is given to ``path``. A streaming file
    sink's folder needs no partition recovery: its commit log lists the files.
    """
    name = f"`{database}`.`{table}`"
    # A streaming file sink's folder is read through its commit log, which also
    # lists its partitions; Spark then takes the schema from that log.
    sink_log = storage.exists(spark, f"{path.rstrip('/')}/_spark_metadata")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(f"{database}.{table}"):
        loc = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r[0] == "Location"]
        if loc and loc[0][1].rstrip("/") != path.rstrip("/") and not loc[0][1].rstrip("/").endswith(
                path.rstrip("/").split(":", 1)[-1]):
            spark.sql(f"DROP TABLE {name}")  # external: only the name goes, with the partitions it knew
    if spark.catalog.tableExists(f"{database}.{table}"):
        pass
    elif sink_log:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    else:
        parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{parts} LOCATION '{path}'")
    if partition_by and not sink_log:
        spark.catalog.recoverPartitions(f"{database}.{table}")
    else:
        spark.catalog.refreshTable(f"{database}.{table}")
    return f"{database}.{table}"
