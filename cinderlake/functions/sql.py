"""Permanent SQL functions of a mart database.

They let views and ad-hoc SQL use the same date rules as the jobs:

* ``date_from_year_day(year INT, day INT) -> DATE`` fails on NULL or on a day
  outside the year;
* ``days_in_interval(start_day DATE, end_day DATE) -> ARRAY<DATE>`` lists the
  days ascending, empty when reversed, and fails on NULL;
* ``each_day(start_day DATE, end_day DATE) -> TABLE (day DATE)`` gives the same days as rows.
  SQL can't qualify a table function with its database, so :func:`sql_in` runs a query there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DATE_FROM_YEAR_DAY_BODY = """
CASE
  WHEN year BETWEEN 1 AND 9999
   AND day BETWEEN 1 AND (CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END)
  THEN date_add(make_date(year, 1, 1), day - 1)
  ELSE raise_error(concat('invalid year/day: ', coalesce(CAST(year AS STRING), 'NULL'), '/',
                          coalesce(CAST(day AS STRING), 'NULL')))
END
"""

DAYS_IN_INTERVAL_BODY = """
CASE
  WHEN start_day IS NULL OR end_day IS NULL THEN raise_error('days_in_interval needs two non-NULL dates')
  WHEN end_day >= start_day THEN sequence(start_day, end_day)
  ELSE CAST(array() AS ARRAY<DATE>)
END
"""


def register_mart_functions(spark: SparkSession, database: str) -> list[str]:
    """Create the mart's date functions in ``database`` when absent; return their names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(
        f"CREATE FUNCTION IF NOT EXISTS `{database}`.date_from_year_day(year INT, day INT) "
        f"RETURNS DATE RETURN {DATE_FROM_YEAR_DAY_BODY}")
    spark.sql(
        f"CREATE FUNCTION IF NOT EXISTS `{database}`.days_in_interval(start_day DATE, end_day DATE) "
        f"RETURNS ARRAY<DATE> RETURN {DAYS_IN_INTERVAL_BODY}")
    return [f"{database}.date_from_year_day", f"{database}.days_in_interval"]


def register_day_table_function(spark: SparkSession, database: str) -> str:
    """Create the table function ``each_day`` in ``database`` when absent; return its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE FUNCTION IF NOT EXISTS `{database}`.each_day(start_day DATE, end_day DATE) "
              f"RETURNS TABLE (day DATE) RETURN SELECT explode({DAYS_IN_INTERVAL_BODY})")
    return f"{database}.each_day"


def sql_in(spark: SparkSession, database: str, query: str, **tables: DataFrame) -> DataFrame:
    """A query whose unqualified names belong to ``database``; the session's own database stays the current one."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(query, **tables)
    finally:
        spark.catalog.setCurrentDatabase(before)
