import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinderlake.functions import (
    date_from_year_day,
    days_in_interval,
    lenient_int,
    path_from,
    path_part,
    register_mart_functions,
)
from cinderlake.functions.dates import days_in_text_interval


def one(spark, expr, schema="a int, b int", row=(None, None)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).collect()[0]["v"]


@pytest.mark.parametrize("year,day,expected", [
    (2022, 365, dt.date(2022, 12, 31)), (2020, 366, dt.date(2020, 12, 31)), (2004, 60, dt.date(2004, 2, 29)),
    (2005, 1, dt.date(2005, 1, 1))])
def test_date_from_year_day(spark, year, day, expected):
    assert one(spark, date_from_year_day(F.col("a"), F.col("b")), row=(year, day)) == expected


@pytest.mark.parametrize("year,day", [(None, 10), (2022, None), (2022, 0), (2022, 400), (2022, 366)])
def test_date_from_year_day_rejects(spark, year, day):
    with pytest.raises(Exception):
        one(spark, date_from_year_day(F.col("a"), F.col("b")), row=(year, day))
    assert one(spark, date_from_year_day(F.col("a"), F.col("b"), on_error="null"), row=(year, day)) is None


def test_days_in_interval(spark):
    d = dt.date
    schema = "a date, b date"
    assert one(spark, days_in_interval("a", "b"), schema, (d(2022, 1, 1), d(2022, 1, 3))) == [
        d(2022, 1, 1), d(2022, 1, 2), d(2022, 1, 3)]
    assert one(spark, days_in_interval("a", "b"), schema, (d(2022, 1, 1), d(2022, 1, 1))) == [d(2022, 1, 1)]
    assert one(spark, days_in_interval("a", "b"), schema, (d(2022, 1, 3), d(2022, 1, 1))) == []


@pytest.mark.parametrize("start,end", [(None, "2022-01-01"), ("2022-01-01", None), (None, None),
                                       ("", "2022-01-01"), ("2022-01-01", ""), ("", ""),
                                       ("abc", "2022-01-01"), ("2022-01-01", "abc"), ("abc", "abc")])
def test_days_in_text_interval_rejects(spark, start, end):
    with pytest.raises(Exception):
        one(spark, days_in_text_interval("a", "b"), "a string, b string", (start, end))


@pytest.mark.parametrize("text,expected", [("2005", 2005), ("2005.0", 2005), (" 2005", 2005), ("12.7", 12),
                                           ("33.0", 33), ("unk", None), ("", None), (" ", None), (None, None),
                                           ("40,5", None), ("99999999999", None)])
def test_lenient_int(spark, text, expected):
    assert one(spark, lenient_int("a"), "a string", (text,)) == expected


def test_paths(spark):
    p = "file:/lake/raw/wildfire/fires/2022-09-05/in/f.tsv"
    assert one(spark, path_part("a", 0), "a string", (p,)) == "f.tsv"
    assert one(spark, path_part("a", 2), "a string", (p,)) == "2022-09-05"
    assert one(spark, path_from("a", "wildfire/"), "a string", (p,)) == "wildfire/fires/2022-09-05/in/f.tsv"


def test_sql_functions(spark):
    db = "fn_test_db"
    register_mart_functions(spark, db)
    register_mart_functions(spark, db)
    r = spark.sql(f"SELECT {db}.date_from_year_day(2022, 365) AS d, "
                  f"size({db}.days_in_interval(DATE'2022-01-01', DATE'2022-01-03')) AS n, "
                  f"size({db}.days_in_interval(DATE'2022-01-03', DATE'2022-01-01')) AS e").collect()[0]
    assert (r.d, r.n, r.e) == (dt.date(2022, 12, 31), 3, 0)
    with pytest.raises(Exception):
        spark.sql(f"SELECT {db}.date_from_year_day(2022, 366)").collect()
    with pytest.raises(Exception):
        spark.sql(f"SELECT {db}.days_in_interval(NULL, DATE'2022-01-01')").collect()
