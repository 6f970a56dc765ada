"""Star-schema views over the fire mart: a day-grain fact with unit, cause and date dimensions.

Surrogate keys are hashes of natural keys, so they are stable across rebuilds
and need no lookup table. Dimensions are derived from the mart and the two
small dimension tables; the date dimension is generated from the fact's range.

The same star can be published as permanent views, which later sessions query by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.text import trim_ws
from cinderlake.plans import schemas as S
from cinderlake.plans.layout import MartLayout


def sk(*cols: str) -> F.Column:
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def star_schema(gold: DataFrame, attributes: DataFrame, units: DataFrame, causes: DataFrame) -> dict[str, DataFrame]:
    fact_src = gold.where(F.col("Date").isNotNull()).withColumn("_fid", trim_ws(F.col("FireID")))
    attrs = attributes.select(F.col("FOD_ID").alias("_fid"), "unit_id", "cause_code", "state", "fire_size")
    fact = fact_src.join(attrs, "_fid", "left").select(
        sk(*[c for c in ("DiscoveryDate", "ContDate", "Latitude", "Longitude")]).alias("fire_sk"),
        sk("Date").alias("date_sk"), sk("unit_id").alias("unit_sk"), sk("cause_code").alias("cause_sk"),
        "FireID", "Date", "Latitude", "Longitude", "state", "fire_size")
    dim_unit = units.select(sk("unit_id").alias("unit_sk"), "unit_id", trim_ws(F.col("unit_name")).alias("unit_name"),
                            "agency_code", "state", "unit_level", "parent_unit_id")
    dim_cause = causes.select(sk("cause_code").alias("cause_sk"), "cause_code", "cause_descr", "cause_class")
    bounds = fact.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi")).where(F.col("lo").isNotNull())
    dim_date = bounds.select(F.explode(F.sequence("lo", "hi")).alias("Date")).select(
        sk("Date").alias("date_sk"), "Date", F.year("Date").alias("year"), F.month("Date").alias("month"),
        F.dayofyear("Date").alias("day_of_year"), F.dayofweek("Date").alias("day_of_week"))
    return {"fact_fire_day": fact, "dim_unit": dim_unit, "dim_cause": dim_cause, "dim_date": dim_date}


def register_star_views(spark: SparkSession, views: dict[str, DataFrame], prefix: str = "") -> list[str]:
    names = []
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def fire_days_by_cause_class_sql(prefix: str = "") -> str:
    """A query over the star: fire-days per cause class and year."""
    return f"""
SELECT c.cause_class, d.year, COUNT(*) AS fire_days
FROM {prefix}fact_fire_day f
JOIN {prefix}dim_date d ON f.date_sk = d.date_sk
LEFT JOIN {prefix}dim_cause c ON f.cause_sk = c.cause_sk
GROUP BY c.cause_class, d.year
"""


# Permanent views by name, dimensions first; they read the mart's tables by name, so they follow every rebuild.
CATALOG_VIEWS = {
    "unit": """
SELECT sha2(unit_id, 256) AS unit_key, unit_id, trim(unit_name) AS unit_name, agency_code, state, unit_level, parent_unit_id
FROM {units}""",
    "cause": """
SELECT sha2(CAST(cause_code AS STRING), 256) AS cause_key, cause_code, cause_descr, cause_class
FROM {causes}""",
    "date": """
SELECT date_format(Date, 'yyyy-MM-dd') AS date_key, Date, year(Date) AS year, month(Date) AS month,
       dayofyear(Date) AS day_of_year, dayofweek(Date) AS day_of_week
FROM (SELECT DISTINCT Date FROM {gold} WHERE Date IS NOT NULL)""",
    "fire_day": """
SELECT sha2(to_json(struct(g.DiscoveryDate, g.ContDate, g.Latitude, g.Longitude, g.Date)), 256) AS fire_day_key,
       u.unit_key, c.cause_key, date_format(g.Date, 'yyyy-MM-dd') AS date_key,
       g.FireID, g.DiscoveryDate, g.ContDate, g.Date, g.Latitude, g.Longitude, a.state, a.fire_size
FROM {gold} g
LEFT JOIN {attributes} a ON a.FOD_ID = regexp_replace(g.FireID, '^\\\\s+|\\\\s+$', '')
LEFT JOIN {database}.unit u ON u.unit_id = a.unit_id
LEFT JOIN {database}.cause c ON c.cause_code = a.cause_code""",
}


def publish_star_views(spark: SparkSession, layout: MartLayout, units_path: str, causes_path: str) -> str:
    """Store the star schema as views in the gold database and return its name; publishing again replaces them.

    ``fire_day`` has one row per gold row, the dimensions ``unit``, ``cause`` and ``date``
    one per member, without a row for 'unknown': a fact without a member has a NULL key.
    The dimension tables are read from the Parquet files at the two paths.
    """
    names = {"gold": f"`{layout.gold_db}`.arch_fireday", "attributes": f"`{layout.attribute_db}`.fires",
             "database": f"`{layout.gold_db}`", "units": f"parquet.`{units_path}`", "causes": f"parquet.`{causes_path}`"}
    for view, query in CATALOG_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{layout.gold_db}`.`{view}` AS {query.format(**names)}")
    return layout.gold_db


def audit_star_views(spark: SparkSession, database: str) -> DataFrame:
    """Rows and distinct keys of each published view, and the fact rows that refer to it.

    Read through a new session, as any later user of the views would.
    """
    reader = spark.newSession()
    fact = reader.table(f"`{database}`.fire_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("fire_day_key").alias("keys"),
        *[F.count(f"{v}_key").alias(v) for v in ("unit", "cause", "date")]).first()
    found = [("fire_day", fact["rows"], fact["keys"], fact["rows"])]
    for view in ("unit", "cause", "date"):
        n = reader.table(f"`{database}`.`{view}`").agg(F.count(F.lit(1)), F.count_distinct(f"{view}_key")).first()
        found.append((view, n[0], n[1], fact[view]))
    return spark.createDataFrame(found, "view_name string, rows bigint, keys bigint, fact_rows bigint")


__all__ = ["S", "audit_star_views", "publish_star_views", "register_star_views", "star_schema"]
