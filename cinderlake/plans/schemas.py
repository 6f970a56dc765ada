"""Table schemas of the fire mart.

Every read passes one of these explicitly: nothing is inferred, partition
columns keep their declared type, and an empty table still has a schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 39 fields of a raw fire-report extraction file, in file order.
RAW_FIELDS = [
    "OBJECTID", "FOD_ID", "FPA_ID", "SOURCE_SYSTEM_TYPE", "SOURCE_SYSTEM",
    "NWCG_REPORTING_AGENCY", "NWCG_REPORTING_UNIT_ID", "NWCG_REPORTING_UNIT_NAME",
    "SOURCE_REPORTING_UNIT", "SOURCE_REPORTING_UNIT_NAME",
    "LOCAL_FIRE_REPORT_ID", "LOCAL_INCIDENT_ID", "FIRE_CODE", "FIRE_NAME",
    "ICS_209_INCIDENT_NUMBER", "ICS_209_NAME", "MTBS_ID", "MTBS_FIRE_NAME", "COMPLEX_NAME",
    "FIRE_YEAR", "DISCOVERY_DATE", "DISCOVERY_DOY", "DISCOVERY_TIME",
    "STAT_CAUSE_CODE", "STAT_CAUSE_DESCR", "CONT_DATE", "CONT_DOY", "CONT_TIME",
    "FIRE_SIZE", "FIRE_SIZE_CLASS", "LATITUDE", "LONGITUDE",
    "OWNER_CODE", "OWNER_DESCR", "STATE", "COUNTY", "FIPS_CODE", "FIPS_NAME", "Shape",
]

# Field the source appended to its files later on.
ADDED_FIELDS = ["NWCG_GENERAL_CAUSE"]

# Fields whose type is certain at ingestion, for the typed bronze variant.
CERTAIN_TYPES = {
    "OBJECTID": T.LongType(),
    "DISCOVERY_DATE": T.DoubleType(),
    "CONT_DATE": T.DoubleType(),
    "FIRE_SIZE": T.DoubleType(),
}

LINEAGE_FIELDS = ["ExtractionDate", "FileSource"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FIELDS])
WIDE_RAW_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField(c, T.StringType(), True) for c in ADDED_FIELDS])

BRONZE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField(c, T.StringType(), True) for c in LINEAGE_FIELDS])
BRONZE_COLUMNS = RAW_FIELDS + LINEAGE_FIELDS
WIDE_BRONZE_COLUMNS = BRONZE_COLUMNS + ADDED_FIELDS

# Files that a gated run has released, by their path below the raw root.
RELEASED_SCHEMA = T.StructType([T.StructField("file", T.StringType(), True)])

SILVER_KEY = ["DiscoveryDate", "ContDate", "LATITUDE", "LONGITUDE"]
SILVER_SCHEMA = T.StructType([
    T.StructField("DiscoveryDate", T.DateType(), True),
    T.StructField("ContDate", T.DateType(), True),
    T.StructField("LATITUDE", T.DoubleType(), True),
    T.StructField("LONGITUDE", T.DoubleType(), True),
    T.StructField("FOD_ID", T.StringType(), True),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Bronze fields silver needs; everything else is pruned at the scan.
SILVER_INPUT = ["FOD_ID", "FIRE_YEAR", "DISCOVERY_DOY", "CONT_DOY", "LATITUDE", "LONGITUDE", "ExtractionDate"]
REQUIRED_FIELDS = ["FOD_ID", "FIRE_YEAR", "DISCOVERY_DOY", "LATITUDE", "LONGITUDE"]

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("FOD_ID", T.StringType(), True),
    T.StructField("FIRE_YEAR", T.StringType(), True),
    T.StructField("DISCOVERY_DOY", T.StringType(), True),
    T.StructField("CONT_DOY", T.StringType(), True),
    T.StructField("ExtractionDate", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("batch_id", T.LongType(), True),
])

GOLD_KEY = ["DiscoveryDate", "ContDate", "Latitude", "Longitude", "Date"]
GOLD_SCHEMA = T.StructType([
    T.StructField("FireID", T.StringType(), True),
    T.StructField("DiscoveryDate", T.DateType(), True),
    T.StructField("ContDate", T.DateType(), True),
    T.StructField("Date", T.DateType(), True),
    T.StructField("Latitude", T.DoubleType(), True),
    T.StructField("Longitude", T.DoubleType(), True),
])
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

ATTRIBUTE_SCHEMA = T.StructType([
    T.StructField("FOD_ID", T.StringType(), True),
    T.StructField("unit_id", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("fire_year", T.IntegerType(), True),
    T.StructField("discovery_doy", T.IntegerType(), True),
    T.StructField("cont_doy", T.IntegerType(), True),
    T.StructField("cause_code", T.IntegerType(), True),
    T.StructField("fire_size", T.DoubleType(), True),
    T.StructField("size_class", T.StringType(), True),
    T.StructField("fire_name", T.StringType(), True),
])
ATTRIBUTE_COLUMNS = [f.name for f in ATTRIBUTE_SCHEMA.fields]


def typed_raw_schema() -> T.StructType:
    """The raw schema with the certain fields typed (see ``CERTAIN_TYPES``)."""
    return T.StructType([T.StructField(c, CERTAIN_TYPES.get(c, T.StringType()), True) for c in RAW_FIELDS])


def with_lineage(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(c, T.StringType(), True) for c in LINEAGE_FIELDS])
