"""Query-time views over the fire mart.

The mart stores only the finest grain; every aggregate and join lives here and
is computed when asked, so late data never invalidates anything stored. Each
function takes the mart tables as DataFrames and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.functions.text import is_decimal_number, path_from, trim_ws
from cinderlake.operators.joins import null_safe_condition
from cinderlake.plans import schemas as S

LAKE_MARKER = "wildfire/"


def _blank(c) -> F.Column:
    return c.isNull() | (trim_ws(c) == "")


# ------------------------------------------------------------ day-grain views

def active_fires_per_day(gold: DataFrame) -> DataFrame:
    """Gold rows per non-NULL Date: silver records whose interval covers the day."""
    return (gold.where(F.col("Date").isNotNull()).groupBy("Date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("active_fires")))


def active_fires_moving_average(per_day: DataFrame, days: int = 7) -> DataFrame:
    """Every calendar day of the range, with a trailing ``days``-day mean (missing days are 0).

    The calendar spine is generated from the range's two ends, so it is bounded
    by the number of days, not by the data.
    """
    bounds = per_day.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("Date"))
    filled = spine.join(per_day, "Date", "left").select(
        "Date", F.coalesce(F.col("active_fires"), F.lit(0)).cast("bigint").alias("active_fires"))
    w = Window.orderBy(F.unix_date("Date")).rangeBetween(-(days - 1), 0)
    return filled.select("Date", "active_fires",
                         (F.sum("active_fires").over(w) / F.lit(float(days))).alias("avg_7d"))


def peak_concurrent_fires(per_day: DataFrame) -> DataFrame:
    """Per year, the day with the most active fires (earliest on ties)."""
    best = per_day.groupBy(F.year("Date").alias("year")).agg(
        F.max(F.struct(F.col("active_fires"), (-F.unix_date("Date")).alias("neg_day"))).alias("b"))
    return best.select("year", F.date_from_unix_date(-F.col("b.neg_day")).alias("peak_date"),
                       F.col("b.active_fires").cast("bigint").alias("active_fires"))


def approx_distinct_fires_per_day(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct FireID per day; one pass, mergeable partials."""
    return (gold.where(F.col("Date").isNotNull()).groupBy("Date")
            .agg(F.approx_count_distinct("FireID", rsd).cast("double").alias("approx_fires")))


def fire_day_grid_counts(gold: DataFrame) -> DataFrame:
    """Fire-days and distinct fires per one-degree cell and year."""
    g = gold.where(F.col("Date").isNotNull() & F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    return g.groupBy(F.year("Date").alias("year"), F.floor("Latitude").cast("int").alias("cell_lat"),
                     F.floor("Longitude").cast("int").alias("cell_lon")).agg(
        F.count(F.lit(1)).cast("bigint").alias("fire_days"),
        F.count_distinct("FireID").cast("bigint").alias("fires"))


def _gold_with_units(gold: DataFrame, attributes: DataFrame) -> DataFrame:
    """Gold rows with a Date, joined to the fire's attribute record on the trimmed id.

    The attribute side holds one row per fire id, so each gold row matches at
    most once; a hot unit only repeats a value, it never multiplies rows.
    """
    g = gold.where(F.col("Date").isNotNull()).withColumn("_fid", trim_ws(F.col("FireID")))
    a = attributes.select(F.col("FOD_ID").alias("_fid"), "unit_id")
    return g.join(a, "_fid", "left")


def active_fires_per_unit_day(gold: DataFrame, attributes: DataFrame) -> DataFrame:
    return (_gold_with_units(gold, attributes).groupBy("unit_id", "Date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("active_fires")))


def approx_top_units(per_unit_day: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` units with the most fire-days.

    Counts are aggregated partially on every map task before the shuffle, so a
    unit holding a large share of rows costs one partial row per task; the
    estimates are therefore exact. Only the top ``k`` rows leave the final
    aggregate (a top-k report).
    """
    totals = (per_unit_day.where(F.col("unit_id").isNotNull()).groupBy("unit_id")
              .agg(F.sum("active_fires").cast("bigint").alias("est_fire_days")))
    return totals.orderBy(F.desc("est_fire_days"), F.asc("unit_id")).limit(k)


def fire_days_by_unit(gold: DataFrame, attributes: DataFrame, units: DataFrame) -> DataFrame:
    """Fire-days and distinct fires per reporting unit, with the unit's trimmed name.

    The unit dimension (one row per unit) is broadcast after a size check.
    """
    u = units.select("unit_id", trim_ws(F.col("unit_name")).alias("unit_name"))
    j = _gold_with_units(gold, attributes).join(u, "unit_id", "left")
    return j.groupBy("unit_id").agg(
        F.max("unit_name").alias("unit_name"),
        F.count(F.lit(1)).cast("bigint").alias("fire_days"),
        F.count_distinct("FireID").cast("bigint").alias("fires"))


def fire_cluster_input(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("Date").isNotNull() & F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())


# ------------------------------------------------------------ attribute views

def fires_by_state_year(attributes: DataFrame) -> DataFrame:
    return attributes.groupBy("state", "fire_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("fires"),
        F.sum("fire_size").alias("total_acres"),
        F.max("fire_size").alias("largest_acres"))


def year_over_year_fire_counts(by_state_year: DataFrame) -> DataFrame:
    """Fires per state and year next to the previous calendar year's count."""
    cur = by_state_year.where(F.col("state").isNotNull() & F.col("fire_year").isNotNull()).select(
        "state", "fire_year", "fires")
    prev = cur.select("state", (F.col("fire_year") + 1).alias("fire_year"), F.col("fires").alias("prev_fires"))
    return cur.join(prev, ["state", "fire_year"], "left").select(
        "state", "fire_year", "fires", "prev_fires", (F.col("fires") - F.col("prev_fires")).alias("change"))


def largest_fires_per_state_year(attributes: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` fires by size per state and year; ties to the smaller FOD_ID."""
    a = attributes.where(F.col("state").isNotNull() & F.col("fire_year").isNotNull() & F.col("fire_size").isNotNull())
    w = Window.partitionBy("state", "fire_year").orderBy(F.desc("fire_size"), F.asc("FOD_ID"))
    ranked = a.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("state", "fire_year", F.col("rank").cast("int"), "FOD_ID", "fire_size", "fire_name")


def cause_mix_by_state(attributes: DataFrame, causes: DataFrame) -> DataFrame:
    """Share of fires by cause class within each state (the cause table is broadcast after a size check)."""
    c = causes.select("cause_code", "cause_class")
    j = attributes.join(c, "cause_code", "left")
    counts = j.groupBy("state", "cause_class").agg(F.count(F.lit(1)).cast("bigint").alias("fires"))
    w = Window.partitionBy("state")
    return counts.withColumn("share", F.col("fires") / F.sum("fires").over(w))


def named_fire_index(attributes: DataFrame) -> DataFrame:
    """Fire names matched regardless of case (NFC-normalised, lower-cased)."""
    from cinderlake.functions.unicode import nfc

    a = attributes.where(F.col("fire_name").isNotNull())
    return a.groupBy(F.lower(nfc(F.col("fire_name"))).alias("name_key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("fires"),
        F.min("fire_year").alias("first_year"), F.max("fire_year").alias("last_year"))


# ------------------------------------------------------------ silver views

def durations(silver: DataFrame) -> DataFrame:
    return (silver.where(F.col("ContDate") >= F.col("DiscoveryDate"))
            .withColumn("duration", F.datediff("ContDate", "DiscoveryDate")))


def containment_duration_stats(silver: DataFrame, attributes: DataFrame) -> DataFrame:
    d = durations(silver).withColumn("_fid", trim_ws(F.col("FOD_ID")))
    a = attributes.select(F.col("FOD_ID").alias("_fid"), "state")
    j = d.join(a, "_fid", "left")
    return j.groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("fires"),
        F.avg("duration").alias("mean_days"),
        F.max("duration").cast("int").alias("max_days"),
        F.avg(F.when(F.col("duration") == 0, 1.0).otherwise(0.0)).alias("same_day_share"))


def fire_duration_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of days to containment per discovery year.

    ``percentile_approx`` returns actual values with a rank error of at most
    ``fires / accuracy``, from mergeable per-task sketches.
    """
    d = durations(silver)
    q = d.groupBy(F.year("DiscoveryDate").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("fires"),
        F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("year", "fires", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def fod_id_corrections(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("FOD_ID").agg(F.count(F.lit(1)).cast("bigint").alias("silver_rows"),
                                         F.min("DiscoveryDate").alias("first_discovery"),
                                         F.max("ContDate").alias("last_containment"))
            .where(F.col("silver_rows") >= 2))


def surrogate_keys(silver: DataFrame, key=tuple(S.SILVER_KEY), out: str = "fire_sk") -> DataFrame:
    """A stable key from the natural key alone: SHA-256 of its JSON form.

    JSON names each present field, so NULLs in different places give different
    text; equal keys give equal text in every run and at every size.
    """
    return silver.withColumn(out, F.sha2(F.to_json(F.struct(*[F.col(c) for c in key])), 256))


def fire_starts_union(silver: DataFrame, incident_log: DataFrame) -> DataFrame:
    """Fire starts from the archive (silver) and the live log, in one shape, repeats kept."""
    fid = trim_ws(F.col("FOD_ID"))
    archive = silver.select(F.when(fid.rlike(r"^[0-9]+$"), fid.try_cast("bigint")).alias("fod_id"),
                            F.col("DiscoveryDate").alias("discovery_date"), F.col("LATITUDE").alias("latitude"),
                            F.lit("archive").alias("source"))
    log = incident_log.dropDuplicates(["log_id"])
    live = log.where((F.col("event_type") == "discovered") & F.col("event_time").isNotNull()).select(
        "fod_id", F.to_date("event_time").alias("discovery_date"), "unit_id", F.lit("live").alias("source"))
    return archive.unionByName(live, allowMissingColumns=True).select(
        "fod_id", "discovery_date", F.col("latitude").cast("double"), F.col("unit_id").cast("string"), "source")


# ------------------------------------------------------------ bronze profiles

def bronze_partition_stats(bronze: DataFrame) -> DataFrame:
    blank = _blank(F.col("FOD_ID"))
    return bronze.groupBy("ExtractionDate").agg(
        F.count_distinct("FileSource").cast("bigint").alias("files"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.when(blank, 1).otherwise(0)).cast("bigint").alias("blank_id_rows"),
        F.count_distinct(F.when(~blank, F.col("FOD_ID"))).cast("bigint").alias("distinct_ids"))


def required_field_rejects(bronze: DataFrame, fields=tuple(S.REQUIRED_FIELDS)) -> DataFrame:
    """Rows per extraction day and required field that is NULL or '' (one pass)."""
    missing = F.array_compact(F.array(*[
        F.when(F.col(f).isNull() | (F.col(f) == ""), F.lit(f)) for f in fields]))
    return (bronze.select("ExtractionDate", F.explode(missing).alias("field"))
            .groupBy("ExtractionDate", "field").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def coordinate_quality(loadable: DataFrame) -> DataFrame:
    """Usable, unreadable and out-of-range coordinates of rows passing the required-field filter."""
    def category(c, limit):
        value = trim_ws(F.col(c)).try_cast("double")
        return (F.when(~is_decimal_number(F.col(c)), F.lit("not_number"))
                .when(F.abs(value) > limit, F.lit("out_of_range")).otherwise(F.lit("ok")))

    pairs = F.array(F.struct(F.lit("latitude").alias("coordinate"), category("LATITUDE", 90).alias("category")),
                    F.struct(F.lit("longitude").alias("coordinate"), category("LONGITUDE", 180).alias("category")))
    return (loadable.select(F.explode(pairs).alias("p")).select("p.coordinate", "p.category")
            .groupBy("coordinate", "category").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def date_quarantine(quarantine: DataFrame) -> DataFrame:
    return quarantine.select("FOD_ID", "FIRE_YEAR", "DISCOVERY_DOY", "CONT_DOY", "ExtractionDate", "reason")


def extraction_change_summary(bronze: DataFrame) -> DataFrame:
    """Each extraction day's rows as new records, unchanged re-deliveries or changed versions.

    Rows are first reduced to distinct (FOD_ID, content, day) with a count, so
    repeated lines and re-deliveries collapse before any join.
    """
    blank = _blank(F.col("FOD_ID"))
    content = F.sha2(F.to_json(F.struct(*[F.col(c) for c in S.RAW_FIELDS])), 256)
    rows = bronze.select("ExtractionDate", "FOD_ID", blank.alias("_blank"), content.alias("_h"))
    ids = (rows.where(~F.col("_blank")).groupBy("FOD_ID", "_h", "ExtractionDate")
           .agg(F.count(F.lit(1)).alias("n")))
    first_id = ids.groupBy("FOD_ID").agg(F.min("ExtractionDate").alias("_first_id"))
    first_content = ids.groupBy("FOD_ID", "_h").agg(F.min("ExtractionDate").alias("_first_content"))
    cls = (ids.join(first_id, "FOD_ID").join(first_content, ["FOD_ID", "_h"])
           .select("ExtractionDate", "n",
                   F.when(F.col("ExtractionDate") == F.col("_first_id"), "new")
                   .when(F.col("_first_content") < F.col("ExtractionDate"), "same")
                   .otherwise("changed").alias("kind")))
    per_day = cls.groupBy("ExtractionDate").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).cast("bigint").alias(f"{k}_rows")
          for k in ("new", "same", "changed")])
    blanks = rows.groupBy("ExtractionDate").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.when(F.col("_blank"), 1).otherwise(0)).cast("bigint").alias("blank_id_rows"))
    out = blanks.join(per_day, "ExtractionDate", "left")
    return out.select("ExtractionDate", "rows",
                      *[F.coalesce(F.col(f"{k}_rows"), F.lit(0)).cast("bigint").alias(f"{k}_rows")
                        for k in ("new", "same", "changed")], "blank_id_rows")


def manifest_reconciliation(manifest: DataFrame, bronze: DataFrame, marker: str = LAKE_MARKER) -> DataFrame:
    """File-by-file comparison of announced and ingested lines.

    Files match on their path from ``marker`` on. A file bronze holds but the
    manifest lacks is shown under the manifest's own path prefix.
    """
    m = manifest.select(path_from(F.col("source_file"), marker).alias("_rel"), "source_file",
                        "declared_rows")
    prefix = manifest.agg(F.max(F.substring_index(F.col("source_file"), marker, 1)).alias("_prefix"))
    b = (bronze.groupBy(path_from(F.col("FileSource"), marker).alias("_rel"))
         .agg(F.count(F.lit(1)).cast("bigint").alias("ingested_rows")))
    j = m.join(b, "_rel", "full").withColumn("_one", F.lit(1)).join(
        F.broadcast(prefix.withColumn("_one", F.lit(1))), "_one", "left")
    ingested = F.coalesce(F.col("ingested_rows"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("source_file").isNull(), "unannounced").when(ingested == 0, "missing")
              .when(ingested == F.col("declared_rows"), "ok")
              .when(ingested < F.col("declared_rows"), "short").otherwise("excess"))
    src = F.coalesce(F.col("source_file"), F.concat(F.col("_prefix"), F.col("_rel")))
    return j.select(src.alias("source_file"),
                    F.element_at(F.split(F.col("_rel"), "/"), -3).alias("extraction_day"),
                    F.col("declared_rows").cast("bigint"), ingested.alias("ingested_rows"), status.alias("status"))


# ------------------------------------------------------------ silver lineage

def silver_key_collisions(candidates: DataFrame, silver: DataFrame) -> DataFrame:
    """Silver keys that several distinct FOD_IDs share, with the id silver kept."""
    groups = (candidates.groupBy(*S.SILVER_KEY).agg(F.count_distinct("FOD_ID").cast("bigint").alias("fod_ids"))
              .where(F.col("fod_ids") >= 2))
    s = silver.select(*S.SILVER_KEY, F.col("FOD_ID").alias("kept_fod_id"))
    j = groups.alias("g").join(s.alias("s"), null_safe_condition("g", "s", S.SILVER_KEY), "left")
    return j.select(*[F.col(f"g.{k}") for k in S.SILVER_KEY], "kept_fod_id", "fod_ids")


def fire_lineage(candidates: DataFrame, silver: DataFrame, marker: str = LAKE_MARKER) -> DataFrame:
    """Per silver row, the earliest extraction (then smallest file) that delivered it."""
    first = candidates.groupBy(*S.SILVER_KEY, "FOD_ID").agg(
        F.min(F.struct("ExtractionDate", "FileSource")).alias("_first"))
    j = silver.alias("s").join(first.alias("f"), null_safe_condition("s", "f", S.SILVER_KEY + ["FOD_ID"]), "left")
    return j.select(*[F.col(f"s.{c}") for c in S.SILVER_COLUMNS],
                    F.col("_first.ExtractionDate").alias("ExtractionDate"),
                    path_from(F.col("_first.FileSource"), marker).alias("source_path"))


def late_arrival_profile(lineage: DataFrame) -> DataFrame:
    lag = F.datediff(F.to_date("ExtractionDate"), F.col("DiscoveryDate"))
    return (lineage.where(F.col("ExtractionDate").isNotNull()).withColumn("_lag", lag).groupBy("ExtractionDate")
            .agg(F.count(F.lit(1)).cast("bigint").alias("keys"),
                 F.min("_lag").cast("int").alias("min_lag_days"), F.max("_lag").cast("int").alias("max_lag_days"),
                 F.sum(F.when(F.col("_lag") > 365, 1).otherwise(0)).cast("bigint").alias("over_year")))


def semantic_view_sql(database: str, silver_view: str) -> str:
    """SQL over silver that calls the mart's permanent date functions."""
    return f"""
SELECT DiscoveryDate, ContDate, LATITUDE, LONGITUDE,
       CAST(size(`{database}`.days_in_interval(DiscoveryDate, ContDate)) AS INT) AS n_days,
       `{database}`.date_from_year_day(year(DiscoveryDate), dayofyear(DiscoveryDate)) AS start_check
FROM {silver_view}
"""
