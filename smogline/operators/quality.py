"""Data-quality views of the fact table: coverage, staleness, copies, outliers, name variants.

All are hash aggregates with map-side partial aggregation, so a hot
station or city does not concentrate raw rows in one task.
"""

from __future__ import annotations

import unicodedata
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F

from smogline.functions import city_of
from smogline.session import ship_package_to_workers
from smogline.operators.window import Anchor, anchor_column, check_days, window_start

FACT_COLUMNS = ["sensor_id", "location_id", "location_name", "value", "timestamp"]


# Buckets of the HyperLogLog sketches, as a power of two: about 0.8 % standard error.
HLL_LG_K = 14


def approx_distinct(c, lg_config_k: int = HLL_LG_K):
    """Estimated count of distinct non-NULL values of ``c`` (a DataSketches HLL), as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("double")


def station_coverage(m: DataFrame) -> DataFrame:
    """Per station: first and last time, readings, non-null values and distinct local days."""
    return m.groupBy("location_id").agg(
        F.min(F.col("timestamp")).alias("first_ts"),
        F.max(F.col("timestamp")).alias("last_ts"),
        F.count(F.lit(1)).alias("reading_count"),
        F.count(F.col("value")).alias("value_count"),
        F.count_distinct(F.to_date(F.col("timestamp"))).alias("distinct_days"),
    )


def stale_locations(m: DataFrame, days: int = 7, end: Anchor | datetime | str | None = None) -> DataFrame:
    """Stations with no non-null reading inside the trailing window; none without an anchor."""
    check_days(days)
    anchor = anchor_column(m, end)
    last = (
        m.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.max(F.when(F.col("value").isNotNull(), F.col("timestamp"))).alias("last_ts"))
    )
    stale = F.col("last_ts").isNull() | (F.col("last_ts") < window_start(anchor, days))
    return last.where(anchor.isNotNull() & stale).withColumn("anchor", anchor)


def sensor_gaps(m: DataFrame) -> DataFrame:
    """Per sensor: first and last local day with a value, days present, and days missing between.

    Finds sensors whose daily series has holes, to re-fetch those day pages.
    Distinct days are counted after a (sensor, day) partial aggregate, so a
    high-rate sensor reduces to one row per day before the shuffle.
    """
    days = (
        m.where(F.col("sensor_id").isNotNull() & F.col("value").isNotNull() & F.col("timestamp").isNotNull())
        .select("sensor_id", F.to_date(F.col("timestamp")).alias("day"))
        .distinct()
    )
    spans = days.groupBy("sensor_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days_present"),
    )
    span_days = F.datediff(F.col("last_day"), F.col("first_day")) + F.lit(1)
    return spans.withColumn("days_missing", (span_days - F.col("days_present")).cast("bigint"))


def duplicate_readings(m: DataFrame) -> DataFrame:
    """(sensor, time) pairs stored more than once, with row and distinct-value counts and id range."""
    return (
        m.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("sensor_id", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col("value")).alias("distinct_values"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .where(F.col("row_count") >= 2)
    )


def dedupe_measurements(m: DataFrame) -> DataFrame:
    """Drop repeated loads: rows equal in every column but ``id`` keep their smallest id.

    NULLs equal NULLs and text compares exactly. One hash aggregate on the
    five columns; copies meet in the map-side partial aggregate.
    """
    kept = m.groupBy(*FACT_COLUMNS).agg(F.min("id").alias("id"))
    return kept.select("id", *FACT_COLUMNS)


def quarantine_reason(value_cap: float = 1000.0):
    """``'incomplete'`` when a fact column is NULL, ``'outlier'`` at or above the cap, else NULL."""
    incomplete = F.lit(False)
    for c in FACT_COLUMNS:
        incomplete = incomplete | F.col(c).isNull()
    return (
        F.when(incomplete, F.lit("incomplete"))
        .when(F.col("value") >= F.lit(value_cap), F.lit("outlier"))
        .otherwise(F.lit(None).cast("string"))
    )


def quarantine_measurements(m: DataFrame, value_cap: float = 1000.0) -> DataFrame:
    """Every row's id with its quarantine reason (NULL for a usable row)."""
    return m.select("id", quarantine_reason(value_cap).alias("reason"))


def normalize_city_key(city: str | None) -> str | None:
    """Unicode NFC, trimmed, inner white space collapsed, default (not Turkish) lower case."""
    if city is None:
        return None
    return " ".join(unicodedata.normalize("NFC", city).split()).lower()


def _city_key(cities: pd.Series) -> pd.Series:
    return cities.map(normalize_city_key, na_action="ignore")


def city_variants(m: DataFrame) -> DataFrame:
    """Cities whose names differ only by case, blanks or Unicode form.

    Rows are first counted per exact city text (a hash aggregate), so the
    Python key function runs once per distinct city, not once per reading.
    """
    per_city = (
        m.groupBy(city_of().alias("city"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("city").isNotNull())
    )
    ship_package_to_workers()
    city_key = F.pandas_udf(_city_key, T.StringType())
    keyed = per_city.withColumn("city_key", city_key(F.col("city")))
    return (
        keyed.groupBy("city_key")
        .agg(
            F.count(F.lit(1)).alias("variant_count"),
            F.array_sort(F.collect_list("city")).alias("variants"),
            F.sum("rows").alias("row_count"),
        )
        .where(F.col("variant_count") >= 2)
    )


def approx_distinct_sensors(m: DataFrame, lg_config_k: int = HLL_LG_K) -> DataFrame:
    """Per city: exact row count and a HyperLogLog estimate of distinct sensors.

    DataSketches HLL with ``2**lg_config_k`` buckets (relative standard
    error about 0.8 % at the default); small counts are exact. Sketches are
    mergeable, so per-partition sketches combine without a distinct shuffle.
    """
    return m.groupBy(city_of().alias("city")).agg(
        F.count(F.lit(1)).alias("row_count"),
        approx_distinct(F.col("sensor_id"), lg_config_k).alias("approx_sensors"),
    )


DATA_END_SQL = """
SELECT max("timestamp") AS data_end FROM measurements
"""

TRAILING_WINDOW_SQL = """
SELECT m.id, m.sensor_id, m.location_id, m.location_name, m.value, m."timestamp"
FROM measurements m, (SELECT max("timestamp") AS a FROM measurements) anchor
WHERE anchor.a IS NULL OR m."timestamp" BETWEEN anchor.a - INTERVAL 7 DAY AND anchor.a
"""

STATION_COVERAGE_SQL = """
SELECT location_id,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) AS reading_count, count(value) AS value_count,
       count(DISTINCT CAST("timestamp" AS DATE)) AS distinct_days
FROM measurements GROUP BY location_id
"""

STALE_LOCATIONS_SQL = """
WITH anchor AS (SELECT max("timestamp") AS a FROM measurements),
last AS (
  SELECT location_id, max(CASE WHEN value IS NOT NULL THEN "timestamp" END) AS last_ts
  FROM measurements WHERE location_id IS NOT NULL GROUP BY location_id
)
SELECT last.location_id, last.last_ts, anchor.a AS anchor
FROM last, anchor
WHERE anchor.a IS NOT NULL AND (last.last_ts IS NULL OR last.last_ts < anchor.a - INTERVAL 7 DAY)
"""

SENSOR_GAPS_SQL = """
WITH days AS (
  SELECT DISTINCT sensor_id, CAST("timestamp" AS DATE) AS day
  FROM measurements
  WHERE sensor_id IS NOT NULL AND value IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT sensor_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days_present,
       CAST(date_diff('day', min(day), max(day)) + 1 - count(*) AS BIGINT) AS days_missing
FROM days GROUP BY sensor_id
"""

DUPLICATE_READINGS_SQL = """
SELECT sensor_id, "timestamp", count(*) AS row_count, count(DISTINCT value) AS distinct_values,
       min(id) AS min_id, max(id) AS max_id
FROM measurements
WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY sensor_id, "timestamp"
HAVING count(*) >= 2
"""

DEDUPE_MEASUREMENTS_SQL = """
SELECT min(id) AS id, sensor_id, location_id, location_name, value, "timestamp"
FROM measurements
GROUP BY sensor_id, location_id, location_name, value, "timestamp"
"""

QUARANTINE_MEASUREMENTS_SQL = """
SELECT id,
       CASE WHEN sensor_id IS NULL OR location_id IS NULL OR location_name IS NULL
                 OR value IS NULL OR "timestamp" IS NULL THEN 'incomplete'
            WHEN value >= 1000 THEN 'outlier'
       END AS reason
FROM measurements
"""
