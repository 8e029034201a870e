"""Flatten landed listings, detail responses and day pages into catalog and daily tables.

Nothing here de-duplicates: a station listed twice or fetched twice
multiplies its sensors, and re-landed day pages repeat their rows, exactly
as the downloads recorded them. Dedicated checks report such repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions import city_of
from smogline.operators.quality import HLL_LG_K, approx_distinct

DEFAULT_POLLUTANT = "pm10"
OK = 200


def listed_with_coordinates() -> Column:
    """A listing row with a coordinates struct; a struct whose fields are both NULL counts."""
    return F.col("coordinates").isNotNull()


def station_catalog(pages: DataFrame) -> DataFrame:
    """Stations that have coordinates, with the service locality as their city.

    Repeated listings stay repeated; nothing is trimmed or case-changed.
    """
    return pages.where(listed_with_coordinates()).select(
        F.col("location_id").alias("id"),
        "name",
        F.col("locality").alias("city"),
        "timezone",
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"),
    )


def station_profile(pages: DataFrame) -> DataFrame:
    """One row: listed rows, rows with coordinates, and distinct ids and localities among the latter."""
    kept = listed_with_coordinates()
    return pages.agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(kept).alias("kept_count"),
        F.count_distinct(F.when(kept, F.col("location_id"))).alias("distinct_ids"),
        F.count_distinct(F.when(kept, F.col("locality"))).alias("distinct_cities"),
    )


def approx_station_profile(pages: DataFrame, lg_config_k: int = HLL_LG_K) -> DataFrame:
    """The station profile with HyperLogLog estimates instead of exact distinct counts."""
    kept = listed_with_coordinates()
    return pages.agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(kept).alias("kept_count"),
        approx_distinct(F.when(kept, F.col("location_id")), lg_config_k).alias("approx_distinct_ids"),
        approx_distinct(F.when(kept, F.col("locality")), lg_config_k).alias("approx_distinct_cities"),
    )


def catalogued_ids(pages: DataFrame, max_locations: int | None = None) -> DataFrame:
    """``location_id`` of every catalogued listing row, repeats kept.

    ``max_locations`` keeps only the first rows in id order, as a trial run
    that expands a few stations does (a repeated id fills one place per row).
    """
    ids = pages.where(listed_with_coordinates()).select("location_id")
    if max_locations is not None:
        if max_locations < 1:
            raise ValueError("max_locations must be positive")
        ids = ids.orderBy("location_id").limit(max_locations)
    return ids


def sensor_catalog(
    pages: DataFrame, details: DataFrame, max_locations: int | None = None
) -> DataFrame:
    """One row per sensor of every successful detail response of a catalogued station.

    Each (detail row, catalogue row) pair with the same ``location_id`` yields
    the detail's sensors; a NULL or empty sensor list yields none, and a
    sensor without ``parameter`` gets NULL parameter and units.
    """
    sensors = details.where(F.col("status") == OK).select(
        "location_id",
        F.col("name").alias("location_name"),
        F.col("locality").alias("city"),
        F.col("country.code").alias("country"),
        F.explode("sensors").alias("sensor"),
    )
    return sensors.join(catalogued_ids(pages, max_locations), "location_id").select(
        F.col("sensor.id").alias("sensor_id"),
        F.col("sensor.parameter.name").alias("parameter"),
        F.col("sensor.parameter.units").alias("units"),
        "location_id",
        "location_name",
        "city",
        "country",
    )


def flatten_days(days: DataFrame) -> DataFrame:
    """Day-page rows as flat columns: the day's start text, value and summary statistics."""
    return days.select(
        "sensor_id",
        F.col("period.datetimeFrom.utc").alias("date_utc"),
        "value",
        F.col("summary.avg").alias("avg"),
        F.col("summary.max").alias("max"),
        F.col("summary.min").alias("min"),
        F.col("summary.sd").alias("std_dev"),
    )


DAILY_COLUMNS = [
    "sensor_id", "location_id", "city", "country", "date_utc",
    "value", "avg", "max", "min", "std_dev",
]


def daily_measurements(
    days: DataFrame, sensors: DataFrame, pollutant: str = DEFAULT_POLLUTANT
) -> DataFrame:
    """Daily rows of one pollutant's sensors (matched case-sensitively), with location, city and country.

    Each day row yields one row per matching catalogue row; unmatched rows
    give nothing. The catalogue side is small (one row per sensor), so the
    join is broadcast when its size allows, and adaptive execution splits a
    hot sensor's partition otherwise.
    """
    catalogue = sensors.where(F.col("parameter") == F.lit(pollutant)).select(
        "sensor_id", "location_id", "city", "country"
    )
    return flatten_days(days).join(catalogue, "sensor_id").select(*DAILY_COLUMNS)


def daily_measurements_all_parameters(days: DataFrame, sensors: DataFrame) -> DataFrame:
    """Daily rows of every catalogued sensor, whatever its pollutant, with the parameter named."""
    catalogue = sensors.select("sensor_id", "parameter", "units", "location_id", "city", "country")
    return flatten_days(days).join(catalogue, "sensor_id").select(
        "sensor_id", "parameter", "units", "location_id", "city", "country",
        "date_utc", "value", "avg", "max", "min", "std_dev",
    )


def city_mismatch(pages: DataFrame) -> DataFrame:
    """Listed stations whose name-derived city differs from the service locality (exact text)."""
    named = pages.where(F.col("name").isNotNull() & F.col("locality").isNotNull()).select(
        "location_id", "name", "locality", city_of("name").alias("name_city")
    )
    return named.where(F.col("name_city") != F.col("locality")).distinct()


def current_names(pages: DataFrame) -> DataFrame:
    """``location_id`` and ``current_name``: the name each station was last listed under.

    The first one in byte order, if the newest listing has several.
    """
    newest_first = F.struct((-F.unix_micros("fetched_at")).alias("age"), "name")
    return pages.where(F.col("name").isNotNull()).groupBy("location_id").agg(F.min(newest_first).getField("name").alias("current_name"))


def with_current_names(m: DataFrame, pages: DataFrame) -> DataFrame:
    """Readings under the current name of their station; stations that aren't listed keep the old one."""
    named = m.join(current_names(pages), "location_id", "left")
    name = F.coalesce("current_name", "location_name").alias("location_name")
    return named.select(*[name if c == "location_name" else F.col(c) for c in m.columns])


def pending_detail_fetches(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Catalogued stations without a successful detail response, to resume the download.

    ``attempts`` counts the station's detail rows; ``last_status`` is the
    status of the latest one (the greatest status among ties), NULL when the
    station was never requested.
    """
    ids = catalogued_ids(pages).distinct()
    history = details.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "status")).getField("status").alias("last_status"),
        F.count_if(F.col("status") == OK).alias("successes"),
    )
    return (
        ids.join(history, "location_id", "left")
        .where(F.coalesce(F.col("successes"), F.lit(0)) == 0)
        .select(
            "location_id",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            "last_status",
        )
    )


def parameter_coverage(sensors: DataFrame) -> DataFrame:
    """Per parameter text (exact, NULL one group): distinct sensors and stations."""
    return sensors.groupBy("parameter").agg(
        F.count_distinct("sensor_id").alias("sensor_count"),
        F.count_distinct("location_id").alias("station_count"),
    )


STATION_CATALOG_SQL = """
SELECT location_id AS id, name, locality AS city, timezone,
       coordinates.latitude AS latitude, coordinates.longitude AS longitude
FROM station_pages WHERE coordinates IS NOT NULL
"""

STATION_PROFILE_SQL = """
SELECT count(*) AS raw_count,
       count(*) FILTER (WHERE coordinates IS NOT NULL) AS kept_count,
       count(DISTINCT CASE WHEN coordinates IS NOT NULL THEN location_id END) AS distinct_ids,
       count(DISTINCT CASE WHEN coordinates IS NOT NULL THEN locality END) AS distinct_cities
FROM station_pages
"""

SENSOR_CATALOG_SQL = """
WITH sensors AS (
  SELECT location_id, name, locality, country.code AS country, unnest(sensors) AS sensor
  FROM station_details WHERE status = 200
)
SELECT s.sensor.id AS sensor_id, s.sensor.parameter.name AS parameter, s.sensor.parameter.units AS units,
       s.location_id, s.name AS location_name, s.locality AS city, s.country
FROM sensors s JOIN station_pages p ON p.location_id = s.location_id
WHERE p.coordinates IS NOT NULL
"""

DAILY_MEASUREMENTS_SQL = """
WITH sensors AS (
  SELECT location_id, locality, country.code AS country, unnest(sensors) AS sensor
  FROM station_details WHERE status = 200
),
catalogue AS (
  SELECT s.sensor.id AS sensor_id, s.location_id, s.locality AS city, s.country
  FROM sensors s JOIN station_pages p ON p.location_id = s.location_id
  WHERE p.coordinates IS NOT NULL AND s.sensor.parameter.name = 'pm10'
)
SELECT d.sensor_id, c.location_id, c.city, c.country,
       d.period.datetimeFrom.utc AS date_utc, d.value,
       d.summary.avg AS avg, d.summary.max AS max, d.summary.min AS min, d.summary.sd AS std_dev
FROM sensor_days d JOIN catalogue c ON c.sensor_id = d.sensor_id
"""

DAILY_MEASUREMENTS_ALL_PARAMETERS_SQL = """
WITH sensors AS (
  SELECT location_id, locality, country.code AS country, unnest(sensors) AS sensor
  FROM station_details WHERE status = 200
),
catalogue AS (
  SELECT s.sensor.id AS sensor_id, s.sensor.parameter.name AS parameter, s.sensor.parameter.units AS units,
         s.location_id, s.locality AS city, s.country
  FROM sensors s JOIN station_pages p ON p.location_id = s.location_id
  WHERE p.coordinates IS NOT NULL
)
SELECT d.sensor_id, c.parameter, c.units, c.location_id, c.city, c.country,
       d.period.datetimeFrom.utc AS date_utc, d.value,
       d.summary.avg AS avg, d.summary.max AS max, d.summary.min AS min, d.summary.sd AS std_dev
FROM sensor_days d JOIN catalogue c ON c.sensor_id = d.sensor_id
"""

CITY_MISMATCH_SQL = """
SELECT DISTINCT location_id, name, locality, split_part(name, ' - ', 1) AS name_city
FROM station_pages
WHERE name IS NOT NULL AND locality IS NOT NULL AND split_part(name, ' - ', 1) <> locality
"""

PENDING_DETAIL_FETCHES_SQL = """
WITH ids AS (SELECT DISTINCT location_id FROM station_pages WHERE coordinates IS NOT NULL),
ranked AS (
  SELECT location_id, status,
         row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, status DESC) AS rn
  FROM station_details
),
history AS (
  SELECT location_id, count(*) AS attempts,
         max(CASE WHEN rn = 1 THEN status END) AS last_status,
         count(*) FILTER (WHERE status = 200) AS successes
  FROM ranked GROUP BY location_id
)
SELECT ids.location_id, coalesce(history.attempts, 0) AS attempts, history.last_status
FROM ids LEFT JOIN history ON history.location_id = ids.location_id
WHERE coalesce(history.successes, 0) = 0
"""

CURRENT_NAMES_SQL = """
WITH named AS (
  SELECT location_id, name, row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, name) AS place
  FROM station_pages WHERE name IS NOT NULL
)
SELECT m.id, m.sensor_id, m.location_id, coalesce(n.name, m.location_name) AS location_name, m.value, m."timestamp"
FROM measurements m LEFT JOIN named n ON n.location_id = m.location_id AND n.place = 1
"""

PARAMETER_COVERAGE_SQL = """
WITH sensors AS (
  SELECT location_id, unnest(sensors) AS sensor FROM station_details WHERE status = 200
),
catalogue AS (
  SELECT s.sensor.id AS sensor_id, s.sensor.parameter.name AS parameter, s.location_id
  FROM sensors s JOIN station_pages p ON p.location_id = s.location_id
  WHERE p.coordinates IS NOT NULL
)
SELECT parameter, count(DISTINCT sensor_id) AS sensor_count, count(DISTINCT location_id) AS station_count
FROM catalogue GROUP BY parameter
"""

SENSOR_CATALOG_FIRST_STATIONS_SQL = """
WITH first_ids AS (
  SELECT location_id FROM station_pages WHERE coordinates IS NOT NULL
  ORDER BY location_id LIMIT 50
),
sensors AS (
  SELECT location_id, name, locality, country.code AS country, unnest(sensors) AS sensor
  FROM station_details WHERE status = 200
)
SELECT s.sensor.id AS sensor_id, s.sensor.parameter.name AS parameter, s.sensor.parameter.units AS units,
       s.location_id, s.name AS location_name, s.locality AS city, s.country
FROM sensors s JOIN first_ids f ON f.location_id = s.location_id
"""
