"""Comparing stations: suspect sensors, trends free of seasons, and stand-ins for silent stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions import city_of
from smogline.operators.alerting import TR_LIMIT, VALUE_CAP
from smogline.operators.window import Anchor, anchor_column, rows_in_window
from smogline.session import shared_dir

EARTH_RADIUS_KM = 6371.0


def _usable(value_cap: float) -> Column:
    """A finite value below the outlier cap."""
    return (F.col("value") < F.lit(value_cap)) & (F.col("value") > F.lit(float("-inf")))


def suspect_stations(m: DataFrame, limit: float = TR_LIMIT, value_cap: float = VALUE_CAP) -> DataFrame:
    """Per city and station: on how many shared days it alone reached, or alone missed, the limit.

    Days on which no other station of the city reports don't count. Readings are first reduced to one
    row per station and day, so repeated readings have no effect.
    """
    kept = m.where(F.col("location_id").isNotNull() & F.col("timestamp").isNotNull() & _usable(value_cap))
    daily = kept.groupBy(city_of().alias("city"), F.to_date("timestamp").alias("day"), "location_id").agg(
        F.max((F.col("value") >= F.lit(limit)).cast("int")).alias("high")
    )
    beside = daily.selectExpr("*", "count(*) OVER (PARTITION BY city, day) AS stations", "sum(high) OVER (PARTITION BY city, day) AS highs")
    return beside.where("stations > 1").groupBy("city", "location_id").agg(
        F.count(F.lit(1)).alias("shared_days"),
        F.count_if(F.expr("high = 1 AND highs = 1")).alias("lone_high_days"),
        F.count_if(F.expr("high = 0 AND highs = stations - 1")).alias("lone_low_days"),
    )


def like_for_like_trend(m: DataFrame, value_cap: float = VALUE_CAP) -> DataFrame:
    """Per city: the median yearly change between equal months of the same station.

    Comparing a station's month only with the same month of other years keeps seasons, and stations that
    came or went, out of the trend. Each station and calendar month holds one mean a year, so the
    pairs of a group grow with the years on record, not with the readings.
    """
    kept = m.where(F.col("location_id").isNotNull() & F.col("timestamp").isNotNull() & _usable(value_cap) & (F.col("value") != 0))
    months = kept.groupBy(
        city_of().alias("city"), "location_id", F.month("timestamp").alias("month"), F.year("timestamp").alias("year")
    ).agg(F.avg("value").alias("mean"))
    series = months.groupBy("city", "location_id", "month").agg(F.sort_array(F.collect_list(F.struct("year", "mean"))).alias("years"))
    pairs = """flatten(transform(years, (b, n) -> transform(slice(years, 1, n),
                 a -> struct(a.year AS first, b.year AS last, (b.mean - a.mean) / (b.year - a.year) AS change))))"""
    changes = series.select("city", "location_id", F.explode(F.expr(pairs)).alias("pair")).select("city", "location_id", "pair.*")
    return changes.groupBy("city").agg(
        F.round(F.percentile("change", F.lit(0.5)), 6).alias("yearly_change"),
        F.count(F.lit(1)).alias("comparison_count"),
        F.count_distinct("location_id").alias("station_count"),
        F.min("first").alias("first_year"),
        F.max("last").alias("last_year"),
    )


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two positions in degrees, rounded to metres."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 3)


def positions(pages: DataFrame) -> DataFrame:
    """``location_id``, ``lat`` and ``lon`` of stations with a valid position, out of their newest listing."""
    lat, lon = F.col("coordinates.latitude"), F.col("coordinates.longitude")
    valid = pages.where(lat.between(-90, 90) & lon.between(-180, 180) & F.col("location_id").isNotNull())
    newest = F.min(F.struct((-F.unix_micros("fetched_at")).alias("age"), lat.alias("lat"), lon.alias("lon"))).alias("at")
    return valid.groupBy("location_id").agg(newest).select("location_id", "at.lat", "at.lon")


# Sides of the cells that a search goes through, on a sphere of radius 1: from about 6 km to the whole globe.
_CELLS = [2.0**-10, 2.0**-7, 2.0**-4, 2.0**-2, 2.0]


def nearest_points(points: DataFrame, targets: DataFrame) -> DataFrame:
    """``location_id``, ``nearest_id`` and ``distance_km`` of the nearest target of each point; ties to the smaller id.

    Both have ``location_id``, ``lat`` and ``lon``. Space is cut into cubes, and a point meets only the targets
    in its own and the 26 cubes around it. What lies beyond them is at least a cube's side away, so a nearer find
    is final; all other points go on to larger cubes. Targets at one position meet a point once.

    Each step is checkpointed, so that no task repeats the steps before and holds memory for all of them at once.
    """
    shared_dir(points.sparkSession)  # checkpoints need a folder
    def in_space(df: DataFrame) -> DataFrame:
        lat, lon = F.radians("lat"), F.radians("lon")
        return df.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))

    places = in_space(targets.groupBy("lat", "lon").agg(F.min("location_id").alias("nearest_id")))
    places = places.select("nearest_id", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), "x", "y", "z").checkpoint()
    left, found = in_space(points).checkpoint(), []
    for side in _CELLS:
        def cube(axis: str, step: str = "0") -> str:
            return f"CAST(floor({axis} / {side}D) AS INT) + {step}"

        around = places.selectExpr("*", "explode(sequence(-1, 1)) AS i").selectExpr("*", "explode(sequence(-1, 1)) AS j").selectExpr(
            "*", "explode(sequence(-1, 1)) AS k"
        ).selectExpr("nearest_id", "to_lat", "to_lon", f"{cube('x', 'i')} AS cx", f"{cube('y', 'j')} AS cy", f"{cube('z', 'k')} AS cz")
        own = left.selectExpr("*", f"{cube('x')} AS cx", f"{cube('y')} AS cy", f"{cube('z')} AS cz")
        distance = distance_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
        best = own.join(around, ["cx", "cy", "cz"]).groupBy("location_id").agg(F.min(F.struct(distance.alias("distance_km"), "nearest_id")).alias("best"))
        if side < _CELLS[-1]:  # a metre less, since distances are rounded
            best = best.where(F.col("best.distance_km") < side * EARTH_RADIUS_KM - 0.001)
        best = best.checkpoint()
        found.append(best.select("location_id", "best.nearest_id", "best.distance_km"))
        left = left.join(best.select("location_id"), "location_id", "left_anti")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every


def nearest_reporting_station(
    m: DataFrame, pages: DataFrame, days: int = 7, value_cap: float = VALUE_CAP, end: Anchor | None = None
) -> DataFrame:
    """For every listed station without a reading in the trailing window, the nearest one that has one, and its newest reading.

    Only stations with a valid position take part. If none reports, all columns but the id are NULL.
    """
    anchor = anchor_column(m, end)
    recent = m.where(_usable(value_cap) & rows_in_window(m, anchor, days) & F.col("location_id").isNotNull())
    readings = recent.groupBy("location_id").agg(F.max(F.struct("timestamp", "value")).alias("newest"))
    listed = positions(pages)
    silent = listed.join(readings, "location_id", "left_anti")
    nearest = nearest_points(silent, listed.join(readings, "location_id", "left_semi"))
    newest = readings.select(F.col("location_id").alias("nearest_id"), "newest.value", "newest.timestamp")
    return silent.select("location_id").join(nearest.join(newest, "nearest_id"), "location_id", "left").select(
        "location_id", "nearest_id", "distance_km", "value", "timestamp"
    )


SUSPECT_STATIONS_SQL = """
WITH daily AS (
  SELECT split_part(location_name, ' - ', 1) AS city, CAST("timestamp" AS DATE) AS day, location_id, max(value) >= 50 AS high
  FROM measurements
  WHERE location_id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(value) AND value < 1000
  GROUP BY ALL
),
compared AS (
  SELECT a.city, a.day, a.location_id, a.high, bool_or(b.high) AS any_other, bool_and(b.high) AS every_other
  FROM daily a JOIN daily b ON a.city IS NOT DISTINCT FROM b.city AND a.day = b.day AND a.location_id <> b.location_id
  GROUP BY ALL
)
SELECT city, location_id, count(*) AS shared_days,
       count(*) FILTER (WHERE high AND NOT any_other) AS lone_high_days,
       count(*) FILTER (WHERE NOT high AND every_other) AS lone_low_days
FROM compared GROUP BY ALL
"""

LIKE_FOR_LIKE_TREND_SQL = """
WITH months AS (
  SELECT split_part(location_name, ' - ', 1) AS city, location_id,
         CAST(month("timestamp") AS INTEGER) AS month, CAST(year("timestamp") AS INTEGER) AS year, avg(value) AS mean
  FROM measurements
  WHERE location_id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(value) AND value < 1000 AND value <> 0
  GROUP BY ALL
),
changes AS (
  SELECT a.city, a.location_id, a.year AS first, b.year AS last, (b.mean - a.mean) / (b.year - a.year) AS change
  FROM months a JOIN months b ON a.city IS NOT DISTINCT FROM b.city AND a.location_id = b.location_id
                             AND a.month = b.month AND a.year < b.year
)
SELECT city, round(median(change), 6) AS yearly_change, count(*) AS comparison_count,
       count(DISTINCT location_id) AS station_count, min(first) AS first_year, max(last) AS last_year
FROM changes GROUP BY city
"""

NEAREST_REPORTING_STATION_SQL = """
WITH recent AS (
  SELECT location_id, max(("timestamp", value)) AS newest
  FROM measurements
  WHERE isfinite(value) AND value < 1000 AND location_id IS NOT NULL
    AND "timestamp" >= (SELECT max("timestamp") - INTERVAL 7 DAY FROM measurements)
  GROUP BY ALL
),
listed AS (
  SELECT location_id, coordinates.latitude AS lat, coordinates.longitude AS lon
  FROM station_pages
  WHERE coordinates.latitude BETWEEN -90 AND 90 AND coordinates.longitude BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, coordinates.latitude, coordinates.longitude) = 1
),
pairs AS (
  SELECT a.location_id, b.location_id AS nearest_id, r.newest,
         round(2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))), 3) AS distance_km
  FROM listed a LEFT JOIN (listed b JOIN recent r ON r.location_id = b.location_id) ON true
  WHERE a.location_id NOT IN (SELECT location_id FROM recent)
)
SELECT location_id, nearest_id, distance_km, newest[2] AS value, newest[1] AS "timestamp"
FROM pairs
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY distance_km, nearest_id) = 1
"""
