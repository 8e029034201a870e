"""Monitoring jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the fact table with its declared schema and applies one
operator, with the service's defaults unless others are given. Jobs with a trailing window collect
the anchor first (one scalar from the ``timestamp`` column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline import operators as ops
from smogline.session import output_dir
from smogline.sources import files
from smogline.sources.tables import read_measurements, read_station_pages

HISTORY_ROWS = 1_000_000  # readings of stations that one task replays


def data_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest timestamp in the fact table: the anchor of every trailing window."""
    return ops.data_end(read_measurements(spark, tables_dir))


def trailing_window(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Fact-table rows in the trailing window (both ends inclusive)."""
    m = read_measurements(spark, tables_dir, with_day=True)
    return ops.trailing_window(m, days=days, end=ops.anchor_of(m)).drop("day")


def alerts(
    spark: SparkSession, tables_dir: str, days: int = 7, threshold: str = "both", value_cap: float = 1000.0
) -> DataFrame:
    """Cities at the TR or WHO limit (or the one that ``threshold`` names) in the trailing window."""
    m = read_measurements(spark, tables_dir, with_day=True)
    return ops.alerts(m, days=days, threshold=threshold, value_cap=value_cap, end=ops.anchor_of(m))


def alerts_tr(spark: SparkSession, tables_dir: str, days: int = 7, value_cap: float = 1000.0) -> DataFrame:
    """Cities at the national limit of 50 in the trailing window."""
    return alerts(spark, tables_dir, days=days, threshold="tr", value_cap=value_cap)


def alerts_who(spark: SparkSession, tables_dir: str, days: int = 7, value_cap: float = 1000.0) -> DataFrame:
    """Cities at the WHO limit of 15 in the trailing window."""
    return alerts(spark, tables_dir, days=days, threshold="who", value_cap=value_cap)


def location_alerts(spark: SparkSession, tables_dir: str, days: int = 7, value_cap: float = 1000.0) -> DataFrame:
    """The trailing-window alert per station."""
    m = read_measurements(spark, tables_dir, with_day=True)
    return ops.location_alerts(m, days=days, value_cap=value_cap, end=ops.anchor_of(m))


def recent_exceedances(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """The report's recent-exceedance list (uncapped, from ``days`` before the anchor)."""
    m = read_measurements(spark, tables_dir, with_day=True)
    return ops.recent_exceedances(m, days=days, end=ops.anchor_of(m))


def alert_history(spark: SparkSession, tables_dir: str, days: int = 7, value_cap: float = 1000.0) -> DataFrame:
    """The city alert replayed at the end of every day in the table."""
    return ops.alert_history(read_measurements(spark, tables_dir), days=days, value_cap=value_cap)


def alert_history_by_location(spark: SparkSession, tables_dir: str, days: int = 7, value_cap: float = 1000.0) -> DataFrame:
    """The alert replayed per station at the end of every day in the table."""
    m = read_measurements(spark, tables_dir)
    return ops.alert_history(m, days=days, value_cap=value_cap, by="location_id", parts=1 + m.count() // HISTORY_ROWS)


def pollution_episodes(spark: SparkSession, tables_dir: str, limit: float = 50.0) -> DataFrame:
    """Per city: the unbroken runs of days at the national limit, for one alert per episode."""
    return ops.pollution_episodes(read_measurements(spark, tables_dir), limit=limit)


def answers_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and window of 1 to 60 days (and all time): the figures behind every alert and ranking request."""
    m = read_measurements(spark, tables_dir, with_day=True)
    return ops.answers_by_window(m, end=ops.anchor_of(m))


def suspect_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: the days on which it alone reached, or alone missed, the limit in its city."""
    return ops.suspect_stations(read_measurements(spark, tables_dir))


def like_for_like_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: the yearly change of the air, free of seasons and of stations that came or went."""
    return ops.like_for_like_trend(read_measurements(spark, tables_dir))


def nearest_reporting_station(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """For every listed station without a recent reading: the nearest one that has one."""
    m = read_measurements(spark, tables_dir, with_day=True)
    return ops.nearest_reporting_station(m, read_station_pages(spark, tables_dir), days=days, end=ops.anchor_of(m))


def forecast_city_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: its forecast daily level for the coming week, and for the last one as a test."""
    m = read_measurements(spark, tables_dir, with_day=True)
    return ops.forecast_city_levels(m, end=ops.anchor_of(m))


def daily_city_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and local day: mean non-zero reading, maximum and count below the cap."""
    return ops.daily_city_means(read_measurements(spark, tables_dir))


def latest_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the newest non-null reading of every station as JSON records; return them in ``location_id`` order."""
    latest = ops.latest_per_location(read_measurements(spark, tables_dir))
    records = files.publish_json(latest, output_dir(spark, "serving", "latest_by_location"))
    return records.orderBy(F.asc_nulls_last("location_id"))


def latest_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest non-null reading in every city."""
    return ops.latest_per_city(read_measurements(spark, tables_dir))


def worst_reading_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest reading below the outlier cap in every city."""
    return ops.worst_reading_per_city(read_measurements(spark, tables_dir))


def rank_dirtiest(
    spark: SparkSession, tables_dir: str,
    min_samples: int = 5,
    value_cap: float = 1000.0,
    limit: int = 10,
) -> DataFrame:
    """The cities with the highest mean non-zero reading, all-time."""
    m = read_measurements(spark, tables_dir)
    return ops.rank_cities(m, kind="dirtiest", min_samples=min_samples, value_cap=value_cap, limit=limit)


def rank_cleanest(
    spark: SparkSession, tables_dir: str,
    min_samples: int = 5,
    value_cap: float = 1000.0,
    limit: int = 10,
) -> DataFrame:
    """The cities with the lowest mean non-zero reading, all-time."""
    m = read_measurements(spark, tables_dir)
    return ops.rank_cities(m, kind="cleanest", min_samples=min_samples, value_cap=value_cap, limit=limit)


def rank_dirtiest_windowed(
    spark: SparkSession, tables_dir: str,
    days: int = 7,
    min_samples: int = 5,
    value_cap: float = 1000.0,
    limit: int = 10,
) -> DataFrame:
    """The dirtiest cities over the trailing window."""
    m = read_measurements(spark, tables_dir, with_day=True)
    return ops.rank_cities(
        m, kind="dirtiest", days=days, min_samples=min_samples, value_cap=value_cap, limit=limit, end=ops.anchor_of(m)
    )


def rank_cleanest_windowed(
    spark: SparkSession, tables_dir: str,
    days: int = 7,
    min_samples: int = 5,
    value_cap: float = 1000.0,
    limit: int = 10,
) -> DataFrame:
    """The cleanest cities over the trailing window."""
    m = read_measurements(spark, tables_dir, with_day=True)
    return ops.rank_cities(
        m, kind="cleanest", days=days, min_samples=min_samples, value_cap=value_cap, limit=limit, end=ops.anchor_of(m)
    )


def exceedance_leaderboard(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The cities with the most readings at or above the national limit of 50."""
    return ops.exceedance_leaderboard(read_measurements(spark, tables_dir), level=50.0, limit=limit)


def exceedance_leaderboard_who(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The cities with the most readings at or above the WHO limit of 15."""
    return ops.exceedance_leaderboard(read_measurements(spark, tables_dir), level=15.0, limit=limit)


def yearly_trend(spark: SparkSession, tables_dir: str, value_cap: float = 1000.0) -> DataFrame:
    """Mean non-zero reading and sample count for 2016 and 2022."""
    return ops.yearly_trend(read_measurements(spark, tables_dir, with_day=True), value_cap=value_cap)


def yearly_trend_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean non-zero reading and sample count for every year."""
    return ops.yearly_trend(read_measurements(spark, tables_dir), years=None)


def exceedance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and year: TR and WHO exceedances and all readings."""
    return ops.exceedance_by_year(read_measurements(spark, tables_dir))


def city_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and year: rounded mean, maximum and sample count below the cap."""
    return ops.city_year_trend(read_measurements(spark, tables_dir))


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: span, readings, non-null values and distinct days."""
    return ops.station_coverage(read_measurements(spark, tables_dir))


def stale_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations without a non-null reading in the trailing seven days."""
    m = read_measurements(spark, tables_dir)
    return ops.stale_locations(m, days=7, end=ops.anchor_of(m))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(sensor, time) pairs stored more than once."""
    return ops.duplicate_readings(read_measurements(spark, tables_dir))


def sensor_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: the days missing from its daily series."""
    return ops.sensor_gaps(read_measurements(spark, tables_dir))


def city_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names that differ only by case, blanks or Unicode form."""
    return ops.city_variants(read_measurements(spark, tables_dir))


def approx_distinct_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: rows and an approximate count of distinct sensors."""
    return ops.approx_distinct_sensors(read_measurements(spark, tables_dir))
