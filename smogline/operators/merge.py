"""Landed day pages as readings to merge into the fact table, and what a merge does to the alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions import utc_text_to_local
from smogline.functions.columns import DEFAULT_ZONE
from smogline.operators.catalog import DEFAULT_POLLUTANT

KEYS = ["sensor_id", "timestamp"]


def landed_readings(days: DataFrame, sensors: DataFrame, pollutant: str = DEFAULT_POLLUTANT, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One reading per sensor and local time out of landed day pages, in the fact table's columns.

    The newest response wins, and of its values for one time the greatest. A sensor listed for
    several stations, or under several names, belongs to the smallest id and its first name. Readings
    without a value or date, and those of sensors without a named station, are left out.
    """
    start = F.col("period.datetimeFrom.utc")
    readings = days.where(F.col("value").isNotNull() & start.isNotNull() & F.col("sensor_id").isNotNull())
    newest = (
        readings.groupBy("sensor_id", utc_text_to_local(start, zone).alias("timestamp"))
        .agg(F.max(F.struct("fetched_at", "value")).getField("value").alias("value"))
    )
    named = sensors.where((F.col("parameter") == F.lit(pollutant)) & F.col("location_name").isNotNull())
    stations = named.groupBy("sensor_id").agg(F.min(F.struct("location_id", "location_name")).alias("station"))
    return newest.join(stations, "sensor_id").select("sensor_id", "station.location_id", "station.location_name", "value", "timestamp")


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per city with an alert before or after an update: whether it is new, ongoing or ended, and both counts.

    Both are results of :func:`smogline.operators.alerts`. The NULL city is one city.
    """
    figures = ["city", "tr_exceed_count", "who_exceed_count", "worst_value", "latest_exceed_ts"]
    both = before.select(*figures, F.lit(False).alias("new")).union(after.select(*figures, F.lit(True).alias("new")))
    new, old = F.col("new"), ~F.col("new")

    def of(side, column):
        return F.max(F.when(side, F.col(column)))

    return both.groupBy("city").agg(
        F.when(~F.bool_or(old), "new").when(~F.bool_or(new), "ended").otherwise("ongoing").alias("change"),
        F.coalesce(of(old, "tr_exceed_count"), F.lit(0)).cast("bigint").alias("tr_before"),
        F.coalesce(of(new, "tr_exceed_count"), F.lit(0)).cast("bigint").alias("tr_after"),
        F.coalesce(of(old, "who_exceed_count"), F.lit(0)).cast("bigint").alias("who_before"),
        F.coalesce(of(new, "who_exceed_count"), F.lit(0)).cast("bigint").alias("who_after"),
        of(new, "worst_value").alias("worst_value"),
        of(new, "latest_exceed_ts").alias("latest_exceed_ts"),
    )
