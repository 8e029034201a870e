"""Ingest jobs: landed listings, details and day pages to catalogue, daily and clean tables.

Jobs that the pipeline publishes (station catalogue, sensor catalogue,
daily table, clean table) write a new committed version under the shared
folder and return it read back, which also cuts the lineage for the next
stage. Counts are observed during the write, not by extra passes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smogline import schemas
from smogline.functions import parse_id
from smogline.operators import catalog, prepare
from smogline.operators.resume import unfinished_day_pages
from smogline.plans.sizing import broadcast_if_small
from smogline.session import output_dir
from smogline.sources import files, versioned
from smogline.sources.tables import (
    read_daily_export,
    read_day_requests,
    read_sensor_days,
    read_station_details,
    read_station_pages,
)

log = logging.getLogger(__name__)

TRIAL_STATIONS = 50  # stations a trial run expands


def _publish(spark: SparkSession, df: DataFrame, *parts: str) -> DataFrame:
    published = versioned.publish(df, output_dir(spark, *parts))
    log.info("published %s: %s rows at %s", "/".join(parts), published.metrics.get("rows"), published.path)
    return published.read(spark, df.schema)


def station_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the station catalogue: listed stations that have coordinates."""
    stations = catalog.station_catalog(read_station_pages(spark, tables_dir))
    return _publish(spark, stations, "catalog", "stations")


def station_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of listed stations, those with coordinates, and their distinct ids and cities."""
    return catalog.station_profile(read_station_pages(spark, tables_dir))


def approx_station_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station profile with approximate distinct counts."""
    return catalog.approx_station_profile(read_station_pages(spark, tables_dir))


def sensor_catalog_frame(spark: SparkSession, tables_dir: str, max_locations: int | None = None) -> DataFrame:
    """The sensor catalogue, unpublished."""
    return catalog.sensor_catalog(
        read_station_pages(spark, tables_dir),
        read_station_details(spark, tables_dir),
        max_locations=max_locations,
    )


def sensor_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the sensor catalogue: one row per sensor of each catalogued station."""
    return _publish(spark, sensor_catalog_frame(spark, tables_dir), "catalog", "sensors")


def sensor_catalog_first_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor catalogue of the first 50 catalogued stations in id order (a trial run)."""
    return sensor_catalog_frame(spark, tables_dir, max_locations=TRIAL_STATIONS)


def sized_sensor_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor catalogue as a join side: broadcast when its checked size allows."""
    return broadcast_if_small(sensor_catalog_frame(spark, tables_dir))


def daily_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the daily table of pm10 sensors, counting the rows flattened."""
    daily = catalog.daily_measurements(
        read_sensor_days(spark, tables_dir), sized_sensor_catalog(spark, tables_dir)
    )
    return _publish(spark, daily, "daily", "pm10")


def daily_measurements_all_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows of every catalogued sensor, with its parameter."""
    return catalog.daily_measurements_all_parameters(
        read_sensor_days(spark, tables_dir), sized_sensor_catalog(spark, tables_dir)
    )


def city_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed stations whose name-derived city differs from the service locality."""
    return catalog.city_mismatch(read_station_pages(spark, tables_dir))


def pending_detail_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued stations still lacking a successful detail response."""
    return catalog.pending_detail_fetches(
        read_station_pages(spark, tables_dir), read_station_details(spark, tables_dir)
    )


def fetch_resume_day_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pm10 sensors whose day pages weren't read to the end, with the page to resume from."""
    return unfinished_day_pages(read_day_requests(spark, tables_dir), sensor_catalog_frame(spark, tables_dir))


def parameter_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sensors and stations per pollutant parameter."""
    return catalog.parameter_coverage(sensor_catalog_frame(spark, tables_dir))


def clean_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned export rows, unpublished."""
    return prepare.clean_measurements(
        read_daily_export(spark, tables_dir), sized_sensor_catalog(spark, tables_dir)
    )


def clean_csv_export(spark: SparkSession, export_csv: str, sensors_csv: str) -> DataFrame:
    """Clean a daily export written as CSV, naming readings from a sensor-catalogue CSV.

    Both files are read as text with normalised headers and typed by column
    name; this is the path for exports landed as files rather than tables.
    """
    export = files.read_text_table(spark, export_csv, schemas.DAILY_EXPORT_COLUMNS)
    names = files.read_text_table(spark, sensors_csv, ["sensor_id", "location_name"])
    sensors = names.select(
        parse_id("sensor_id").alias("sensor_id"),
        F.nullif(F.col("location_name"), F.lit("")).alias("location_name"),
    )
    return prepare.clean_measurements(export, broadcast_if_small(sensors))


def clean_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean table: the text export typed, in local time, named from the catalogue.

    An unparseable date fails the job before the version is committed.
    """
    return _publish(spark, clean_frame(spark, tables_dir), "clean", "measurements")


def conformed_frame(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Observation]:
    """The conformed rows, with an observation that counts rows read and dropped when they run."""
    clean = clean_frame(spark, tables_dir)
    prepare.require_columns(clean, prepare.FACT_COLUMNS)
    audit = Observation("conform")
    observed = clean.observe(
        audit,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(prepare.incomplete()).alias("rows_dropped"),
    )
    return prepare.conform_measurements(observed), audit


def conform_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cleaned rows conformed to the fact table's five columns.

    Required columns are checked before anything is written; the rows read
    and dropped are counted while the version is written and logged.
    """
    conformed, audit = conformed_frame(spark, tables_dir)
    result = _publish(spark, conformed, "conformed", "measurements")
    counts = audit.get
    log.info("conform: %s rows read, %s dropped as incomplete", counts["rows_read"], counts["rows_dropped"])
    return result


def conform_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, dropped as incomplete and kept by the conform step."""
    return prepare.conform_audit(clean_frame(spark, tables_dir))
