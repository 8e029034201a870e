"""Streaming jobs over a folder of tables, run until the available input is processed.

Each job reads its input table as a stream, keeps its checkpoint and output
under ``streams/<job>/<key>/`` in the shared folder (the key is derived
from the input path, so a rerun resumes where a stopped run ended), and
returns the final result. On a live feed, start the same queries with
``once=False`` from :mod:`smogline.streaming.jobs` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline import schemas
from smogline.operators import catalog as catalog_ops
from smogline.plans.sizing import broadcast_if_small
from smogline.session import output_dir, run_key
from smogline.sources import versioned
from smogline.sources.tables import read_station_details, read_station_pages, table_path
from smogline.streaming import jobs


# Files per micro-batch: bounds each batch on a large backlog.
FILES_PER_TRIGGER = 1000


def _root(spark: SparkSession, name: str, tables_dir: str) -> str:
    return output_dir(spark, "streams", name, run_key(tables_dir))


def _measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.read_stream(
        spark, table_path(tables_dir, "measurements"), schemas.MEASUREMENTS, FILES_PER_TRIGGER
    )


def _run_complete(spark, name, tables_dir, state, shape=None) -> DataFrame:
    root = _root(spark, name, tables_dir)
    query = jobs.start_complete_result(state, f"{root}/result", f"{root}/checkpoint", shape=shape)
    query.awaitTermination()
    return versioned.read_current(spark, f"{root}/result")


def streaming_latest_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest non-null reading per station, maintained as readings arrive."""
    state = jobs.latest_location_state(_measurements(spark, tables_dir))
    result = _run_complete(spark, "latest_per_location", tables_dir, state)
    return result.orderBy(F.col("location_id").asc_nulls_last())


def streaming_latest_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest non-null reading per city, maintained as readings arrive."""
    state = jobs.latest_city_state(_measurements(spark, tables_dir))
    return _run_complete(spark, "latest_per_city", tables_dir, state)


def streaming_exceedance_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cities with the most readings at or above the national limit, kept current."""
    state = jobs.leaderboard_state(_measurements(spark, tables_dir))
    result = _run_complete(spark, "exceedance_leaderboard", tables_dir, state, shape=jobs.top_cities)
    return jobs.top_cities(result)


def streaming_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-day city alerts, kept current as readings arrive."""
    root = _root(spark, "alerts", tables_dir)
    query = jobs.start_alerts(
        _measurements(spark, tables_dir), f"{root}/state", f"{root}/result", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return versioned.read_current(spark, f"{root}/result").orderBy(
        F.col("worst_value").desc(), F.col("city").asc_nulls_last()
    )


def _static_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The static side of the stream-static joins, broadcast when its checked size allows."""
    return broadcast_if_small(
        catalog_ops.sensor_catalog(
            read_station_pages(spark, tables_dir), read_station_details(spark, tables_dir)
        )
    )


def streaming_daily_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day pages flattened into the daily table as they land, exactly once across restarts."""
    root = _root(spark, "daily_ingest", tables_dir)
    days = jobs.read_stream(
        spark, table_path(tables_dir, "sensor_days"), schemas.SENSOR_DAYS, FILES_PER_TRIGGER
    )
    rows = jobs.daily_ingest_rows(days, _static_sensors(spark, tables_dir))
    jobs.start_append(rows, f"{root}/daily", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/daily").select(*catalog_ops.DAILY_COLUMNS)


def streaming_clean_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines cleaned into local-time rows as they arrive, exactly once across restarts."""
    root = _root(spark, "clean", tables_dir)
    export = jobs.read_stream(
        spark, table_path(tables_dir, "daily_export"), schemas.DAILY_EXPORT, FILES_PER_TRIGGER
    )
    rows = jobs.clean_rows(export, _static_sensors(spark, tables_dir))
    jobs.start_append(rows, f"{root}/clean", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(schemas.CLEAN).parquet(f"{root}/clean")
