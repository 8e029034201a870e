"""Readers for the project's tables, each with its declared schema.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``. Reading with the declared schema keeps column pruning
and filter pushdown intact and fails on drifted files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables by name from a folder of tables."""
    if name not in schemas.TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(schemas.TABLES)}")
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_measurements(spark: SparkSession, tables_dir: str, with_day: bool = False) -> DataFrame:
    """The fact table; ``with_day`` adds each reading's ``day``, NULL where the files lack it."""
    if with_day:
        return spark.read.schema(schemas.DATED_MEASUREMENTS).parquet(table_path(tables_dir, "measurements"))
    return read_table(spark, tables_dir, "measurements")


def read_station_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_pages")


def read_station_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_details")


def read_sensor_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_days")


def read_day_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "day_requests")


def read_daily_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily export, every column read as text."""
    return read_table(spark, tables_dir, "daily_export")
