"""Unreadable values, date forms, empty tables and newly landed data. The rows are made up for the test."""

from __future__ import annotations

import shutil
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from smogline import schemas
from smogline.functions import parse_id, parse_number, utc_text_to_local
from smogline.plans import reports, storage

D = datetime


@pytest.mark.parametrize("parse, text", [(parse_number, "12,5"), (parse_number, "high"), (parse_id, "x1")])
def test_unreadable_text_is_named_in_the_error(spark, text, parse):
    df = spark.createDataFrame([(text,)], "t string").select(parse("t").alias("v")).where("v IS NOT NULL")
    with pytest.raises(PySparkException, match=text):
        df.collect()


def test_empty_text_and_nan_stay_null(spark):
    df = spark.createDataFrame([("",), ("NaN",), (None,), ("12.0",)], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [None, None, None, 12.0]


@pytest.mark.parametrize(
    "text, local",
    [
        ("2020-01-01", D(2020, 1, 1, 3)),
        ("2020-01-01 00:00", D(2020, 1, 1, 3)),
        ("2020-01-01T00:00:00.75", D(2020, 1, 1, 3)),
        ("2020-01-01 00:00:00 +03:00", D(2020, 1, 1)),
        ("2020-01-01T00:00:00Z", D(2020, 1, 1, 3)),
        ("2020-01-01T00:00:00-05:00", D(2020, 1, 1, 8)),
    ],
)
def test_date_forms(spark, text, local):
    assert spark.createDataFrame([(text,)], "t string").select(utc_text_to_local("t")).first()[0] == local


@pytest.mark.parametrize("text", ["soon", "2020-13-01", "2020-01-01 Europe/Paris", "2020"])
def test_other_dates_fail(spark, text):
    with pytest.raises(PySparkException, match="unparseable date_utc"):
        spark.createDataFrame([(text,)], "t string").select(utc_text_to_local("t")).collect()


@pytest.mark.parametrize("job", [storage.dedupe_measurements, storage.quarantine_measurements, reports.serving_snapshot])
def test_empty_fact_table(spark, scratch, job):
    spark.createDataFrame([], schemas.MEASUREMENTS).write.parquet(f"{scratch}/measurements.parquet")
    assert job(spark, scratch).collect() == []


def test_ingest_sees_new_pages_and_becomes_the_current_table(spark, tables_dirs, tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    for name in ("station_pages", "station_details"):
        shutil.copy(f"{tables_dirs['sf0.001']}/{name}.parquet", folder)
    days = spark.read.parquet(f"{tables_dirs['sf0.001']}/sensor_days.parquet")
    days.write.parquet(f"{folder}/sensor_days.parquet")
    first = storage.ingest_to_table(spark, str(folder)).count()
    assert storage.ingest_to_table(spark, str(folder)).count() == first > 0
    days.write.mode("append").parquet(f"{folder}/sensor_days.parquet")
    assert storage.ingest_to_table(spark, str(folder)).count() == 2 * first

    table = storage.fact_table_dir(spark)
    fact = storage.ingest_to_table(spark, str(folder))
    storage.refresh_table(fact.where(F.col("value") > 20), table)
    again = storage.ingest_to_table(spark, str(folder))
    assert again.count() == 2 * first
    assert storage.versioned.read_current(spark, table).count() == 2 * first
