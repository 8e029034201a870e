"""Cleaning and conforming: time zones, text parsing, catalogue fan-out and dropped rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from smogline.functions import parse_id, parse_number, utc_text_to_local
from smogline.operators import prepare
from smogline.schemas import DAILY_EXPORT

D = datetime

# Export lines made up for the test: (sensor_id, location_id, date_utc, value) as text.
EXPORT = [
    ("11", "1", "2016-01-14T22:00:00Z", "40.0"),
    ("11", "1", "2016-06-14T21:00:00Z", "41.0"),
    ("11", "1", "2016-12-31T21:00:00Z", "42.0"),
    ("12", "2", "2022-03-09T21:00:00Z", "0.0"),
    ("99", "9", "2022-03-09T21:00:00Z", "7.0"),
    ("11", "", "2022-03-08T21:00:00Z", "8.0"),
    ("11", "1", "2022-03-07T21:00:00Z", ""),
    ("", "1", "2022-03-07T21:00:00Z", "9.0"),
    ("11", "1", "", "9.0"),
]


def export_df(spark, rows):
    full = [(s, loc, "", "", d, v, "", "", "", "") for s, loc, d, v in rows]
    return spark.createDataFrame(full, DAILY_EXPORT)


@pytest.fixture(scope="module")
def sensors(spark):
    return spark.createDataFrame(
        [(11, "Ankara - Kecioren"), (12, "Ankara - Sincan"), (12, "Ankara - Sincan")],
        "sensor_id bigint, location_name string",
    )


def test_clean_converts_zones_and_fans_out(spark, sensors):
    clean = prepare.clean_measurements(export_df(spark, EXPORT), sensors)
    got = sorted((tuple(r) for r in clean.collect()), key=repr)
    assert got == sorted([
        (11, 1, "Ankara - Kecioren", D(2016, 1, 15), 40.0),
        (11, 1, "Ankara - Kecioren", D(2016, 6, 15), 41.0),
        (11, 1, "Ankara - Kecioren", D(2017, 1, 1), 42.0),
        (12, 2, "Ankara - Sincan", D(2022, 3, 10), 0.0),
        (12, 2, "Ankara - Sincan", D(2022, 3, 10), 0.0),
        (99, 9, None, D(2022, 3, 10), 7.0),
        (11, None, "Ankara - Kecioren", D(2022, 3, 9), 8.0),
    ], key=repr)
    conformed = prepare.conform_measurements(clean)
    assert conformed.count() == 5
    audit = prepare.conform_audit(clean).first()
    assert (audit["rows_read"], audit["rows_dropped"], audit["rows_kept"]) == (7, 2, 5)


@pytest.mark.parametrize(
    "text",
    [
        "2022-03-09 21:00:00",
        "2022-03-10T00:00:00+03:00",
        "2022-03-09T21:00:00+00:00",
        "2022-03-09T21:00:00.900Z",
        "2022-03-09T21:00:00Z",
    ],
)
def test_date_forms_agree(spark, text):
    got = spark.range(1).select(utc_text_to_local(F.lit(text)).alias("t")).first()["t"]
    assert got == D(2022, 3, 10)


def test_result_does_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = spark.range(1).select(utc_text_to_local(F.lit("2016-01-14 22:00:00")).alias("t")).first()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == D(2016, 1, 15)


def test_unparseable_date_fails(spark, sensors):
    bad = export_df(spark, [("11", "1", "junk", "1.0")])
    with pytest.raises(Exception, match="unparseable"):
        prepare.clean_measurements(bad, sensors).collect()


def test_missing_value_column_fails(spark, sensors):
    no_value = export_df(spark, EXPORT).drop("value")
    with pytest.raises(ValueError):
        prepare.clean_measurements(no_value, sensors)


def test_missing_fact_column_fails_before_anything(spark):
    df = spark.createDataFrame([(1, 2)], "sensor_id bigint, location_id bigint")
    with pytest.raises(ValueError):
        prepare.conform_measurements(df)


def test_text_parsing(spark):
    df = spark.createDataFrame(
        [("12.0", "NaN"), ("12", "nan"), ("", "1.5"), ("7", "")], "i string, v string"
    )
    got = [tuple(r) for r in df.select(parse_id("i"), parse_number("v")).collect()]
    assert got == [(12, None), (12, None), (None, 1.5), (7, None)]


def test_clean_from_csv_files_with_bom_and_messy_headers(spark, tmp_path):
    export_csv = tmp_path / "export.csv"
    sensors_csv = tmp_path / "sensors.csv"
    header = "sensor_id,location_id,city,country,date_utc,value,avg,max,min,std_dev\n"
    export_csv.write_text(
        "﻿" + header
        + "11,1,Ankara,TR,2016-01-14T22:00:00Z,40.0,,,,\n"
        + "12.0,2,Ankara,TR,2022-03-09 21:00:00,NaN,,,,\n"
        + "12,2,Ankara,TR,2022-03-09T21:00:00Z,0.0,,,,\n",
        encoding="utf-8",
    )
    sensors_csv.write_text(
        "﻿ Sensor ID,Location Name \n11,\"Ankara - Kecioren, \"\"Eski\"\"\"\n12,Ankara - Sincan\n",
        encoding="utf-8",
    )
    from smogline.plans.ingest import clean_csv_export

    got = sorted((tuple(r) for r in clean_csv_export(spark, str(export_csv), str(sensors_csv)).collect()), key=repr)
    assert got == [
        (11, 1, 'Ankara - Kecioren, "Eski"', D(2016, 1, 15), 40.0),
        (12, 2, "Ankara - Sincan", D(2022, 3, 10), 0.0),
    ]


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, "a")], "` Sensor ID` int, `Location Name ` string")
    assert prepare.normalize_headers(df).columns == ["sensor_id", "location_name"]
