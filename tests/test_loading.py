"""Loading a clean CSV, listing rejected lines and repairing names, on small made-up tables."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from smogline import schemas
from smogline.operators import catalog, prepare
from smogline.plans import storage
from smogline.sources import versioned

D = datetime


def write(folder, text):
    os.makedirs(folder)
    with open(f"{folder}/rows.csv", "w", encoding="utf-8") as file:
        file.write(text)
    return folder


def test_csv_load_replaces_the_table_or_leaves_it(spark, scratch):
    table = f"{scratch}/table"
    good = write(f"{scratch}/good", """extra,value,timestamp,location_name,location_id,sensor_id
x,1.5,2020-01-02 03:04:05,"Ankara - A, B",2.0,12.0
x,1.5,2020-01-02 03:04:05,"Ankara - A, B",2.0,12.0
x,NaN,2020-01-02 03:04:05,A,2,1
x,1,2020-01-02 03:04:05,"",2,1
x,1,,A,2,1
""")
    loaded = storage.load_csv(spark, good, table)
    row = (12, 2, "Ankara - A, B", 1.5, D(2020, 1, 2, 3, 4, 5))
    assert [tuple(r)[1:] for r in loaded.collect()] == [row, row]
    assert len({r.id for r in loaded.collect()}) == 2 and min(r.id for r in loaded.collect()) > 0

    header = "sensor_id,location_id,location_name,value,timestamp\n"
    bad = {"id": "a,1,A,1,2020-01-01", "value": '1,1,A,"1,5",2020-01-01', "time": "1,1,A,1,2020-13-01", "column": None}
    for name, line in bad.items():
        text = f"{header}{line}\n" if line else "sensor_id,value\n1,2\n"
        with pytest.raises(Exception, match="unreadable|lacks"):
            storage.load_csv(spark, write(f"{scratch}/{name}", text), table)
    assert versioned.read_current(spark, table).count() == 2

    assert storage.load_csv(spark, write(f"{scratch}/none", header), table).collect() == []


def test_every_line_has_its_first_reason_or_none(spark):
    cases = {
        ("1", "2", "2020-01-01", "5"): None,
        (" 1.0 ", "2", "2020-01-01T10:00:00.5 +03:00", "-1e3"): None,
        ("1", "2", "2020-01-01 23:59Z", "1000000"): None,
        ("", "x", "", ""): "missing",
        ("1", "2", "2020-01-01", " NaN"): "missing",
        ("1.5", "2", "2020-01-01", "5"): "unreadable",
        ("9223372036854775808", "2", "2020-01-01", "5"): "unreadable",
        ("1", "2", "2020-02-30", "5"): "unreadable",
        ("1", "2", "2020-02-03T24:00:00Z", "5"): "unreadable",
        ("1", "2", "2020-2-3", "5"): "unreadable",
        ("1", "2", "2020-01-01", "12,5"): "unreadable",
        ("1", "2", "2020-01-01", "1e999"): "unreadable",
        ("1", "2", "2020-01-01", "5d"): "unreadable",
        ("3", "2", "2020-01-01", "5"): "unknown sensor",
        ("4", "2", "2020-01-01", "5"): "unknown sensor",
    }
    export = spark.createDataFrame([(*line, "x") for line in [*cases, *cases]], "sensor_id string, location_id string, date_utc string, value string, city string")
    sensors = spark.createDataFrame([(1, "A"), (1, "B"), (4, None), (None, "C")], "sensor_id long, location_name string")
    got = sorted(tuple(r) for r in prepare.rejected_lines(export, sensors).collect())
    assert got == sorted([(*line, reason) for line, reason in cases.items() if reason] * 2)


def test_lines_without_a_reason_load(spark):
    dates = ["2020-01-01", "2020-01-01T10:00:00.5 +03:00", "2020-01-01 23:59Z", "2020-01-01T10:00", "2020-01-01 10:00:00-0300", "2020-01-01T10:00:00.123456789Z", "2020-01-01T10:00:00,5z", "2020-01-01 10:00+03", "2020-01-01T10:00:00"]
    export = spark.createDataFrame([("1", "2", d, "5") for d in dates], "sensor_id string, location_id string, date_utc string, value string")
    sensors = spark.createDataFrame([(1, "A")], "sensor_id long, location_name string")
    assert prepare.rejected_lines(export, sensors).collect() == []
    assert prepare.conform_measurements(prepare.clean_measurements(export, sensors)).count() == len(dates)


def test_newest_listed_name_wins(spark):
    pages = spark.createDataFrame(
        [(1, 1, "Old", None, None, None, D(2020, 1, 1)), (1, 1, "New b", None, None, None, D(2020, 1, 2)), (1, 1, "New a", None, None, None, D(2020, 1, 2)),
         (1, 1, None, None, None, None, D(2020, 1, 3)), (2, 1, None, None, None, None, D(2020, 1, 3))], schemas.STATION_PAGES)
    m = spark.createDataFrame([(1, 1, 1, None, 1.0, None), (2, 1, 1, "New a", 1.0, None), (3, 1, 2, "Kept ", 1.0, None), (4, 1, None, "Kept", 1.0, None)], schemas.MEASUREMENTS)
    once = catalog.with_current_names(m, pages)
    assert sorted((r.id, r.location_name) for r in once.collect()) == [(1, "New a"), (2, "New a"), (3, "Kept "), (4, "Kept")]
    assert sorted(map(tuple, catalog.with_current_names(once, pages).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
