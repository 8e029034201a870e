"""Flattening the landed listing, details and day pages."""

from __future__ import annotations

from datetime import datetime

from smogline.operators import catalog
from smogline.schemas import SENSOR_DAYS, STATION_DETAILS, STATION_PAGES

T0 = datetime(2026, 12, 1)


def pages_df(spark):
    # Listing rows made up for the test, with a repeat and empty coordinates.
    rows = [
        (1, 1, "Ankara - Kecioren", "Ankara", "Europe/Istanbul", (39.9, 32.8), T0),
        (1, 1, "Ankara - Kecioren", "Ankara", "Europe/Istanbul", (39.9, 32.8), T0),
        (2, 1, "Bursa", "Bursa", "Europe/Istanbul", None, T0),
        (3, 1, "Van-Merkez", None, "Europe/Istanbul", (None, None), T0),
    ]
    return spark.createDataFrame(rows, STATION_PAGES)


def details_df(spark):
    pm10, no2 = ("pm10", "µg/m³"), ("no2", "µg/m³")
    rows = [
        (1, 200, T0, "Ankara - Kecioren", "Ankara", ("TR",), [(11, pm10), (21, no2), (31, None)]),
        (3, 200, T0, "Van-Merkez", None, None, []),
        (3, 429, T0, None, None, None, None),
        (2, 200, T0, "Bursa", "Bursa", ("TR",), [(41, pm10)]),
    ]
    return spark.createDataFrame(rows, STATION_DETAILS)


def test_station_catalog_keeps_repeats_and_empty_coordinates(spark):
    got = sorted((tuple(r) for r in catalog.station_catalog(pages_df(spark)).collect()), key=repr)
    assert [r[0] for r in got] == [1, 1, 3]
    assert got[-1][4:] == (None, None)


def test_station_profile(spark):
    row = catalog.station_profile(pages_df(spark)).first()
    assert tuple(row) == (4, 3, 2, 1)


def test_sensor_catalog(spark):
    got = sorted((tuple(r) for r in catalog.sensor_catalog(pages_df(spark), details_df(spark)).collect()), key=repr)
    # Station 1 is listed twice, so its sensors appear twice; station 2 has no
    # coordinates and is not catalogued; station 3's list is empty.
    assert [r[0] for r in got] == [11, 11, 21, 21, 31, 31]
    assert got[-1][1:3] == (None, None)
    assert got[0][6] == "TR"


def test_daily_measurements(spark):
    sensors = catalog.sensor_catalog(pages_df(spark), details_df(spark))
    day = lambda sid, utc, sd: (sid, 1, T0, 10.0, ((utc, None), (None, None)), (9.0, 12.0, 8.0, sd))
    days = spark.createDataFrame(
        [day(11, "2022-03-01T21:00:00Z", 1.0), day(11, "2022-03-02T21:00:00Z", None),
         day(21, "2022-03-01T21:00:00Z", 2.0), day(77, "2022-03-01T21:00:00Z", 2.0)],
        SENSOR_DAYS,
    )
    pm10 = catalog.daily_measurements(days, sensors).collect()
    # Sensor 11 is catalogued twice (its station is listed twice), so each day doubles.
    assert len(pm10) == 4
    assert sorted(r["std_dev"] is None for r in pm10) == [False, False, True, True]
    everything = catalog.daily_measurements_all_parameters(days, sensors).collect()
    assert sorted({r["parameter"] for r in everything}) == ["no2", "pm10"]


def test_pending_detail_fetches(spark):
    got = sorted((tuple(r) for r in catalog.pending_detail_fetches(pages_df(spark), details_df(spark)).collect()), key=repr)
    assert got == []
    only_failures = details_df(spark).where("status <> 200 or location_id <> 3")
    got = sorted((tuple(r) for r in catalog.pending_detail_fetches(pages_df(spark), only_failures).collect()), key=repr)
    assert got == [(3, 1, 429)]


def test_city_mismatch(spark):
    pages = spark.createDataFrame(
        [(5, 1, "Çamlar-Yenimahalle", "Çamlar", None, None, T0),
         (6, 1, "Ovaçay - Sanayi", "Sanayi", None, None, T0),
         (7, 1, "Ovaçay - Merkez", "Ovaçay", None, None, T0)],
        STATION_PAGES,
    )
    got = sorted((tuple(r) for r in catalog.city_mismatch(pages).collect()), key=repr)
    assert got == [(5, "Çamlar-Yenimahalle", "Çamlar", "Çamlar-Yenimahalle"), (6, "Ovaçay - Sanayi", "Sanayi", "Ovaçay")]
