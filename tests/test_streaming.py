"""Streaming jobs: results equal the batch jobs, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil

import pytest

from smogline import operators as ops
from smogline import schemas
from smogline.sources import versioned
from smogline.sources.tables import read_measurements, table_path
from smogline.streaming import jobs


@pytest.fixture(scope="module")
def measurement_files(spark, tables_dirs, tmp_path_factory):
    """The odd fact table split into six files, to feed a stream file by file."""
    m = read_measurements(spark, tables_dirs["odd"])
    folder = str(tmp_path_factory.mktemp("measurement_files") / "parts")
    m.repartition(6).write.parquet(folder)
    return m, folder


def _feed(src, dst, names):
    for n in names:
        shutil.copy(os.path.join(src, n), os.path.join(dst, n))


def _parts(folder):
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def normalized(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_alerts_stream_restart_matches_batch(spark, measurement_files, tmp_path):
    m, folder = measurement_files
    live = str(tmp_path / "live")
    os.makedirs(live)
    state, result, ckpt = str(tmp_path / "state"), str(tmp_path / "result"), str(tmp_path / "ckpt")
    parts = _parts(folder)
    _feed(folder, live, parts[:2])

    def run():
        stream = jobs.read_stream(spark, live, schemas.MEASUREMENTS, max_files_per_trigger=1)
        jobs.start_alerts(stream, state, result, ckpt).awaitTermination()

    run()
    _feed(folder, live, parts[2:])
    run()
    run()  # a rerun with nothing new changes nothing
    got = normalized(versioned.read_current(spark, result))
    assert got == normalized(ops.alerts(m))


@pytest.mark.parametrize("kind", ["location", "city", "leaderboard"])
def test_state_streams_restart_match_batch(spark, measurement_files, tmp_path, kind):
    m, folder = measurement_files
    live = str(tmp_path / "live")
    os.makedirs(live)
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    parts = _parts(folder)
    _feed(folder, live, parts[:3])
    state_of = {
        "location": jobs.latest_location_state,
        "city": jobs.latest_city_state,
        "leaderboard": jobs.leaderboard_state,
    }[kind]
    shape = jobs.top_cities if kind == "leaderboard" else None

    def run():
        stream = jobs.read_stream(spark, live, schemas.MEASUREMENTS, max_files_per_trigger=2)
        jobs.start_complete_result(state_of(stream), result, ckpt, shape=shape).awaitTermination()

    run()
    _feed(folder, live, parts[3:])
    run()
    got = normalized(versioned.read_current(spark, result))
    want = {
        "location": ops.latest_per_location,
        "city": ops.latest_per_city,
        "leaderboard": ops.exceedance_leaderboard,
    }[kind](m)
    assert got == normalized(want)


def test_append_stream_is_exactly_once(spark, tables_dirs, tmp_path):
    days = spark.read.parquet(table_path(tables_dirs["odd"], "sensor_days"))
    src = str(tmp_path / "days_files")
    days.repartition(4).write.parquet(src)
    live = str(tmp_path / "live")
    os.makedirs(live)
    out, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    parts = _parts(src)
    sensors = ops.sensor_catalog(
        spark.read.parquet(table_path(tables_dirs["odd"], "station_pages")),
        spark.read.parquet(table_path(tables_dirs["odd"], "station_details")),
    )

    def run():
        stream = jobs.read_stream(spark, live, schemas.SENSOR_DAYS, max_files_per_trigger=1)
        jobs.start_append(jobs.daily_ingest_rows(stream, sensors), out, ckpt).awaitTermination()

    _feed(src, live, parts[:1])
    run()
    _feed(src, live, parts[1:])
    run()
    got = normalized(spark.read.parquet(out).select(*ops.daily_measurements(days, sensors).columns))
    assert got == normalized(ops.daily_measurements(days, sensors))
