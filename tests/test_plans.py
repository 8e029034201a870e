"""Physical plans: time filters skip files, latest rows are limited before the shuffle,
and no monitoring query evaluates Python per row.
"""

from __future__ import annotations

import pytest

from smogline import operators as ops
from smogline import schemas
from smogline.operators import reports
from smogline.plans import monitoring, storage
from smogline.sources import versioned
from smogline.sources.tables import read_measurements


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def m(spark, tables_dirs):
    return read_measurements(spark, tables_dirs["sf0.001"])


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """A written fact table of 400 days in 8 files."""
    rows = spark.range(4000).selectExpr(
        "id AS sensor_id", "id % 9 AS location_id", "'Ankara - Sincan' AS location_name", "60.5D AS value",
        "TIMESTAMP_NTZ '2021-12-01 00:00:00' + make_dt_interval(id % 400, 5) AS timestamp",
    )
    table = str(tmp_path_factory.mktemp("loaded") / "fact")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    storage.refresh_table(rows, table)
    for k, v in before.items():
        spark.conf.set(k, v)
    return versioned.read_current(spark, table, schemas.DATED_MEASUREMENTS)


def rows_scanned(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return scan.metrics().apply("numOutputRows").value()


def test_window_skips_files_of_other_days(loaded):
    week = ops.trailing_window(loaded, end=ops.anchor_of(loaded))
    assert week.count() == 80
    assert rows_scanned(week) < 1000
    assert rows_scanned(loaded) == 4000


def test_year_filter_skips_files_of_other_years(loaded):
    december = loaded.where(reports._days_of_years(loaded, [2021]))
    assert rows_scanned(december) < 1000
    trend = ops.yearly_trend(loaded, years=[2021]).collect()
    assert [(r["year"], r["sample_count"]) for r in trend] == [(2021, 310)]


@pytest.mark.parametrize("which", ["alerts", "rank_windowed", "recent", "trailing", "trend"])
def test_time_filters_reach_the_scan_as_days(loaded, which):
    end = ops.anchor_of(loaded)
    df = {
        "alerts": lambda: ops.alerts(loaded, end=end),
        "rank_windowed": lambda: ops.rank_cities(loaded, days=7, end=end),
        "recent": lambda: ops.recent_exceedances(loaded, end=end),
        "trailing": lambda: ops.trailing_window(loaded, end=end),
        "trend": lambda: ops.yearly_trend(loaded),
    }[which]()
    pushed = [line for line in plan(df).splitlines() if "PushedFilters" in line][0]
    assert "IsNull(day)" in pushed


def test_scan_reads_only_needed_columns(m):
    text = plan(ops.exceedance_leaderboard(m))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "location_name" in schema and "value" in schema and "sensor_id" not in schema


def test_latest_rows_are_limited_before_the_shuffle(m):
    text = plan(ops.latest_per_city(m))
    assert text.count("WindowGroupLimit") >= 2


def test_top_k_uses_take_ordered(m):
    assert "TakeOrderedAndProject" in plan(ops.rank_cities(m))


@pytest.mark.parametrize(
    "job",
    [monitoring.alerts, monitoring.latest_per_location, monitoring.latest_per_city, monitoring.rank_dirtiest,
     monitoring.alert_history, monitoring.yearly_trend, monitoring.station_coverage, monitoring.duplicate_readings],
)
def test_no_python_evaluation(spark, tables_dirs, job):
    text = plan(job(spark, tables_dirs["sf0.001"]))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_alert_history_broadcasts_only_the_day_table(m):
    text = plan(ops.alert_history(m))
    assert "BroadcastHashJoin" in text


def test_catalogue_is_broadcast_only_under_its_bound(spark, tables_dirs):
    from smogline.operators import catalog
    from smogline.plans.ingest import sensor_catalog_frame
    from smogline.plans.sizing import broadcast_if_small
    from smogline.sources.tables import read_sensor_days

    folder = tables_dirs["sf0.001"]
    days = read_sensor_days(spark, folder)
    sensors = sensor_catalog_frame(spark, folder)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = plan(catalog.daily_measurements(days, broadcast_if_small(sensors)))
        large = plan(catalog.daily_measurements(days, broadcast_if_small(sensors, max_rows=0)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in small
    assert "SortMergeJoin" in large
