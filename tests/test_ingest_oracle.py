"""Ingest, cleaning and storage jobs against their DuckDB SQL."""

from __future__ import annotations

import pytest

from smogline.operators import catalog, latest, prepare, quality, resume
from smogline.plans import ingest, storage
from smogline.streaming import runs as streams
from tests.oracle import assert_same

CASES = {
    "station_catalog": (ingest.station_catalog, catalog.STATION_CATALOG_SQL),
    "station_profile": (ingest.station_profile, catalog.STATION_PROFILE_SQL),
    "sensor_catalog": (ingest.sensor_catalog, catalog.SENSOR_CATALOG_SQL),
    "sensor_catalog_first_stations": (ingest.sensor_catalog_first_stations, catalog.SENSOR_CATALOG_FIRST_STATIONS_SQL),
    "daily_measurements": (ingest.daily_measurements, catalog.DAILY_MEASUREMENTS_SQL),
    "daily_measurements_all_parameters": (
        ingest.daily_measurements_all_parameters, catalog.DAILY_MEASUREMENTS_ALL_PARAMETERS_SQL,
    ),
    "city_mismatch": (ingest.city_mismatch, catalog.CITY_MISMATCH_SQL),
    "pending_detail_fetches": (ingest.pending_detail_fetches, catalog.PENDING_DETAIL_FETCHES_SQL),
    "fetch_resume_day_pages": (ingest.fetch_resume_day_pages, resume.UNFINISHED_DAY_PAGES_SQL),
    "parameter_coverage": (ingest.parameter_coverage, catalog.PARAMETER_COVERAGE_SQL),
    "clean_measurements": (ingest.clean_measurements, prepare.CLEAN_MEASUREMENTS_SQL),
    "conform_measurements": (ingest.conform_measurements, prepare.CONFORM_MEASUREMENTS_SQL),
    "conform_audit": (ingest.conform_audit, prepare.CONFORM_AUDIT_SQL),
    "export_clean_csv": (storage.export_clean_csv, prepare.CLEAN_MEASUREMENTS_SQL),
    "export_results_json": (storage.export_results_json, latest.LATEST_PER_LOCATION_SQL),
    "rejected_export_lines": (storage.rejected_export_lines, prepare.REJECTED_LINES_SQL),
    "repair_station_names": (storage.repair_station_names, catalog.CURRENT_NAMES_SQL),
    "dedupe_measurements": (storage.dedupe_measurements, quality.DEDUPE_MEASUREMENTS_SQL),
    "quarantine_measurements": (storage.quarantine_measurements, quality.QUARANTINE_MEASUREMENTS_SQL),
    "streaming_daily_ingest": (streams.streaming_daily_ingest, catalog.DAILY_MEASUREMENTS_SQL),
    "streaming_clean_measurements": (streams.streaming_clean_measurements, prepare.CLEAN_MEASUREMENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, tables_dirs, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, tables_dirs[folder]), sql, tables_dirs[folder])


def test_refresh_gives_every_conformed_row_a_unique_positive_id(spark, tables_dirs):
    folder = tables_dirs["odd"]
    table = storage.refresh_measurements(spark, folder)
    conformed = ingest.conformed_frame(spark, folder)[0]
    assert table.count() == conformed.count()
    ids = table.select("id").distinct()
    assert ids.count() == table.count() and table.where("id <= 0").count() == 0
    cols = ["sensor_id", "location_id", "location_name", "value", "timestamp"]
    assert table.select(*cols).exceptAll(conformed.select(*cols)).count() == 0


def test_ingest_to_table_is_restartable(spark, tables_dirs):
    folder = tables_dirs["sf0.001"]
    import uuid

    run_id = f"restart-{uuid.uuid4().hex[:8]}"
    first = sorted(map(tuple, storage.ingest_to_table(spark, folder, run_id=run_id).collect()), key=repr)
    again = sorted(map(tuple, storage.ingest_to_table(spark, folder, run_id=run_id).collect()), key=repr)
    assert first == again and first
    assert len({r[0] for r in first}) == len(first)


def test_ingest_ignores_an_interrupted_stage(spark, tables_dirs):
    from smogline.session import output_dir

    import uuid

    folder = tables_dirs["sf0.001"]
    run_id = f"interrupted-{uuid.uuid4().hex[:8]}"
    # A stage folder without its commit marker, as a stop mid-write leaves it.
    stale = f"{output_dir(spark, 'ingest', run_id, 'daily')}/v00000000000000000001-partial"
    spark.range(3).write.parquet(stale)
    table = storage.ingest_to_table(spark, folder, run_id=run_id)
    assert table.count() > 0
    assert table.columns == ["id", "sensor_id", "location_id", "location_name", "value", "timestamp"]
