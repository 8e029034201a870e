"""Monitoring jobs against their DuckDB SQL, on every test folder (including the odd one)."""

from __future__ import annotations

import pytest

from smogline.operators import alerting as alerts_ops
from smogline.operators import answers, episodes, latest, quality, rankings, reports, stations
from smogline.plans import monitoring as jobs
from tests.oracle import assert_same

# (job, DuckDB SQL, whether the row order is part of the result)
CASES = {
    "data_end": (jobs.data_end, quality.DATA_END_SQL, False),
    "trailing_window": (jobs.trailing_window, quality.TRAILING_WINDOW_SQL, False),
    "alerts": (jobs.alerts, alerts_ops.CITY_ALERTS_BOTH_SQL, True),
    "alerts_tr": (jobs.alerts_tr, alerts_ops.CITY_ALERTS_TR_SQL, True),
    "alerts_who": (jobs.alerts_who, alerts_ops.CITY_ALERTS_WHO_SQL, True),
    "location_alerts": (jobs.location_alerts, alerts_ops.LOCATION_ALERTS_SQL, False),
    "recent_exceedances": (jobs.recent_exceedances, alerts_ops.RECENT_EXCEEDANCES_SQL, True),
    "alert_history": (jobs.alert_history, alerts_ops.ALERT_HISTORY_SQL, False),
    "alert_history_by_location": (jobs.alert_history_by_location, alerts_ops.ALERT_HISTORY_BY_LOCATION_SQL, False),
    "pollution_episodes": (jobs.pollution_episodes, episodes.POLLUTION_EPISODES_SQL, False),
    "answers_by_window": (jobs.answers_by_window, answers.ANSWERS_BY_WINDOW_SQL, False),
    "suspect_stations": (jobs.suspect_stations, stations.SUSPECT_STATIONS_SQL, False),
    "like_for_like_trend": (jobs.like_for_like_trend, stations.LIKE_FOR_LIKE_TREND_SQL, False),
    "nearest_reporting_station": (jobs.nearest_reporting_station, stations.NEAREST_REPORTING_STATION_SQL, False),
    "daily_city_means": (jobs.daily_city_means, reports.DAILY_CITY_MEANS_SQL, False),
    "latest_per_location": (jobs.latest_per_location, latest.LATEST_PER_LOCATION_SQL, True),
    "worst_reading_per_city": (jobs.worst_reading_per_city, latest.WORST_READING_PER_CITY_SQL, False),
    "rank_dirtiest": (jobs.rank_dirtiest, rankings.RANK_DIRTIEST_SQL, True),
    "rank_cleanest": (jobs.rank_cleanest, rankings.RANK_CLEANEST_SQL, True),
    "rank_dirtiest_windowed": (jobs.rank_dirtiest_windowed, rankings.RANK_DIRTIEST_WINDOWED_SQL, True),
    "rank_cleanest_windowed": (jobs.rank_cleanest_windowed, rankings.RANK_CLEANEST_WINDOWED_SQL, True),
    "exceedance_leaderboard": (jobs.exceedance_leaderboard, reports.EXCEEDANCE_LEADERBOARD_SQL, True),
    "exceedance_leaderboard_who": (
        jobs.exceedance_leaderboard_who, reports.EXCEEDANCE_LEADERBOARD_WHO_SQL, True,
    ),
    "yearly_trend": (jobs.yearly_trend, reports.YEARLY_TREND_SQL, True),
    "yearly_trend_all_years": (jobs.yearly_trend_all_years, reports.YEARLY_TREND_ALL_YEARS_SQL, True),
    "exceedance_by_year": (jobs.exceedance_by_year, reports.EXCEEDANCE_BY_YEAR_SQL, False),
    "city_year_trend": (jobs.city_year_trend, reports.CITY_YEAR_TREND_SQL, False),
    "station_coverage": (jobs.station_coverage, quality.STATION_COVERAGE_SQL, False),
    "stale_locations": (jobs.stale_locations, quality.STALE_LOCATIONS_SQL, False),
    "duplicate_readings": (jobs.duplicate_readings, quality.DUPLICATE_READINGS_SQL, False),
    "sensor_gaps": (jobs.sensor_gaps, quality.SENSOR_GAPS_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, tables_dirs, name, folder):
    job, sql, ordered = CASES[name]
    tables_dir = tables_dirs[folder]
    assert_same(job(spark, tables_dir), sql, tables_dir, ordered=ordered)
