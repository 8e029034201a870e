"""DataFrame-to-DataFrame operators, usable with ``DataFrame.transform``.

Each takes the input DataFrames as arguments and returns a lazy DataFrame;
none of them caches, collects rows or writes.
"""

from smogline.operators.alerting import (
    alert_history,
    alerts,
    location_alerts,
    recent_exceedances,
)
from smogline.operators.answers import answers_by_window
from smogline.operators.catalog import (
    approx_station_profile,
    city_mismatch,
    daily_measurements,
    daily_measurements_all_parameters,
    parameter_coverage,
    pending_detail_fetches,
    sensor_catalog,
    station_catalog,
    station_profile,
)
from smogline.operators.episodes import pollution_episodes
from smogline.operators.forecast import forecast_city_levels
from smogline.operators.latest import latest_per_city, latest_per_location, worst_reading_per_city
from smogline.operators.prepare import clean_measurements, conform_audit, conform_measurements
from smogline.operators.quality import (
    approx_distinct_sensors,
    city_variants,
    dedupe_measurements,
    duplicate_readings,
    quarantine_measurements,
    sensor_gaps,
    stale_locations,
    station_coverage,
)
from smogline.operators.rankings import city_means, rank_cities
from smogline.operators.reports import (
    city_year_trend,
    daily_city_means,
    exceedance_by_year,
    exceedance_leaderboard,
    yearly_trend,
)
from smogline.operators.resume import unfinished_day_pages
from smogline.operators.stations import like_for_like_trend, nearest_reporting_station, suspect_stations
from smogline.operators.window import Anchor, anchor_of, data_end, trailing_window

__all__ = [
    "Anchor",
    "alert_history",
    "alerts",
    "anchor_of",
    "answers_by_window",
    "approx_distinct_sensors",
    "approx_station_profile",
    "city_means",
    "city_mismatch",
    "city_variants",
    "city_year_trend",
    "clean_measurements",
    "conform_audit",
    "conform_measurements",
    "daily_measurements",
    "daily_measurements_all_parameters",
    "daily_city_means",
    "data_end",
    "dedupe_measurements",
    "duplicate_readings",
    "exceedance_by_year",
    "exceedance_leaderboard",
    "latest_per_city",
    "latest_per_location",
    "forecast_city_levels",
    "like_for_like_trend",
    "location_alerts",
    "nearest_reporting_station",
    "parameter_coverage",
    "pending_detail_fetches",
    "pollution_episodes",
    "quarantine_measurements",
    "rank_cities",
    "recent_exceedances",
    "sensor_catalog",
    "sensor_gaps",
    "stale_locations",
    "station_catalog",
    "station_coverage",
    "station_profile",
    "suspect_stations",
    "trailing_window",
    "unfinished_day_pages",
    "worst_reading_per_city",
    "yearly_trend",
]
