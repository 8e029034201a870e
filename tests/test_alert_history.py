"""The replayed alerts equal the trailing-window alert computed day by day."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from smogline import operators as ops
from smogline import schemas

FIGURES = ["tr_exceed_count", "who_exceed_count", "worst_value", "latest_exceed_ts"]


@pytest.mark.parametrize("days", [1, 3])
def test_history_equals_an_alert_per_day(spark, days):
    start = datetime(2022, 2, 26, 5)
    # Readings 7 hours apart with a gap of four days; a valueless one ends the last day.
    times = [start + timedelta(hours=7 * i + (96 if i > 12 else 0), seconds=i) for i in range(30)]
    rows = [(i, i, i % 4, f"City{i % 2} - X", float(i * 37 % 90), t) for i, t in enumerate(times)]
    rows += [(98, 1, 1, "City0 - X", 2000.0, times[5]), (99, 1, 1, "City1 - X", None, times[-1] + timedelta(minutes=3))]
    m = spark.createDataFrame(rows, schemas.MEASUREMENTS)
    expected = set()
    for day in {r[5].date() for r in rows}:
        until = m.where(f"to_date(timestamp) <= DATE '{day}'")
        expected |= {(day, r["city"], *[r[c] for c in FIGURES]) for r in ops.alerts(until, days=days).collect()}
    history = ops.alert_history(m, days=days).select("day", "city", *FIGURES).collect()
    assert len(history) == len(expected) and {tuple(r) for r in history} == expected


def test_history_of_stations_in_parts(spark):
    start = datetime(2022, 2, 26, 5)
    rows = [(i, i, i % 5 or None, "City - X", float(i * 37 % 90), start + timedelta(hours=7 * i)) for i in range(60)]
    m = spark.createDataFrame(rows, schemas.MEASUREMENTS)
    whole, parted = (ops.alert_history(m, by="location_id", parts=parts) for parts in (None, 3))
    assert sorted(map(repr, parted.collect())) == sorted(map(repr, whole.collect())) != []
    plan = parted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(day") < whole._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(day")
