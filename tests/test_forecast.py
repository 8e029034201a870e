"""City forecasts: no look at the tested week, and a smaller error than repeating the last day."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from smogline import operators as ops
from smogline import schemas
from smogline.plans import monitoring

D = datetime


def test_forecasts_are_means_of_the_last_days_known(spark):
    start = D(2020, 1, 1)
    rows = [("A - x", float(n + 1), start + timedelta(days=n)) for n in range(30)] + [("Old", 5.0, D(2010, 1, 1)), ("New", 9.0, D(2020, 1, 30, 5)), (None, 0.0, start), ("B", 1000.0, start)]
    m = spark.createDataFrame([(n, 1, 1, *r) for n, r in enumerate(rows)], schemas.MEASUREMENTS)
    got = {(r.city, r.day): (r.forecast, r.actual) for r in ops.forecast_city_levels(m).collect()}
    days = [date(2020, 1, 24) + timedelta(days=n) for n in range(14)]
    want = {("A", d): (sum(range(10, 24)) / 14, float(d.day)) if n < 7 else (sum(range(17, 31)) / 14, None) for n, d in enumerate(days)}
    want |= {("Old", d): (5.0, None) for d in days} | {("New", d): (9.0, None) for d in days[7:]}
    assert got == want
    assert ops.forecast_city_levels(m.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_error_is_below_that_of_the_last_day(spark, tables_dirs, name):
    m = monitoring.read_measurements(spark, tables_dirs[name])
    tested = [r for r in monitoring.forecast_city_levels(spark, tables_dirs[name]).collect() if r.actual is not None]
    last = {r.city: r.forecast for r in ops.forecast_city_levels(m, days_used=1).where("actual IS NOT NULL").collect()}
    assert sum(abs(r.forecast - r.actual) for r in tested) < sum(abs(last[r.city] - r.actual) for r in tested)
