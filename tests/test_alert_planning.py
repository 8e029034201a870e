"""Episodes, window answers and download resumption on small made-up tables, against plain loops."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from smogline import schemas
from smogline import operators as ops

D = datetime


def readings(spark, rows):
    return spark.createDataFrame([(n, 1, 1, name, value, ts) for n, (name, value, ts) in enumerate(rows)], schemas.MEASUREMENTS)


def test_episodes_are_the_longest_runs_of_days(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["Ankara - A", "Ankara - B", "Ankara", None]), rng.choice([10.0, 50.0, 70.0, 999.0, 1000.0, None]), rng.choice([D(2020, 2, 20) + timedelta(hours=rng.randrange(24 * 40)), None]))
        for _ in range(90)
    ]
    days = {}
    for name, value, ts in rows:
        if ts and value and 50 <= value < 1000:
            days.setdefault((name and name.split(" - ")[0], ts.date()), []).append(value)
    want = []
    for city in {c for c, _ in days}:
        for day in sorted(d for c, d in days if c == city):
            if want and want[-1][0] == city and want[-1][2] == day - timedelta(days=1):
                _, start, _, count, readings_, worst = want.pop()
            else:
                start, count, readings_, worst = day, 0, 0, 0.0
            own = days[city, day]
            want.append((city, start, day, count + 1, readings_ + len(own), max(worst, *own)))
    got = [tuple(r) for r in ops.pollution_episodes(readings(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and len(want) > 5


def test_every_window_equals_its_own_run(spark):
    rng = random.Random(2)
    end = D(2021, 3, 1, 12)
    edges = [end - timedelta(days=d, microseconds=us) for d in (0, 1, 2, 59, 60, 61) for us in (0, 1)]
    rows = [(rng.choice(["A - x", "B", None]), rng.choice([0.0, 15.0, 49.9, 50.0, -1.0, 1000.0, None]), rng.choice([*edges, None])) for _ in range(150)]
    rows.append(("C", 2000.0, end))
    m = readings(spark, rows)
    got = {(r.window_days, r.city): tuple(r)[2:6] for r in ops.answers_by_window(m, end=ops.anchor_of(m)).collect()}
    want = {}
    for days in [None, *range(1, 61)]:
        for name, value, ts in rows:
            if value is None or value >= 1000 or (days and (ts is None or ts < end - timedelta(days=days))):
                continue
            key = (days, name and name.split(" - ")[0])
            tr, who, worst, latest = want.get(key, (0, 0, value, ts))
            want[key] = (tr + (value >= 50), who + (value >= 15), max(worst, value), max(filter(None, (latest, ts)), default=None))
    assert got == want


def test_window_answers_equal_the_alerts_of_each_length(spark, tables_dirs):
    from smogline.plans import monitoring

    answers = monitoring.answers_by_window(spark, tables_dirs["sf0.001"]).cache()
    for days in (1, 7, 30, 60):
        alerts = monitoring.alerts(spark, tables_dirs["sf0.001"], days=days)
        columns = ["city", "tr_exceed_count", "who_exceed_count", "worst_value"]
        found = answers.where(f"window_days = {days} AND who_exceed_count > 0").select(columns)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, alerts.select(columns).collect()))


def test_without_times_only_the_window_of_all_readings_is_left(spark):
    m = readings(spark, [("A", 60.0, None), ("A", 0.0, None)])
    assert [tuple(r) for r in ops.answers_by_window(m).collect()] == [(None, "A", 1, 1, 60.0, None, 2, 60.0)]


def requests(spark, rows):
    return spark.createDataFrame([(s, page, status, D(2026, 1, 1, 0, n), count) for n, (s, page, status, count) in enumerate(rows)], schemas.DAY_REQUESTS)


def test_resume_page_tells_gaps_errors_and_finished_sensors_apart(spark):
    log = [
        (1, 1, 200, 100), (1, 2, 200, 0),  # read to the end
        (2, 1, 200, 100), (2, 2, 500, 0), (2, 2, 429, 0),  # stopped at an error
        (3, 1, 200, 100), (3, 3, 200, 100), (3, 4, 200, 0),  # page 2 is missing
        (4, 1, 404, 0), (4, 1, 200, 30), (4, 1, 500, 0),  # stopped without an empty page; failures of a read page don't matter
        (5, 1, 429, 0),
        (7, 1, 200, 0), (7, 1, 200, 40), (7, 2, 200, 0), (7, 5, 500, 0),  # page 1 was empty once only
        (8, 1, 200, 0), (8, 3, 500, 0),  # nothing to read
        (9, 1, 500, 0),  # another pollutant
    ]
    sensors = spark.createDataFrame([(s, "pm10") for s in (1, 2, 3, 4, 5, 6, 7, 8, 2)] + [(9, "no2"), (5, "PM10"), (None, "pm10")], "sensor_id long, parameter string")
    got = sorted(tuple(r) for r in ops.unfinished_day_pages(requests(spark, log), sensors).collect())
    assert got == [(2, 2, 2, 429), (3, 2, 0, None), (4, 2, 0, None), (5, 1, 1, 429), (6, 1, 0, None)]
    assert sorted(r.sensor_id for r in ops.unfinished_day_pages(requests(spark, log).limit(0), sensors).collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
