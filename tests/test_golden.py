"""Hand-written readings with their expected results, row order included.

The rows cover the edge cases the queries must get right: window bounds,
limits equal to thresholds, zeros, the cap, NULL values and times, names
without a delimiter, a bare hyphen, a NULL name and a rounding tie.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from smogline import operators as ops
from smogline.schemas import MEASUREMENTS
from smogline.streaming import jobs as stream_jobs

D = datetime
# Readings made up for the test.
ROWS = [
    (1, 11, 1, "Ankara - Kecioren", 50.0, D(2022, 3, 3)),
    (2, 11, 1, "Ankara - Kecioren", 10.0, D(2022, 3, 9)),
    (3, 11, 1, "Ankara - Kecioren", 200.0, D(2022, 3, 2)),
    (4, 12, 2, "Ankara - Sincan", 15.0, D(2022, 3, 8)),
    (5, 12, 2, "Ankara - Sincan", 0.0, D(2022, 3, 9)),
    (6, 13, 3, "İzmir - Konak - Merkez", 1000.0, D(2022, 3, 7)),
    (7, 13, 3, "İzmir - Konak - Merkez", 20.0, D(2022, 3, 6)),
    (8, 13, 3, "İzmir - Konak - Merkez", 30.0, D(2022, 3, 5)),
    (9, 13, 3, "İzmir - Konak - Merkez", None, D(2022, 3, 10)),
    (10, 14, 4, "Bursa", 0.0, D(2016, 6, 1)),
    (11, 14, 4, "Bursa", 0.0, D(2016, 6, 2)),
    (12, 15, 5, "Van-Merkez", -4.0, D(2016, 1, 1)),
    (13, 15, 5, "Van-Merkez", 9.35, D(2016, 12, 31, 23, 59, 59)),
    (14, 16, 6, None, 60.0, D(2022, 3, 4)),
    (15, 17, 7, "Konya - Meram", 70.0, D(2019, 5, 5)),
    (16, 17, 7, "Konya - Meram", 5.0, None),
]
BY_ID = {r[0]: r for r in ROWS}


@pytest.fixture(scope="module")
def m(spark):
    return spark.createDataFrame(ROWS, MEASUREMENTS).repartition(3)


@pytest.fixture(scope="module", params=["lazy", "collected"])
def end(request, m):
    return None if request.param == "lazy" else ops.anchor_of(m)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_data_end(m):
    assert rows(ops.data_end(m)) == [(D(2022, 3, 10),)]


def test_trailing_window(m, end):
    assert sorted(r[0] for r in rows(ops.trailing_window(m, 7, end=end))) == [1, 2, 4, 5, 6, 7, 8, 9, 14]


def test_latest_per_location(m):
    got = rows(ops.latest_per_location(m))
    want_ids = [2, 5, 6, 11, 13, 14, 16]
    assert [r[0] for r in got] == [BY_ID[i][2] for i in want_ids]
    assert [r[4] for r in got] == [BY_ID[i][5] for i in want_ids]


def test_latest_per_city(m):
    got = {r[0]: r for r in rows(ops.latest_per_city(m))}
    assert {(r[1], r[3], r[4]) for r in got.values()} == {
        (BY_ID[i][2], BY_ID[i][4], BY_ID[i][5]) for i in (2, 6, 11, 13, 14, 16)
    }
    assert got["Ankara"][1] == 1  # a tie on time goes to the smaller location id


def test_alerts_both(m, end):
    got = rows(ops.alerts(m, end=end))
    window = (D(2022, 3, 10), 7)
    assert got == [
        (None, 1, 1, 60.0, D(2022, 3, 4), *window),
        ("Ankara", 1, 2, 50.0, D(2022, 3, 9), *window),
        ("İzmir", 0, 2, 30.0, D(2022, 3, 6), *window),
    ]


def test_alerts_modes(m, end):
    assert [r[0] for r in rows(ops.alerts(m, threshold="tr", end=end))] == [None, "Ankara"]
    assert [r[0] for r in rows(ops.alerts(m, threshold="who", end=end))] == ["Ankara", "İzmir", None]


def test_rank_dirtiest_defaults(m):
    assert rows(ops.rank_cities(m)) == [("Ankara", 68.75, 200.0, 5)]


def test_rank_dirtiest_two_samples(m):
    assert rows(ops.rank_cities(m, min_samples=2)) == [
        ("Bursa", None, 0.0, 2),
        ("Ankara", 68.75, 200.0, 5),
        ("Konya", 37.5, 70.0, 2),
        ("İzmir", 25.0, 30.0, 2),
        ("Van-Merkez", 2.68, 9.35, 2),
    ]


def test_rank_cleanest_two_samples(m):
    got = [r[0] for r in rows(ops.rank_cities(m, kind="cleanest", min_samples=2))]
    assert got == ["Van-Merkez", "İzmir", "Konya", "Ankara", "Bursa"]


def test_rank_windowed(m, end):
    got = rows(ops.rank_cities(m, days=7, min_samples=2, end=end))
    assert got == [
        ("Ankara", 25.0, 50.0, 4, D(2022, 3, 10), 7),
        ("İzmir", 25.0, 30.0, 2, D(2022, 3, 10), 7),
    ]


def test_leaderboards(m):
    assert rows(ops.exceedance_leaderboard(m, 50.0)) == [
        ("Ankara", 2), ("Konya", 1), ("İzmir", 1), (None, 1)
    ]
    assert rows(ops.exceedance_leaderboard(m, 15.0)) == [
        ("Ankara", 3), ("İzmir", 3), ("Konya", 1), (None, 1)
    ]


def test_yearly_trend(m):
    assert rows(ops.yearly_trend(m)) == [(2016, 2.68, 4), (2022, 55.0, 8)]


def test_recent_exceedances(m, end):
    assert rows(ops.recent_exceedances(m, end=end)) == [
        ("İzmir", 1, 3, 1000.0, D(2022, 3, 7)),
        ("Ankara", 1, 2, 50.0, D(2022, 3, 9)),
        (None, 1, 1, 60.0, D(2022, 3, 4)),
    ]


def test_null_time_alone(spark):
    only = spark.createDataFrame([ROWS[15]], MEASUREMENTS)
    assert rows(ops.alerts(only)) == []
    assert rows(ops.recent_exceedances(only)) == []
    assert rows(ops.rank_cities(only, days=7, min_samples=1)) == [("Konya", 5.0, 5.0, 1, None, None)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], MEASUREMENTS)
    assert rows(ops.data_end(empty)) == [(None,)]
    for df in (
        ops.trailing_window(empty),
        ops.alerts(empty),
        ops.latest_per_location(empty),
        ops.latest_per_city(empty),
        ops.rank_cities(empty),
        ops.rank_cities(empty, days=7),
        ops.exceedance_leaderboard(empty),
        ops.yearly_trend(empty),
        ops.recent_exceedances(empty),
    ):
        assert rows(df) == []


def test_alert_history_last_day_equals_alerts(m):
    history = rows(ops.alert_history(m))
    last = sorted((r[1] or "", r[2], r[3], r[4], r[5]) for r in history if r[0] == date(2022, 3, 10))
    current = sorted((r[0] or "", r[1], r[2], r[3], r[4]) for r in rows(ops.alerts(m)))
    assert last == current


def test_parameter_checks(m):
    with pytest.raises(ValueError):
        ops.alerts(m, threshold="pm25")
    with pytest.raises(ValueError):
        ops.alerts(m, days=61)
    with pytest.raises(ValueError):
        ops.rank_cities(m, kind="greenest")
    with pytest.raises(ValueError):
        ops.rank_cities(m, min_samples=0)
    with pytest.raises(ValueError):
        ops.rank_cities(m, limit=101)


def test_stream_state_matches_batch_latest(spark, m):
    batch = sorted(rows(ops.latest_per_location(m)), key=repr)
    state = sorted(rows(stream_jobs.latest_location_state(m)), key=repr)
    assert state == batch
    batch_city = sorted(rows(ops.latest_per_city(m)), key=repr)
    state_city = sorted(rows(stream_jobs.latest_city_state(m)), key=repr)
    assert state_city == batch_city


def test_city_edge_cases(spark):
    from smogline.functions import city_of

    names = ["a - b", " - x", "abc", "", None, "a-b", "x -  - y", "a - ", " - ", "İzmir - Konak - Merkez"]
    df = spark.createDataFrame([(n,) for n in names], "location_name string")
    got = [r[0] for r in df.select(city_of()).collect()]
    assert got == ["a", "", "abc", "", None, "a-b", "x", "a", "", "İzmir"]


def test_worst_reading_tie_breaks(spark):
    # Readings made up for the test: equal maxima in each city.
    rows = [
        (30, 1, 1, "A - x", 90.0, D(2022, 1, 2)),
        (20, 1, 2, "A - y", 90.0, D(2022, 1, 3)),  # later time wins
        (10, 1, 3, "A - z", 90.0, None),           # a NULL time loses
        (5, 1, 4, "B - x", 40.0, D(2022, 1, 1)),
        (4, 1, 5, "B - y", 40.0, D(2022, 1, 1)),   # same time: the smaller id wins
        (3, 1, 6, "C", 1000.0, D(2022, 1, 1)),     # at the cap: not a candidate
        (2, 1, 6, "C", 7.0, None),
    ]
    m = spark.createDataFrame(rows, MEASUREMENTS)
    got = {r["city"]: (r["id"], r["value"]) for r in ops.worst_reading_per_city(m).collect()}
    assert got == {"A": (20, 90.0), "B": (4, 40.0), "C": (2, 7.0)}
