"""Properties over generated readings: results do not depend on row order or partitioning,
the TR count never exceeds the WHO count, and rows kept plus rows dropped equal rows read.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from smogline import operators as ops
from smogline.schemas import DAILY_EXPORT, MEASUREMENTS

# Station names and readings are made up for the test.
NAMES = ["Ankara - Sincan", "Ankara - Kecioren", "İzmir - Konak - Merkez", "Bursa", "Van-Merkez", None, "ankara - X"]
START = datetime(2021, 12, 20)

reading = st.tuples(
    st.integers(1, 5),
    st.sampled_from(NAMES),
    st.one_of(st.none(), st.sampled_from([0.0, -3.0, 14.99, 15.0, 49.99, 50.0, 999.99, 1000.0, 2000.0, 7.25])),
    st.one_of(st.none(), st.integers(0, 20 * 24).map(lambda h: START + timedelta(hours=h))),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, partitions):
    data = [(i, s, s * 10, n, v, t) for i, (s, n, v, t) in enumerate(rows)]
    return spark.createDataFrame(data, MEASUREMENTS).repartition(partitions)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=40), partitions=st.integers(1, 5))
def test_partitioning_does_not_change_results(spark, rows, partitions):
    one = frame(spark, rows, 1)
    many = frame(spark, list(reversed(rows)), partitions)
    for op in (ops.alerts, ops.latest_per_location, ops.latest_per_city, ops.rank_cities,
               ops.yearly_trend, ops.recent_exceedances, ops.alert_history):
        assert as_set(op(one)) == as_set(op(many)), op.__name__


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=40))
def test_tr_count_never_exceeds_who_count(spark, rows):
    m = frame(spark, rows, 2)
    for r in ops.alerts(m).collect() + ops.location_alerts(m).collect() + ops.alert_history(m).collect():
        assert r["tr_exceed_count"] <= r["who_exceed_count"]


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["11", "12", "12.0", "", "99"]),
            st.sampled_from(["1", "", "2.0"]),
            st.sampled_from(["2022-03-09T21:00:00Z", "2016-01-01 00:00:00", "2020-06-01T03:00:00+03:00", ""]),
            st.sampled_from(["1.5", "", "NaN", "0"]),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_conform_accounts_for_every_row(spark, rows):
    export = spark.createDataFrame([(s, l, "", "", d, v, "", "", "", "") for s, l, d, v in rows], DAILY_EXPORT)
    sensors = spark.createDataFrame([(11, "Ankara - Sincan"), (12, "Bursa")], "sensor_id bigint, location_name string")
    clean = ops.clean_measurements(export, sensors)
    audit = ops.conform_audit(clean).first()
    assert audit["rows_read"] == audit["rows_kept"] + audit["rows_dropped"]
    assert audit["rows_kept"] == ops.conform_measurements(clean).count()
