"""Merging, alert changes and compaction against plain loops, with stopped, repeated and concurrent runs."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from smogline import schemas
from smogline.operators import merge
from smogline.plans import storage, upkeep
from smogline.sources import versioned

D = datetime


def fact_table(spark, rows, table, parts=4):
    df = spark.createDataFrame(rows, schemas.MEASUREMENTS).withColumn("day", F.to_date("timestamp"))
    return versioned.publish(df.repartitionByRange(parts, "timestamp"), table).path


def stored(n=400, seed=0):
    rng = random.Random(seed)
    rows = [(n_ * 2 + 1, rng.randrange(6), 7, "Old - Name", rng.choice([1.0, 2.0, None]), D(2020, 1, 1) + timedelta(days=rng.randrange(80))) for n_ in range(n)]
    return [*rows, (5000, 1, 7, None, 3.0, None), (5001, None, 7, "X", 3.0, D(2020, 1, 1))]


def landed(spark, rows):
    return spark.createDataFrame([(s, 9, "New - Name", v, ts) for s, v, ts in rows], schemas.CONFORMED)


def test_merge_changes_known_readings_and_adds_new_ones(spark, scratch):
    table, before = os.path.join(scratch, "fact"), stored()
    base = fact_table(spark, before, table)
    news = {(s, D(2020, 1, 1) + timedelta(days=d)): float(s + d) for s in range(8) for d in (3, 4, 5, 200)}
    merged = upkeep.merge_readings(spark, table, landed(spark, [(s, v, ts) for (s, ts), v in news.items()]))
    after = versioned.read_current(spark, table, schemas.MEASUREMENTS).collect()

    want = [(*r[:4], news.get((r[1], r[5]), r[4]), r[5]) for r in before]
    assert sorted(map(tuple, (r for r in after if r.id <= 5001)), key=repr) == sorted(want, key=repr)
    added = {(r.sensor_id, r.timestamp): (r.value, r.location_id, r.location_name) for r in after if r.id > 5001}
    known = {(r[1], r[5]) for r in before}
    assert added == {key: (v, 9, "New - Name") for key, v in news.items() if key not in known}
    assert len({r.id for r in after}) == len(after) == len(before) + merged.added
    assert merged.changed == sum(a != b for a, b in zip(want, before, strict=True)) > 0

    untouched = set(versioned.data_files(spark, base)) & set(versioned.data_files(spark, merged.version))
    assert len(untouched) == 3  # only the file of the changed days was written anew
    again = upkeep.merge_readings(spark, table, landed(spark, [(s, v, ts) for (s, ts), v in news.items()]))
    assert (again.version, again.changed, again.added) == (merged.version, 0, 0)
    assert versioned.read_version(spark, base).count() == len(before)


def test_merge_joins_only_rows_between_landed_times(spark):
    rows = spark.createDataFrame(stored(), schemas.MEASUREMENTS)
    spans = spark.createDataFrame([(1, D(2020, 1, 5), D(2020, 1, 9)), (50, D(2020, 1, 1), D(2021, 1, 1))], "sensor_id long, first timestamp_ntz, last timestamp_ntz")
    met, others = ([r.id for r in upkeep._met(rows, spans, wanted).collect()] for wanted in (True, False))
    assert sorted(met) == [r[0] for r in stored() if r[1] == 1 and r[5] and D(2020, 1, 5) <= r[5] <= D(2020, 1, 9)] != []
    assert sorted(met + others) == sorted(r[0] for r in stored())


def test_merge_of_many_readings_does_not_sort_stored_rows_to_join_them(spark, scratch, monkeypatch):
    plans, publish = [], versioned.publish

    def noted(df, *args, **kwargs):
        if "extends" in kwargs:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return publish(df, *args, **kwargs)

    table, before = os.path.join(scratch, "fact"), stored()
    fact_table(spark, before, table)
    monkeypatch.setattr(upkeep, "broadcast_if_small", lambda df, *_: df)
    monkeypatch.setattr(versioned, "publish", noted)
    news = {(s, D(2020, 1, 1) + timedelta(days=d)): float(s + d) for s in range(6) for d in range(40)}
    upkeep.merge_readings(spark, table, landed(spark, [(s, v, ts) for (s, ts), v in news.items()]))
    after = versioned.read_current(spark, table, schemas.MEASUREMENTS).where("id <= 5001").collect()
    assert sorted(map(repr, map(tuple, after))) == sorted(repr((*r[:4], news.get((r[1], r[5]), r[4]), r[5])) for r in before)
    assert len(plans) == 1 and "ShuffledHashJoin [sensor_id" in plans[0]


def test_merge_of_nothing_and_into_nothing(spark, scratch):
    table = os.path.join(scratch, "fact")
    with pytest.raises(FileNotFoundError):
        upkeep.merge_readings(spark, table, landed(spark, []))
    base = fact_table(spark, stored(5), table)
    assert upkeep.merge_readings(spark, table, landed(spark, [])).version == base


def test_landed_readings_take_the_newest_response(spark):
    def day(sensor, utc, value, fetched):
        return (sensor, 1, D(2026, 1, fetched), value, ((utc, None), (None, None)), None)

    days = spark.createDataFrame([
        day(1, "2016-01-01T22:00:00Z", 5.0, 1), day(1, "2016-01-01T22:00:00.7Z", 4.0, 2), day(1, "2016-01-02T01:00:00+03:00", 3.0, 2),
        day(1, "2026-01-01T21:00:00", None, 3), day(1, None, 1.0, 3), day(2, "2026-01-01T21:00:00", 7.0, 1), day(3, "2026-01-01T21:00:00", 7.0, 1),
    ], schemas.SENSOR_DAYS)
    sensors = spark.createDataFrame(
        [(1, "pm10", 8, "B"), (1, "pm10", 8, "A"), (1, "pm10", 4, None), (1, "no2", 1, "C"), (2, "pm10", 5, "Ç"), (3, "PM10", 5, "D")],
        "sensor_id long, parameter string, location_id long, location_name string",
    )
    got = sorted(tuple(r) for r in merge.landed_readings(days, sensors).collect())
    assert got == [(1, 8, "A", 4.0, D(2016, 1, 2)), (2, 5, "Ç", 7.0, D(2026, 1, 2))]


def test_alerts_begin_continue_and_end(spark):
    schema = "city string, tr_exceed_count long, who_exceed_count long, worst_value double, latest_exceed_ts timestamp_ntz"
    before = spark.createDataFrame([("A", 1, 2, 60.0, D(2020, 1, 1)), (None, 0, 1, 20.0, D(2020, 1, 1))], schema)
    after = spark.createDataFrame([("B", 3, 4, 70.0, D(2020, 1, 2)), (None, 0, 5, 21.0, D(2020, 1, 2))], schema)
    got = sorted((tuple(r) for r in merge.alert_changes(before, after).collect()), key=repr)
    assert got == sorted([
        ("A", "ended", 1, 0, 2, 0, None, None), ("B", "new", 0, 3, 0, 4, 70.0, D(2020, 1, 2)),
        (None, "ongoing", 0, 0, 1, 5, 21.0, D(2020, 1, 2)),
    ], key=repr)


def test_daily_update_gives_the_same_rows_when_run_again(spark, tables_dirs, scratch):
    from smogline.sources.tables import read_measurements

    folder, table = tables_dirs["sf0.001"], os.path.join(scratch, "fact")
    versioned.publish(read_measurements(spark, folder).withColumn("day", F.to_date("timestamp")), table)
    first = sorted(map(repr, upkeep.daily_update(spark, folder, table).collect()))
    version = versioned.current_version(spark, table)
    assert sorted(map(repr, upkeep.daily_update(spark, folder, table).collect())) == first and first
    assert versioned.current_version(spark, table) == version
    over_new = upkeep.daily_update(spark, folder, table, run_id="next")
    assert {r.change for r in over_new.collect()} == {"ongoing"}
    assert over_new.where("tr_before != tr_after OR who_before != who_after").count() == 0


def grown_table(spark, table, appends=6):
    fact_table(spark, stored(40), table, parts=1)
    for n in range(appends):
        rows = [(s, 9, f"City{n}", 1.0, D(2021, 1, 1 + n)) for s in range(5)]
        storage.append_to_table(spark, table, spark.createDataFrame(rows, schemas.CONFORMED))
    return versioned.current_version(spark, table)


def rows_of(spark, version):
    return sorted(map(repr, versioned.read_version(spark, version, schemas.MEASUREMENTS).collect()))


def test_compaction_bounds_the_rows_of_a_file(spark, scratch):
    table = os.path.join(scratch, "fact")
    old = fact_table(spark, stored(), table, parts=9)
    new = upkeep.compact_table(spark, table, file_rows=150)
    assert len(versioned.data_files(spark, old)) == 9 and len(versioned.data_files(spark, new)) == 3  # 402 rows
    assert upkeep.compact_table(spark, table, file_rows=150) == new and rows_of(spark, new) == rows_of(spark, old)


def test_compaction_keeps_rows_readers_and_later_appends(spark, scratch, monkeypatch):
    table = os.path.join(scratch, "fact")
    old = grown_table(spark, table)
    reader, before = versioned.read_version(spark, old, schemas.MEASUREMENTS), rows_of(spark, old)
    many = len(versioned.data_files(spark, old))

    parts = versioned.current_version
    appended = []

    def append_first(spark_, table_dir):  # another writer commits while the files are written
        if table_dir == table and len(appended) == 1:
            appended.append(True)
            storage.append_to_table(spark, table, spark.createDataFrame([(1, 1, "Late", 1.0, D(2022, 1, 1))], schemas.CONFORMED))
        elif table_dir == table:
            appended.append(True)
        return parts(spark_, table_dir)

    monkeypatch.setattr(versioned, "current_version", append_first)
    new = upkeep.compact_table(spark, table)
    monkeypatch.undo()
    assert versioned.current_version(spark, table) == new
    after = rows_of(spark, new)
    assert len(after) == len(before) + 1 and set(before) < set(after)
    assert len(versioned.data_files(spark, new)) < many
    assert sorted(map(repr, reader.collect())) == before  # the reader from before the job

    compact = upkeep.compact_table(spark, table)  # takes in the late append
    assert upkeep.compact_table(spark, table) == compact  # and then there is nothing to do
    versioned.remove_unused(spark, table, in_use=[old])
    assert rows_of(spark, old) == before and rows_of(spark, compact) == after
    assert versioned.remove_unused(spark, table) > 0
    assert rows_of(spark, compact) == after and not os.path.exists(old)


def test_writers_that_would_repeat_ids_are_refused(spark, scratch):
    table = os.path.join(scratch, "fact")
    old = grown_table(spark, table, appends=1)
    storage.append_to_table(spark, table, spark.createDataFrame([(1, 1, "Late", 1.0, D(2022, 1, 1))], schemas.CONFORMED))
    with pytest.raises(versioned.TableChangedError):
        versioned.publish(versioned.read_version(spark, old), table, extends=old)
