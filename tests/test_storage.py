"""Round trips and table replacement: CSV, JSON, versioned publish, refresh and append."""

from __future__ import annotations

import os
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from smogline import schemas
from smogline.plans import storage
from smogline.sources import files, versioned
from smogline.streaming import jobs

D = datetime

# Rows made up for the test. Names that are hard to round-trip: delimiter characters, quotes, edge
# blanks, a decomposed (NFD) name and an empty string; one NULL name.
AWKWARD = [
    (1, 10, "Ankara - Sincan, Merkez", D(2022, 3, 10), 12.5),
    (2, 20, 'İzmir - "Konak"', D(2016, 1, 15), 0.0),
    (3, 30, "  Bursa  ", D(2017, 1, 1, 23, 59, 59), -4.0),
    (4, None, unicodedata.normalize("NFD", "Çanakkale - Merkez"), D(2020, 2, 29), 1e-05),
    (5, 50, "", D(2021, 6, 1), 1000.0),
    (6, 60, None, D(2021, 6, 2), 3.25),
]


def test_csv_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(AWKWARD, schemas.CLEAN)
    path = os.path.join(scratch, "clean_csv")
    files.write_csv(df, path)
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")), encoding="utf-8") as fh:
        assert fh.readline().strip() == "sensor_id,location_id,location_name,timestamp,value"
    back = files.read_csv_typed(spark, path, schemas.CLEAN)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(AWKWARD, key=repr)


def test_csv_quotes_only_where_needed(spark, scratch):
    df = spark.createDataFrame(AWKWARD, schemas.CLEAN).coalesce(1)
    path = os.path.join(scratch, "quoting")
    files.write_csv(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv"))
    lines = set(text.splitlines())
    assert '1,10,"Ankara - Sincan, Merkez",2022-03-10 00:00:00,12.5' in lines
    assert '2,20,"İzmir - ""Konak""",2016-01-15 00:00:00,0.0' in lines
    assert '3,30,"  Bursa  ",2017-01-01 23:59:59,-4.0' in lines
    assert '5,50,"",2021-06-01 00:00:00,1000.0' in lines
    assert '6,60,,2021-06-02 00:00:00,3.25' in lines


def test_csv_read_binds_by_name(spark, scratch):
    df = spark.createDataFrame(AWKWARD, schemas.CLEAN).select("value", "timestamp", "location_name", "location_id", "sensor_id")
    path = os.path.join(scratch, "reordered")
    files.write_csv(df, path)
    back = files.read_csv_typed(spark, path, schemas.CLEAN)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(AWKWARD, key=repr)


def test_json_round_trip_keeps_nulls(spark, scratch):
    rows = [(1, "Ankara", "Ankara - Sincan", None, D(2022, 3, 10)), (None, None, None, 4.5, None)]
    df = spark.createDataFrame(rows, storage.LATEST_RECORD)
    path = os.path.join(scratch, "json")
    files.write_json(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"value":null' in text and '"timestamp":"2022-03-10T00:00:00"' in text
    back = files.read_json(spark, path, storage.LATEST_RECORD)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def fact_rows(spark, n, offset=0):
    return spark.createDataFrame(
        [(offset + i, 100 + i, f"City{i} - X", float(i), D(2022, 1, 1 + i % 28)) for i in range(n)],
        schemas.CONFORMED,
    )


def test_refresh_replaces_and_failed_load_keeps_old(spark, scratch):
    table = os.path.join(scratch, "fact")
    first = storage.refresh_table(fact_rows(spark, 5), table)
    assert first.metrics["rows"] == 5
    current = versioned.read_current(spark, table, schemas.MEASUREMENTS)
    ids = [r["id"] for r in current.collect()]
    assert len(set(ids)) == 5 and min(ids) > 0

    bad = fact_rows(spark, 3).withColumn("location_id", F.lit(None).cast("bigint"))
    with pytest.raises(versioned.ValidationError):
        versioned.publish(
            storage.with_surrogate_ids(bad), table, metrics=storage.fact_version_metrics(), validate=storage.validate_fact_version
        )
    assert versioned.read_current(spark, table).count() == 5

    storage.refresh_table(fact_rows(spark, 2), table)
    assert versioned.read_current(spark, table).count() == 2


def test_refresh_checks_columns_before_writing(spark, scratch):
    table = os.path.join(scratch, "fact_cols")
    with pytest.raises(ValueError):
        storage.refresh_table(fact_rows(spark, 2).drop("value"), table)
    assert versioned.current_version(spark, table) is None


def test_append_adds_ids_above_the_maximum(spark, scratch):
    table = os.path.join(scratch, "fact_append")
    storage.refresh_table(fact_rows(spark, 4), table)
    top = versioned.read_current(spark, table).agg(F.max("id")).first()[0]
    appended = storage.append_to_table(spark, table, fact_rows(spark, 3).union(fact_rows(spark, 1)))
    assert appended == 4
    after = versioned.read_current(spark, table, schemas.MEASUREMENTS).collect()
    assert len(after) == 8
    new_ids = [r["id"] for r in after if r["id"] > top]
    assert len(new_ids) == 4 and len({r["id"] for r in after}) == 8


def test_appends_extend_the_table_without_copying(spark, scratch):
    table = os.path.join(scratch, "fact_extended")
    first = storage.refresh_table(fact_rows(spark, 4), table).path
    files_before = sorted(os.listdir(first))
    for count in (3, 2):
        storage.append_to_table(spark, table, fact_rows(spark, count))
    newest = versioned.current_version(spark, table)
    assert spark.read.parquet(newest).count() == 2
    assert versioned.version_folders(spark, newest)[0] == first and sorted(os.listdir(first)) == files_before
    after = versioned.read_current(spark, table, schemas.MEASUREMENTS)
    assert after.count() == after.select("id").distinct().count() == 9


def test_streams_keep_a_set_number_of_versions(spark, scratch):
    table = os.path.join(scratch, "results")
    earlier = versioned.publish(spark.range(1), table, tag="earlier").path
    publish = jobs._publish_each_batch(table)
    for batch in range(jobs.VERSIONS_KEPT + 3):
        publish(spark.range(batch), batch)
    assert len(os.listdir(table)) == jobs.VERSIONS_KEPT + 1 and os.path.exists(earlier)
    assert versioned.read_current(spark, table).count() == jobs.VERSIONS_KEPT + 2


def test_publish_once_reuses_a_committed_stage(spark, scratch):
    stage = os.path.join(scratch, "stage")
    calls = []

    def build():
        calls.append(1)
        return fact_rows(spark, 2)

    a = versioned.publish_once(spark, build, stage)
    b = versioned.publish_once(spark, build, stage)
    assert a.path == b.path and len(calls) == 1


def test_refreshed_table_is_written_in_time_order(spark, scratch):
    table = os.path.join(scratch, "fact_clustered")
    rows = spark.createDataFrame(
        [(i % 7, 1, "A - B", float(i), D(2020, 1, 1) + (D(2020, 1, 2) - D(2020, 1, 1)) * ((i * 37) % 400))
         for i in range(400)],
        schemas.CONFORMED,
    ).repartition(4)
    published = storage.refresh_table(rows, table)
    back = spark.read.parquet(published.path)
    spans = back.groupBy(F.input_file_name().alias("f")).agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).collect()
    spans = sorted((r["lo"], r["hi"]) for r in spans)
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:])), spans


def test_quarantine_split_tables(spark, tables_dirs):
    folder = tables_dirs["odd"]
    reasons = storage.quarantine_measurements(spark, folder)
    split = versioned.current_version(spark, storage.output_dir(spark, "tables", "measurements_split"))
    usable = storage.usable_rows(spark, split)
    held = storage.quarantined_rows(spark, split)
    assert usable.count() == reasons.where("reason is null").count()
    assert held.count() == reasons.where("reason is not null").count()
    assert held.where("reason = 'outlier' and value < 1000").count() == 0
    assert usable.where("value >= 1000 or location_name is null").count() == 0
