"""Splitting CSV files: any piece size gives the records that a plain reader finds."""

from __future__ import annotations

import csv
import os
import random
from datetime import datetime

import pytest

from smogline import schemas
from smogline.sources import files, records

NAMES = ["id", "name", "note"]


@pytest.fixture
def small_pieces(spark):
    kept = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for key, value in kept.items():
        spark.conf.set(key, value)


def test_one_file_is_read_in_pieces_with_line_breaks_intact(spark, scratch, small_pieces):
    rng = random.Random(4)
    texts = ["plain", 'a "quoted" word', "two\nlines", "a,b", "", "\n", 'x"\n"y', "long " * 60 + "\n" + "text\n" * 80, "Çınar"]
    rows = [(str(n), rng.choice(texts), rng.choice(texts)) for n in range(400)]
    os.makedirs(f"{scratch}/in")
    for part, own in enumerate((rows[:390], rows[390:])):
        with open(f"{scratch}/in/{part}.csv", "w", encoding="utf-8", newline="") as file:
            file.write("\ufeff" if part == 0 else "")
            writer = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\r\n" if part else "\n")
            writer.writerows([NAMES, *own])
    found = records.csv_records(spark, f"{scratch}/in")
    assert spark.read.text(f"{scratch}/in").rdd.getNumPartitions() > 20
    assert found.count() == 402 and found.where("first").count() == 2
    back = files.read_csv_text(spark, f"{scratch}/in")
    assert back.columns == NAMES
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_header_only_and_different_headers(spark, scratch):
    empty = spark.createDataFrame([], "a string, b int")
    files.write_csv(empty, f"{scratch}/empty")
    assert files.read_csv_text(spark, f"{scratch}/empty").collect() == []
    os.makedirs(f"{scratch}/mixed")
    for name, text in (("1.csv", "a,b\n1,2\n"), ("2.csv", "b,a\n1,2\n")):
        with open(f"{scratch}/mixed/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    with pytest.raises(Exception, match="different headers"):
        files.read_csv_text(spark, f"{scratch}/mixed").collect()


def test_files_hold_line_breaks_and_fractions_as_they_are(spark, scratch):
    rows = [(1, 2, "Two\nlines", datetime(2022, 3, 10, 2, 30, 0, 654321), 1.5), (2, 2, "x", datetime(2022, 3, 10), 1.0)]
    df = spark.createDataFrame(rows, schemas.CLEAN).coalesce(1)
    files.write_csv(df, f"{scratch}/csv")
    files.write_json(df, f"{scratch}/json")
    written = "".join(open(f"{scratch}/csv/{f}", encoding="utf-8").read() for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv"))
    assert written == 'sensor_id,location_id,location_name,timestamp,value\n1,2,"Two\nlines",2022-03-10 02:30:00.654321,1.5\n2,2,x,2022-03-10 00:00:00,1.0\n'
    assert sorted(map(tuple, files.read_csv_typed(spark, f"{scratch}/csv", schemas.CLEAN).collect())) == rows
    assert sorted(map(tuple, files.read_json(spark, f"{scratch}/json", schemas.CLEAN).collect())) == rows
    text = "".join(open(f"{scratch}/json/{f}", encoding="utf-8").read() for f in os.listdir(f"{scratch}/json") if f.endswith(".json"))
    assert '"2022-03-10T02:30:00.654321"' in text and '"2022-03-10T00:00:00"' in text
