"""Quality checks against brute-force versions computed in plain Python."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from smogline import operators as ops
from smogline.operators import catalog
from smogline.schemas import MEASUREMENTS
from smogline.sources.tables import read_measurements, read_station_pages

D = datetime


def city(name):
    return None if name is None else name.split(" - ", 1)[0]


def brute_key(text):
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


@pytest.fixture(scope="module")
def odd(spark, tables_dirs):
    return read_measurements(spark, tables_dirs["odd"])


def test_city_variants_brute_force(odd):
    rows = odd.select("location_name").collect()
    counts = Counter(city(r[0]) for r in rows)
    by_key = defaultdict(list)
    for c in counts:
        if c is not None:
            by_key[brute_key(c)].append(c)
    want = {
        k: (len(v), sorted(v, key=lambda s: s.encode("utf-8")), sum(counts[c] for c in v))
        for k, v in by_key.items()
        if len(v) >= 2
    }
    got = {r["city_key"]: (r["variant_count"], list(r["variants"]), r["row_count"]) for r in ops.city_variants(odd).collect()}
    assert got == want
    assert want, "the odd table is expected to hold name variants"


def test_city_variants_handles_decomposed_and_dotted_i(spark):
    # Default (not Turkish) lower case maps "İ" to "i" plus a combining dot,
    # so "IZMIR" and "Izmir" do not join the "İzmir" variants.
    names = ["İzmir - A", unicodedata.normalize("NFD", "İzmir") + " - B", "  İzmir  - C", "Izmir - D", "IZMIR - E"]
    m = spark.createDataFrame([(i, 1, 1, n, 1.0, D(2022, 1, 1)) for i, n in enumerate(names)], MEASUREMENTS)
    got = {r["city_key"]: r["variant_count"] for r in ops.city_variants(m).collect()}
    assert got == {brute_key("İzmir"): 3, "izmir": 2}


def test_approx_distinct_sensors_within_five_percent(odd):
    exact = defaultdict(set)
    rows = Counter()
    for r in odd.select("location_name", "sensor_id").collect():
        rows[city(r[0])] += 1
        if r[1] is not None:
            exact[city(r[0])].add(r[1])
    for r in ops.approx_distinct_sensors(odd).collect():
        assert r["row_count"] == rows[r["city"]]
        n = len(exact[r["city"]])
        assert abs(r["approx_sensors"] - n) <= 0.05 * n


def test_approx_station_profile_within_five_percent(spark, tables_dirs):
    pages = read_station_pages(spark, tables_dirs["odd"])
    exact = catalog.station_profile(pages).first()
    approx = catalog.approx_station_profile(pages).first()
    assert approx["raw_count"] == exact["raw_count"] and approx["kept_count"] == exact["kept_count"]
    assert abs(approx["approx_distinct_ids"] - exact["distinct_ids"]) <= 0.05 * exact["distinct_ids"]
    assert abs(approx["approx_distinct_cities"] - exact["distinct_cities"]) <= 0.05 * exact["distinct_cities"]


def test_dedupe_keeps_smallest_id_per_copy_set(odd):
    rows = odd.collect()
    smallest = {}
    for r in rows:
        key = tuple(r[c] for c in ("sensor_id", "location_id", "location_name", "value", "timestamp"))
        smallest[key] = min(smallest.get(key, r["id"]), r["id"])
    got = sorted(r["id"] for r in ops.dedupe_measurements(odd).collect())
    assert got == sorted(smallest.values())
    assert len(got) < len(rows), "the odd table is expected to hold repeated loads"


def test_quarantine_reasons(spark):
    rows = [
        (1, 1, 1, "A - B", 0.0, D(2022, 1, 1)),
        (2, 1, 1, "A - B", -3.0, D(2022, 1, 1)),
        (3, 1, 1, "A - B", 1000.0, D(2022, 1, 1)),
        (4, 1, 1, None, 5.0, D(2022, 1, 1)),
        (5, 1, 1, "A - B", None, D(2022, 1, 1)),
        (6, None, 1, "A - B", 2000.0, None),
    ]
    m = spark.createDataFrame(rows, MEASUREMENTS)
    got = dict(tuple(r) for r in ops.quarantine_measurements(m).collect())
    assert got == {1: None, 2: None, 3: "outlier", 4: "incomplete", 5: "incomplete", 6: "incomplete"}


def test_station_coverage_and_stale(spark):
    rows = [
        (1, 1, 10, "A - x", 1.0, D(2022, 3, 1, 5)),
        (2, 1, 10, "A - x", 2.0, D(2022, 3, 1, 6)),
        (3, 1, 10, "A - x", None, D(2022, 3, 20)),
        (4, 2, 20, "B - y", 3.0, D(2022, 3, 19)),
        (5, 2, 20, "B - y", 4.0, None),
        (6, 3, None, "C", 5.0, D(2022, 3, 2)),
    ]
    m = spark.createDataFrame(rows, MEASUREMENTS)
    cov = {r["location_id"]: tuple(r)[1:] for r in ops.station_coverage(m).collect()}
    assert cov[10] == (D(2022, 3, 1, 5), D(2022, 3, 20), 3, 2, 2)
    assert cov[20] == (D(2022, 3, 19), D(2022, 3, 19), 2, 2, 1)
    assert cov[None] == (D(2022, 3, 2), D(2022, 3, 2), 1, 1, 1)
    stale = {r["location_id"]: r["last_ts"] for r in ops.stale_locations(m).collect()}
    assert stale == {10: D(2022, 3, 1, 6)}


def test_approx_distinct_sensors_large_cardinality(spark):
    from pyspark.sql import functions as F

    # Generated readings: 60,000 distinct sensors over three cities, each sensor twice.
    ids = spark.range(120_000).select(
        (F.col("id") % 60_000).alias("sensor_id"),
        F.element_at(F.array(F.lit("A - x"), F.lit("B - y"), F.lit("C - z")), (F.col("id") % 3 + 1).cast("int")).alias("location_name"),
    )
    m = ids.select(F.col("sensor_id").alias("id"), "sensor_id", F.lit(1).cast("bigint").alias("location_id"),
                   "location_name", F.lit(1.0).alias("value"), F.lit(None).cast("timestamp_ntz").alias("timestamp"))
    exact = {r[0]: r[1] for r in m.groupBy(F.substring_index("location_name", " - ", 1)).agg(F.count_distinct("sensor_id")).collect()}
    for r in ops.approx_distinct_sensors(m).collect():
        assert abs(r["approx_sensors"] - exact[r["city"]]) <= 0.05 * exact[r["city"]]
