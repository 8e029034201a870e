"""The distributed fetcher against an in-process fake transport."""

from __future__ import annotations

import json

import pandas as pd

from smogline.sources import fetch

PAGE = json.dumps({"results": [{"value": 1.0, "period": {"datetimeFrom": {"utc": "2022-03-01T21:00:00Z"}}}]})
EMPTY = json.dumps({"results": []})


class ScriptedTransport(fetch.Transport):
    """Answers from a fixed script per key: a list of (status, body) per page, consumed in order.

    The responses are made up for the test.
    """

    SCRIPT = {
        1: [(429, "{}"), (200, PAGE), (200, EMPTY)],
        2: [(200, PAGE), (500, "{}")],
        3: [(200, EMPTY)],
    }

    def __init__(self):
        self.queue = {k: list(v) for k, v in self.SCRIPT.items()}

    def request(self, key, page):
        return self.queue[key].pop(0)


def make_scripted(rows: pd.DataFrame) -> fetch.Transport:
    return ScriptedTransport()


def landed(spark, paged):
    keys = spark.createDataFrame([(1,), (2,), (3,)], "key bigint").coalesce(1)
    policy = fetch.FetchPolicy(paged=paged, retry_pause_seconds=0.0)
    return sorted((r["key"], r["page"], r["status"]) for r in fetch.fetch_responses(keys, make_scripted, policy).collect())


def test_paged_fetch_retries_and_stops(spark):
    assert landed(spark, paged=True) == [
        (1, 1, 200),  # the 429 was retried
        (1, 2, 200),  # the empty page ends the key
        (2, 1, 200),  # earlier pages are kept ...
        (2, 2, 500),  # ... and the error ends that key only
        (3, 1, 200),
    ]


def test_unpaged_fetch_lands_one_response_per_key(spark):
    assert landed(spark, paged=False) == [(1, 1, 200), (2, 1, 200), (3, 1, 200)]


def test_retries_are_bounded(spark):
    class AlwaysLimited(fetch.Transport):
        def request(self, key, page):
            return 429, "{}"

    keys = spark.createDataFrame([(1,)], "key bigint")
    policy = fetch.FetchPolicy(max_retries=2, retry_pause_seconds=0.0)
    got = fetch.fetch_responses(keys, lambda rows: AlwaysLimited(), policy).collect()
    assert [(r["key"], r["status"]) for r in got] == [(1, 429)]


def test_landed_day_pages_parse(spark):
    rows = [(11, 1, 200, None, PAGE), (11, 2, 200, None, EMPTY), (12, 1, 500, None, "{}")]
    landed = spark.createDataFrame(rows, "key bigint, page int, status int, fetched_at timestamp, body string")
    days = fetch.sensor_days_from_landed(landed).collect()
    assert [(r["sensor_id"], r["page"], r["value"]) for r in days] == [(11, 1, 1.0)]
    assert days[0]["period"]["datetimeFrom"]["utc"] == "2022-03-01T21:00:00Z"


def test_landed_details_parse(spark):
    body = json.dumps({"results": [{"id": 5, "name": "Bursa", "locality": "Bursa", "country": {"code": "TR"},
                                    "sensors": [{"id": 51, "parameter": {"name": "pm10", "units": "µg/m³"}}]}]})
    rows = [(5, 1, 200, None, body), (6, 1, 404, None, "{}"), (7, 1, 200, None, json.dumps({"results": []}))]
    landed = spark.createDataFrame(rows, "key bigint, page int, status int, fetched_at timestamp, body string")
    got = {r["location_id"]: r for r in fetch.station_details_from_landed(landed).collect()}
    assert got[5]["sensors"][0]["id"] == 51 and got[5]["country"]["code"] == "TR"
    assert got[6]["status"] == 404 and got[6]["name"] is None
    assert got[7]["sensors"] is None


def test_start_page_and_page_count(spark):
    class Counting(fetch.Transport):
        def request(self, key, page):
            return (200, PAGE) if page <= 250 else (200, EMPTY)

    keys = spark.createDataFrame([(7, 1, 100), (7, 101, 100), (7, 201, 100)], "key bigint, start_page int, page_count int")
    got = fetch.fetch_responses(keys, lambda rows: Counting(), fetch.FetchPolicy(paged=True)).collect()
    pages = sorted(r["page"] for r in got)
    # Three ranges cover pages 1..251: the third range stops at the first empty page.
    assert pages == list(range(1, 252))
