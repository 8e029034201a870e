"""Distributed download of API responses, landed raw before any parsing.

The keys to fetch (station ids, sensor ids, a country id) are a DataFrame;
``fetch_responses`` spreads them over tasks with ``mapInPandas`` and each
task requests its keys through a transport built on the executor. Every
response is landed as a row ``(key, page, status, fetched_at, body)``:

- a rate-limited response (429) is retried after a pause, a bounded number
  of times, and the last status is landed if retries run out;
- with ``paged=True`` a key's pages are requested in order until a page has
  no results; any other error is landed and ends that key only, keeping
  its earlier pages;
- without paging, one response per key is landed, whatever its status.

Parsing the landed bodies into the project's tables is a separate, pure
Spark step (:func:`station_pages_from_landed` and friends), so recomputing
a table never calls the API again. The number of partitions bounds the
number of concurrent requests, which matters under a shared rate limit.
Credentials belong to the transport; they never appear in a column.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline import schemas
from smogline.session import ship_package_to_workers

RATE_LIMITED = 429
OK = 200
RESPONSES_PER_CHUNK = 1000


class Transport:
    """Requests one page of one key; returns ``(status, body)``."""

    def request(self, key: int, page: int) -> tuple[int, str]:
        raise NotImplementedError


# A factory gets the rows of the keys a task will fetch and returns a transport.
TransportFactory = Callable[[pd.DataFrame], Transport]


@dataclass
class HttpTransport(Transport):
    """GET ``url_template.format(key=..., page=...)`` with an optional API-key header."""

    url_template: str
    api_key: str | None = None
    api_key_header: str = "X-API-Key"
    timeout_seconds: float = 30.0

    def request(self, key: int, page: int) -> tuple[int, str]:
        req = urllib.request.Request(self.url_template.format(key=key, page=page))
        if self.api_key:
            req.add_header(self.api_key_header, self.api_key)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_seconds) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError) as err:
            return 599, json.dumps({"error": str(err.__class__.__name__)})


def has_results(body: str | None) -> bool:
    """True when a body decodes to an object with a non-empty ``results`` list."""
    if not body:
        return False
    try:
        parsed = json.loads(body)
    except ValueError:
        return False
    return bool(isinstance(parsed, dict) and parsed.get("results"))


@dataclass(frozen=True)
class FetchPolicy:
    paged: bool = False
    max_retries: int = 5
    retry_pause_seconds: float = 10.0
    request_pause_seconds: float = 0.0
    max_pages: int | None = None


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _fetch_key(
    transport: Transport, key: int, policy: FetchPolicy, start_page: int = 1, page_count: int | None = None
) -> Iterator[tuple]:
    page = start_page
    limit = page_count if page_count is not None else policy.max_pages
    while limit is None or page < start_page + limit:
        status, body = transport.request(key, page)
        retries = 0
        while status == RATE_LIMITED and retries < policy.max_retries:
            retries += 1
            time.sleep(policy.retry_pause_seconds)
            status, body = transport.request(key, page)
        yield (key, page, status, _now(), body)
        if policy.request_pause_seconds:
            time.sleep(policy.request_pause_seconds)
        if not policy.paged or status != OK or not has_results(body):
            return
        page += 1


def fetch_responses(
    keys: DataFrame,
    make_transport: TransportFactory,
    policy: FetchPolicy = FetchPolicy(),
    partitions: int | None = None,
) -> DataFrame:
    """Fetch every ``key`` of ``keys`` and land one row per response.

    ``keys`` needs a BIGINT ``key`` column. Optional ``start_page`` and
    ``page_count`` columns page a key from a given page for at most that
    many pages (to resume a stopped download, or to split a long series
    into ranges fetched in parallel). Other columns are handed to the
    transport factory with the keys (a recorded-response transport uses
    them). ``partitions`` bounds the concurrent requests. Responses are
    handed back in chunks of ``RESPONSES_PER_CHUNK``, so a key with many
    pages never accumulates in a task's memory.
    """
    ship_package_to_workers()
    if partitions:
        keys = keys.repartition(partitions, "key")
    columns = [f.name for f in schemas.LANDED.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            transport = make_transport(batch)
            starts = batch["start_page"].tolist() if "start_page" in batch else [1] * len(batch)
            counts = batch["page_count"].tolist() if "page_count" in batch else [None] * len(batch)
            chunk = []
            for key, start, count in zip(batch["key"].tolist(), starts, counts):
                count = None if count is None or pd.isna(count) else int(count)
                for response in _fetch_key(transport, int(key), policy, int(start), count):
                    chunk.append(response)
                    if len(chunk) >= RESPONSES_PER_CHUNK:
                        yield pd.DataFrame(chunk, columns=columns)
                        chunk = []
            if chunk:
                yield pd.DataFrame(chunk, columns=columns)

    return keys.mapInPandas(run, schemas.LANDED)


def station_pages_from_landed(landed: DataFrame) -> DataFrame:
    """Listing responses to ``station_pages`` rows: one row per listed station record."""
    parsed = landed.where(F.col("status") == OK).select(
        "page", "fetched_at", F.from_json("body", schemas.LOCATION_PAGE_BODY).alias("b")
    )
    return parsed.select("page", "fetched_at", F.explode("b.results").alias("r")).select(
        F.col("r.id").alias("location_id"),
        "page",
        F.col("r.name").alias("name"),
        F.col("r.locality").alias("locality"),
        F.col("r.timezone").alias("timezone"),
        F.col("r.coordinates").alias("coordinates"),
        "fetched_at",
    )


def station_details_from_landed(landed: DataFrame) -> DataFrame:
    """Detail responses to ``station_details`` rows; only status-200 rows carry a body."""
    first = F.get(F.from_json("body", schemas.LOCATION_DETAIL_BODY).getField("results"), 0)
    ok = F.col("status") == OK

    def field(name: str):
        return F.when(ok, first.getField(name))

    return landed.select(
        F.col("key").alias("location_id"),
        "status",
        "fetched_at",
        field("name").alias("name"),
        field("locality").alias("locality"),
        field("country").alias("country"),
        field("sensors").alias("sensors"),
    )


def sensor_days_from_landed(landed: DataFrame) -> DataFrame:
    """Day-page responses to ``sensor_days`` rows; the sensor id comes from the request."""
    parsed = landed.where(F.col("status") == OK).select(
        "key", "page", "fetched_at", F.from_json("body", schemas.DAY_PAGE_BODY).alias("b")
    )
    return parsed.select(
        F.col("key").alias("sensor_id"), "page", "fetched_at", F.explode("b.results").alias("r")
    ).select(
        "sensor_id",
        "page",
        "fetched_at",
        F.col("r.value").alias("value"),
        F.col("r.period").alias("period"),
        F.col("r.summary").alias("summary"),
    )
