"""Download jobs: land raw API responses for the listing, station details and day pages.

Each job takes the transport factory to use (an HTTP client on a live
system) and lands every response under ``landed/<kind>/`` in the shared
folder as a new committed version, returned read back. The parse step
(:mod:`smogline.sources.fetch`) turns landed responses into the project's
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline import schemas
from smogline.operators import catalog
from smogline.session import output_dir
from smogline.sources import versioned
from smogline.sources.fetch import FetchPolicy, TransportFactory, fetch_responses

# Pacing between requests and after a rate-limited response, in seconds.
REQUEST_PAUSE_SECONDS = 0.3
RETRY_PAUSE_SECONDS = 10.0

LISTING_POLICY = FetchPolicy(paged=True, request_pause_seconds=REQUEST_PAUSE_SECONDS,
                             retry_pause_seconds=RETRY_PAUSE_SECONDS)
DETAIL_POLICY = FetchPolicy(paged=False, request_pause_seconds=REQUEST_PAUSE_SECONDS,
                            retry_pause_seconds=RETRY_PAUSE_SECONDS)
DAY_PAGE_POLICY = FetchPolicy(paged=True, request_pause_seconds=REQUEST_PAUSE_SECONDS,
                              retry_pause_seconds=RETRY_PAUSE_SECONDS)


def catalogued_station_keys(pages: DataFrame) -> DataFrame:
    """One ``key`` per distinct catalogued station id, the stations whose details to request."""
    return catalog.catalogued_ids(pages).distinct().select(F.col("location_id").alias("key"))


def sensor_keys(sensors: DataFrame, pollutant: str = catalog.DEFAULT_POLLUTANT) -> DataFrame:
    """One ``key`` per distinct sensor of ``pollutant``, the sensors whose day pages to request."""
    return (
        sensors.where(F.col("parameter") == F.lit(pollutant))
        .select(F.col("sensor_id").alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )


def land(
    spark: SparkSession,
    kind: str,
    keys: DataFrame,
    make_transport: TransportFactory,
    policy: FetchPolicy,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch and land responses for ``keys``; returns the landed rows."""
    landed = fetch_responses(keys, make_transport, policy, partitions)
    published = versioned.publish(landed, output_dir(spark, "landed", kind))
    return published.read(spark, schemas.LANDED)


def country_keys(spark: SparkSession, country_ids: list[int]) -> DataFrame:
    """One ``key`` per country whose station listing to download."""
    return spark.createDataFrame([(int(c),) for c in country_ids], "key bigint")


def fetch_station_pages(
    spark: SparkSession,
    keys: DataFrame,
    make_transport: TransportFactory,
    policy: FetchPolicy = LISTING_POLICY,
) -> DataFrame:
    """Page through each country's station listing, in id order, until an empty page.

    A listing's pages are requested one after another (the next page is
    only known to exist once the current one is full); countries run in
    parallel.
    """
    return land(spark, "station_pages", keys, make_transport, policy)


def fetch_station_details(
    spark: SparkSession,
    keys: DataFrame,
    make_transport: TransportFactory,
    policy: FetchPolicy = DETAIL_POLICY,
    partitions: int | None = None,
) -> DataFrame:
    """Request each station's detail document, retrying rate-limited requests."""
    return land(spark, "station_details", keys, make_transport, policy, partitions)


def fetch_sensor_days(
    spark: SparkSession,
    keys: DataFrame,
    make_transport: TransportFactory,
    policy: FetchPolicy = DAY_PAGE_POLICY,
    partitions: int | None = None,
) -> DataFrame:
    """Page through each sensor's daily results until an empty page."""
    return land(spark, "sensor_days", keys, make_transport, policy, partitions)
