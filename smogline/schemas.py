"""Declared schemas for every table and landed payload.

Every read goes through one of these, so a file with a drifted layout fails
loudly at the boundary instead of silently changing a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

COORDINATES = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)

# One row per listed station record of the paged station listing.
STATION_PAGES = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("coordinates", COORDINATES),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

PARAMETER = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("units", T.StringType())]
)
SENSOR = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("parameter", PARAMETER)]
)

# One row per station detail request, with the response status.
STATION_DETAILS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("country", T.StructType([T.StructField("code", T.StringType())])),
        T.StructField("sensors", T.ArrayType(SENSOR)),
    ]
)

INSTANT_TEXT = T.StructType(
    [T.StructField("utc", T.StringType()), T.StructField("local", T.StringType())]
)
PERIOD = T.StructType(
    [T.StructField("datetimeFrom", INSTANT_TEXT), T.StructField("datetimeTo", INSTANT_TEXT)]
)
SUMMARY = T.StructType(
    [
        T.StructField("avg", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("sd", T.DoubleType()),
    ]
)

# One row per daily result of a sensor's day pages.
SENSOR_DAYS = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("period", PERIOD),
        T.StructField("summary", SUMMARY),
    ]
)

# The log of requests for day pages, one row per response.
DAY_REQUESTS = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("results", T.IntegerType()),
    ]
)

DAILY_EXPORT_COLUMNS = [
    "sensor_id", "location_id", "city", "country", "date_utc",
    "value", "avg", "max", "min", "std_dev",
]

# The flat daily text export: every field is text, a missing one is empty.
DAILY_EXPORT = T.StructType([T.StructField(c, T.StringType()) for c in DAILY_EXPORT_COLUMNS])

# The loaded fact table: one row per stored reading, local wall-clock time.
MEASUREMENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

# The fact table as this library writes it: with the day of each reading, on which scans skip row groups.
DATED_MEASUREMENTS = T.StructType([*MEASUREMENTS.fields, T.StructField("day", T.DateType())])

# The five columns a reading needs before it may enter the fact table.
CONFORMED = T.StructType([f for f in MEASUREMENTS.fields if f.name != "id"])

# Cleaned readings, in the column order of the clean export file.
CLEAN = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
    ]
)

TABLES = {
    "station_pages": STATION_PAGES,
    "station_details": STATION_DETAILS,
    "sensor_days": SENSOR_DAYS,
    "day_requests": DAY_REQUESTS,
    "daily_export": DAILY_EXPORT,
    "measurements": MEASUREMENTS,
}

# Raw API bodies, as the fetcher lands them. Only the fields the jobs read.
LOCATION_PAGE_BODY = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("locality", T.StringType()),
                        T.StructField("timezone", T.StringType()),
                        T.StructField("coordinates", COORDINATES),
                    ]
                )
            ),
        )
    ]
)

LOCATION_DETAIL_BODY = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("locality", T.StringType()),
                        T.StructField("country", T.StructType([T.StructField("code", T.StringType())])),
                        T.StructField("sensors", T.ArrayType(SENSOR)),
                    ]
                )
            ),
        )
    ]
)

DAY_PAGE_BODY = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("value", T.DoubleType()),
                        T.StructField("period", PERIOD),
                        T.StructField("summary", SUMMARY),
                    ]
                )
            ),
        )
    ]
)

# A landed API response: request key, page, HTTP status, body text.
LANDED = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
