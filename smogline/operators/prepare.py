"""Cleaning and conforming daily readings on their way into the fact table.

``clean_measurements`` turns the daily text export into local-time rows
named from the sensor catalogue; ``conform_measurements`` keeps only rows
the fact table can hold. Both keep repeated rows: de-duplication is a
separate, explicit job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline import schemas
from smogline.functions import parse_id, parse_number, utc_text_to_local
from smogline.functions.columns import DEFAULT_ZONE
from smogline.sources.files import normalize_header

FACT_COLUMNS = [f.name for f in schemas.CONFORMED.fields]
CLEAN_COLUMNS = [f.name for f in schemas.CLEAN.fields]


def normalize_headers(df: DataFrame) -> DataFrame:
    """Column names stripped, lower-cased, inner spaces as ``_`` (``" Sensor ID"`` to ``sensor_id``)."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def type_daily_export(export: DataFrame) -> DataFrame:
    """Type the text export by column name: empty text is NULL, ``'NaN'`` is NULL, ``'12.0'`` is 12."""
    missing = [c for c in ("sensor_id", "location_id", "date_utc", "value") if c not in export.columns]
    if missing:
        raise ValueError(f"daily export lacks columns {missing}")
    return export.select(
        parse_id("sensor_id").alias("sensor_id"),
        parse_id("location_id").alias("location_id"),
        F.nullif(F.col("date_utc"), F.lit("")).alias("date_utc"),
        parse_number("value").alias("value"),
    )


def clean_daily(typed: DataFrame, sensors: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Drop rows lacking sensor, value or date; convert the date to local time; attach the name.

    ``typed`` has ``sensor_id``, ``location_id``, ``date_utc`` (text) and
    ``value``. Each kept row yields one row per catalogue row of its sensor,
    or one row with a NULL ``location_name`` when the sensor is unknown.
    Unparseable date text fails the job.
    """
    kept = typed.where(
        F.col("sensor_id").isNotNull() & F.col("value").isNotNull() & F.col("date_utc").isNotNull()
    ).select(
        "sensor_id",
        "location_id",
        utc_text_to_local(F.col("date_utc"), zone).alias("timestamp"),
        "value",
    )
    names = sensors.select("sensor_id", "location_name")
    return kept.join(names, "sensor_id", "left").select(*CLEAN_COLUMNS)


def clean_measurements(export: DataFrame, sensors: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Clean the daily text export into local-time rows named from the sensor catalogue."""
    return clean_daily(type_daily_export(export), sensors, zone)


def incomplete() -> Column:
    """True when any of the five fact columns is NULL."""
    cond = F.lit(False)
    for c in FACT_COLUMNS:
        cond = cond | F.col(c).isNull()
    return cond


def require_columns(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns {missing}")


def conform_measurements(clean: DataFrame) -> DataFrame:
    """The fact table's five typed columns, for rows where none of them is NULL."""
    require_columns(clean, FACT_COLUMNS)
    typed = clean.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CONFORMED.fields]
    )
    return typed.where(~incomplete())


def conform_audit(clean: DataFrame) -> DataFrame:
    """One row: cleaned rows read, dropped as incomplete, and kept."""
    require_columns(clean, FACT_COLUMNS)
    return clean.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(incomplete()).alias("rows_dropped"),
        F.count_if(~incomplete()).alias("rows_kept"),
    )


def loadable(text: DataFrame) -> DataFrame:
    """Text columns of a clean CSV, typed as the fact table's; found by name, other columns ignored.

    An empty field is NULL whether or not it is quoted, ``'12.0'`` is the id 12, and ``'NaN'`` is no value. Any
    other text that doesn't fit its column is an error.
    """
    require_columns(text, FACT_COLUMNS)
    time = F.nullif(F.col("timestamp"), F.lit(""))
    unreadable = F.raise_error(F.concat(F.lit("unreadable timestamp: "), time))
    read = time.try_cast("timestamp_ntz")
    return text.select(
        parse_id("sensor_id").alias("sensor_id"),
        parse_id("location_id").alias("location_id"),
        F.nullif(F.col("location_name"), F.lit("")).alias("location_name"),
        parse_number("value").alias("value"),
        F.when(time.isNotNull() & read.isNull(), unreadable).otherwise(read).alias("timestamp"),
    )


REJECT_COLUMNS = ["sensor_id", "location_id", "date_utc", "value"]
REASONS = ["missing", "unreadable", "unknown sensor"]

_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0)?$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?( ?(Z|z|[+-][0-9]{2}(:?[0-5][0-9])?))?)?$"
)


def _whole_number(text: Column) -> Column:
    """A 64-bit number out of text, perhaps with ``.0``; NULL for any other text."""
    return F.when(text.rlike(_WHOLE_NUMBER), F.regexp_replace(text, r"\.0$", "").try_cast("bigint"))


def rejected_lines(export: DataFrame, sensors: DataFrame) -> DataFrame:
    """Export lines that can't be loaded, as they are, each with the first ``reason`` that applies.

    ``missing``: a field is empty, or the value is ``NaN``. ``unreadable``: an id, number or date can't be read.
    ``unknown sensor``: the catalogue has no name for the sensor. White space around a field doesn't
    count. Repeated lines are each listed, and unusual values are no reason.
    """
    named = sensors.where(F.col("location_name").isNotNull() & F.col("sensor_id").isNotNull())
    named = named.select(F.col("sensor_id").alias("known")).distinct()
    sensor, location, date, value = (F.regexp_replace(c, r"^\s+|\s+$", "") for c in REJECT_COLUMNS)
    missing = (sensor == "") | (location == "") | (date == "") | value.isin("", "NaN")
    number = F.when(value.rlike(_NUMBER), value.try_cast("double"))
    unreadable = (
        _whole_number(sensor).isNull() | _whole_number(location).isNull()
        | number.isNull() | (F.abs(number) == float("inf"))
        | ~date.rlike(_DATE) | F.left(date, F.lit(10)).try_cast("date").isNull()
    )
    reason = F.when(missing, REASONS[0]).when(unreadable, REASONS[1]).when(F.col("known").isNull(), REASONS[2])
    lines = export.select(*REJECT_COLUMNS, _whole_number(sensor).alias("number"))
    return (
        lines.join(named, lines["number"] == named["known"], "left")
        .withColumn("reason", reason).where("reason IS NOT NULL").select(*REJECT_COLUMNS, "reason")
    )


_SENSOR_NAMES_CTE = """
sensor_rows AS (
  SELECT location_id, name, unnest(sensors) AS sensor
  FROM station_details WHERE status = 200
),
names AS (
  SELECT s.sensor.id AS sensor_id, s.name AS location_name
  FROM sensor_rows s JOIN station_pages p ON p.location_id = s.location_id
  WHERE p.coordinates IS NOT NULL
),
typed AS (
  SELECT CAST(TRY_CAST(NULLIF(sensor_id, '') AS DECIMAL(38,9)) AS BIGINT) AS sensor_id,
         CAST(TRY_CAST(NULLIF(location_id, '') AS DECIMAL(38,9)) AS BIGINT) AS location_id,
         NULLIF(date_utc, '') AS date_utc,
         CASE WHEN isnan(TRY_CAST(NULLIF(value, '') AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(NULLIF(value, '') AS DOUBLE) END AS value
  FROM daily_export
),
kept AS (
  SELECT sensor_id, location_id, value,
         CAST(timezone('Europe/Istanbul',
              date_trunc('second',
                CASE WHEN regexp_matches(date_utc, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$')
                     THEN CAST(date_utc AS TIMESTAMPTZ)
                     ELSE CAST(date_utc || '+00:00' AS TIMESTAMPTZ) END)) AS TIMESTAMP) AS "timestamp"
  FROM typed
  WHERE sensor_id IS NOT NULL AND value IS NOT NULL AND date_utc IS NOT NULL
),
clean AS (
  SELECT k.sensor_id, k.location_id, n.location_name, k."timestamp", k.value
  FROM kept k LEFT JOIN names n ON n.sensor_id = k.sensor_id
)
"""

CLEAN_MEASUREMENTS_SQL = "WITH" + _SENSOR_NAMES_CTE + """
SELECT sensor_id, location_id, location_name, "timestamp", value FROM clean
"""

CONFORM_MEASUREMENTS_SQL = "WITH" + _SENSOR_NAMES_CTE + """
SELECT sensor_id, location_id, location_name, value, "timestamp" FROM clean
WHERE sensor_id IS NOT NULL AND location_id IS NOT NULL AND location_name IS NOT NULL
  AND value IS NOT NULL AND "timestamp" IS NOT NULL
"""

CONFORM_AUDIT_SQL = "WITH" + _SENSOR_NAMES_CTE + """
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE sensor_id IS NULL OR location_id IS NULL OR location_name IS NULL
                        OR value IS NULL OR "timestamp" IS NULL) AS rows_dropped,
       count(*) FILTER (WHERE NOT (sensor_id IS NULL OR location_id IS NULL OR location_name IS NULL
                        OR value IS NULL OR "timestamp" IS NULL)) AS rows_kept
FROM clean
"""

REJECTED_LINES_SQL = """
WITH named AS (
  SELECT DISTINCT sensor.id AS id
  FROM (SELECT location_id, name, unnest(sensors) AS sensor FROM station_details WHERE status = 200) s
  SEMI JOIN (SELECT * FROM station_pages WHERE coordinates IS NOT NULL) p ON p.location_id = s.location_id
  WHERE name IS NOT NULL AND sensor.id IS NOT NULL
),
texts AS (
  SELECT *, trim(sensor_id) AS s, trim(location_id) AS l, trim(date_utc) AS d, trim(value) AS v FROM daily_export
),
judged AS (
  SELECT *, CASE
    WHEN s = '' OR l = '' OR d = '' OR v IN ('', 'NaN') THEN 'missing'
    WHEN TRY_CAST(regexp_replace(s, '\\.0$', '') AS BIGINT) IS NULL OR TRY_CAST(regexp_replace(l, '\\.0$', '') AS BIGINT) IS NULL
      OR TRY_CAST(v AS DOUBLE) IS NULL OR NOT isfinite(TRY_CAST(v AS DOUBLE))
      OR TRY_CAST(left(d, 10) AS DATE) IS NULL THEN 'unreadable'
    WHEN TRY_CAST(regexp_replace(s, '\\.0$', '') AS BIGINT) NOT IN (SELECT id FROM named) THEN 'unknown sensor'
  END AS reason
  FROM texts
)
SELECT sensor_id, location_id, date_utc, value, reason FROM judged WHERE reason IS NOT NULL
"""
