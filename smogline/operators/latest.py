"""Latest readings: the newest non-null reading per station and per city.

The newest reading is picked with ``row_number() = 1`` over a window. Spark
plans this as a ``WindowGroupLimit``: every map task first keeps only its
own best row per key, so a station or city holding a large share of the
rows sends one row per task through the shuffle, not all of its rows.

A NULL timestamp ranks as the newest (PostgreSQL's ``DESC`` puts NULL
first). Ties are broken deterministically by the keys below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions import city_of

LATEST_COLUMNS_BY_CITY = ["city", "location_id", "location_name", "value", "timestamp"]


def _first_per_key(df: DataFrame, key: str, *order) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_location(m: DataFrame) -> DataFrame:
    """The newest non-null reading of every station, in ``location_id`` order (NULL last).

    Ties on time go to the greater value, then the name in byte order.
    """
    rows = m.where(F.col("value").isNotNull()).select(
        "location_id", "location_name", "value", "timestamp"
    )
    first = _first_per_key(
        rows,
        "location_id",
        F.col("timestamp").desc_nulls_first(),
        F.col("value").desc_nulls_last(),
        F.col("location_name").asc_nulls_last(),
    )
    return first.select(
        "location_id", city_of().alias("city"), "location_name", "value", "timestamp"
    ).orderBy(F.col("location_id").asc_nulls_last())


def latest_per_city(m: DataFrame) -> DataFrame:
    """The newest non-null reading in every city, naming the station it came from.

    Ties on time go to the smaller ``location_id``, the greater value, then
    the name in byte order; NULLs last in each.
    """
    rows = m.where(F.col("value").isNotNull()).select(
        city_of().alias("city"), "location_id", "location_name", "value", "timestamp"
    )
    first = _first_per_key(
        rows,
        "city",
        F.col("timestamp").desc_nulls_first(),
        F.col("location_id").asc_nulls_last(),
        F.col("value").desc_nulls_last(),
        F.col("location_name").asc_nulls_last(),
    )
    return first.select(*LATEST_COLUMNS_BY_CITY)


def worst_reading_per_city(m: DataFrame, value_cap: float = 1000.0) -> DataFrame:
    """The highest reading below the cap in every city, with its station and time.

    Ties go to the later time (a NULL time loses), then the smaller id. The
    ranking is numeric, so it is one ``max_by`` over a struct key: a partial
    aggregate keeps one row per city in each task before the shuffle, with
    no sort on the ranking keys (bitwise NOT orders ids descending without
    overflow).
    """
    v, ts = F.col("value"), F.col("timestamp")
    rows = m.where(v.isNotNull() & (v < F.lit(value_cap)))
    rank = F.struct(v.alias("value"), ts.isNotNull().alias("timed"), ts.alias("timestamp"),
                    F.bitwise_not(F.col("id")).alias("smaller_id"))
    row = F.struct("id", "location_id", "location_name", "value", "timestamp")
    return (
        rows.groupBy(city_of().alias("city"))
        .agg(F.max_by(row, rank).alias("worst"))
        .select("city", "worst.*")
    )


LATEST_PER_LOCATION_SQL = """
WITH ranked AS (
  SELECT location_id, location_name, value, "timestamp",
         row_number() OVER (
           PARTITION BY location_id
           ORDER BY "timestamp" DESC NULLS FIRST, value DESC, location_name ASC NULLS LAST
         ) AS rn
  FROM measurements
  WHERE value IS NOT NULL
)
SELECT location_id, split_part(location_name, ' - ', 1) AS city, location_name, value, "timestamp"
FROM ranked WHERE rn = 1
ORDER BY location_id ASC NULLS LAST
"""

WORST_READING_PER_CITY_SQL = """
WITH ranked AS (
  SELECT split_part(location_name, ' - ', 1) AS city, id, location_id, location_name, value, "timestamp",
         row_number() OVER (
           PARTITION BY split_part(location_name, ' - ', 1)
           ORDER BY value DESC, "timestamp" DESC NULLS LAST, id ASC
         ) AS rn
  FROM measurements
  WHERE value IS NOT NULL AND value < 1000
)
SELECT city, id, location_id, location_name, value, "timestamp" FROM ranked WHERE rn = 1
"""
