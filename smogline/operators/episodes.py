"""Pollution episodes: unbroken runs of days on which a city reached the national limit.

Readings are reduced to one row per city and day before anything is put in order, so the
city with the most readings sorts no more rows than the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions import city_of
from smogline.operators.alerting import TR_LIMIT, VALUE_CAP


def pollution_episodes(m: DataFrame, limit: float = TR_LIMIT, value_cap: float = VALUE_CAP) -> DataFrame:
    """One row per city and episode: first and last day, days, readings at the limit and the worst of them.

    A day belongs to an episode if any reading below the outlier cap reached the limit. A day
    without one ends the episode, whether or not the city reported on it, so episodes never touch.
    """
    v = F.col("value")
    days = (
        m.where(F.col("timestamp").isNotNull() & (v >= F.lit(limit)) & (v < F.lit(value_cap)))
        .groupBy(city_of().alias("city"), F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.max("value").alias("worst"))
    )
    # Consecutive days stay equally far from their place in the city's order.
    run = F.expr("date_sub(day, CAST(row_number() OVER (PARTITION BY city ORDER BY day) AS INT))")
    return days.withColumn("run", run).groupBy("city", "run").agg(
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("day_count"),
        F.sum("readings").alias("exceed_count"),
        F.max("worst").alias("worst_value"),
    ).drop("run")


POLLUTION_EPISODES_SQL = """
WITH days AS (
  SELECT split_part(location_name, ' - ', 1) AS city, CAST("timestamp" AS DATE) AS day,
         count(*) AS readings, max(value) AS worst
  FROM measurements
  WHERE "timestamp" IS NOT NULL AND value >= 50 AND value < 1000
  GROUP BY ALL
),
marked AS (
  SELECT *, CASE WHEN lag(day) OVER w = day - 1 THEN 0 ELSE 1 END AS starts
  FROM days WINDOW w AS (PARTITION BY city ORDER BY day)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY city ORDER BY day) AS episode FROM marked)
SELECT city, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS day_count,
       CAST(sum(readings) AS BIGINT) AS exceed_count, max(worst) AS worst_value
FROM numbered GROUP BY city, episode
"""
