"""Limit alerts: cities (or stations) at the national or WHO limit in a trailing window.

Limits are inclusive and the outlier cap is strict. ``latest_exceed_ts``
keeps its service name but is the newest reading of the group inside the
window, whether or not that reading exceeded a limit.

Each alert is one partial-then-final hash aggregate over the window rows;
partial aggregation absorbs a city that holds a large share of the rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions import city_of
from smogline.operators.window import Anchor, anchor_column, check_days, on_days, rows_in_window, window_start

TR_LIMIT = 50.0  # national daily PM10 limit, µg/m³
WHO_LIMIT = 15.0  # WHO daily PM10 guideline, µg/m³
VALUE_CAP = 1000.0  # readings at or above this are outliers
THRESHOLDS = ("tr", "who", "both")



def _exceedance_aggs(tr_limit: float, who_limit: float) -> list[Column]:
    return [
        F.count_if(F.col("value") >= F.lit(tr_limit)).alias("tr_exceed_count"),
        F.count_if(F.col("value") >= F.lit(who_limit)).alias("who_exceed_count"),
        F.max(F.col("value")).alias("worst_value"),
        F.max(F.col("timestamp")).alias("latest_exceed_ts"),
    ]


def mode_filter(threshold: str) -> Column:
    tr = F.col("tr_exceed_count") > 0
    who = F.col("who_exceed_count") > 0
    return {"tr": tr, "who": who, "both": tr | who}[threshold]


def mode_order(threshold: str) -> list[Column]:
    worst = F.col("worst_value").desc_nulls_last()
    city = F.col("city").asc_nulls_last()
    if threshold == "both":
        return [worst, city]
    return [F.col(f"{threshold}_exceed_count").desc_nulls_last(), worst, city]


def _check(threshold: str, days: int) -> None:
    if threshold not in THRESHOLDS:
        raise ValueError(f"threshold must be one of {THRESHOLDS}, got {threshold!r}")
    check_days(days)


def window_rows(m: DataFrame, anchor: Column, days: int, value_cap: float) -> DataFrame:
    """Readings inside the window with a value below the cap."""
    return m.where(F.col("value").isNotNull() & (F.col("value") < F.lit(value_cap)) & rows_in_window(m, anchor, days))


def alerts(
    m: DataFrame,
    days: int = 7,
    threshold: str = "both",
    value_cap: float = VALUE_CAP,
    tr_limit: float = TR_LIMIT,
    who_limit: float = WHO_LIMIT,
    end: Anchor | datetime | str | None = None,
) -> DataFrame:
    """Cities at a limit in the trailing window, with both counts, worst value and latest time.

    ``threshold`` picks the cities kept and the order: ``tr`` and ``who`` sort
    by their own count, then worst value; ``both`` keeps cities at either
    limit and sorts by worst value. Ties sort by city in byte order, NULL
    last. No anchor (no timestamps at all) gives no rows.
    """
    _check(threshold, days)
    anchor = anchor_column(m, end)
    grouped = (
        window_rows(m, anchor, days, value_cap)
        .groupBy(city_of().alias("city"))
        .agg(*_exceedance_aggs(tr_limit, who_limit))
    )
    return (
        grouped.where(mode_filter(threshold))
        .withColumn("window_end", anchor)
        .withColumn("window_days", F.lit(days).cast("int"))
        .orderBy(*mode_order(threshold))
    )


def location_alerts(
    m: DataFrame,
    days: int = 7,
    value_cap: float = VALUE_CAP,
    tr_limit: float = TR_LIMIT,
    who_limit: float = WHO_LIMIT,
    end: Anchor | datetime | str | None = None,
) -> DataFrame:
    """The trailing-window alert per station, to find the stations behind a city's alert."""
    check_days(days)
    anchor = anchor_column(m, end)
    grouped = (
        window_rows(m, anchor, days, value_cap)
        .groupBy("location_id")
        .agg(*_exceedance_aggs(tr_limit, who_limit))
    )
    return (
        grouped.where(mode_filter("both"))
        .withColumn("window_end", anchor)
        .withColumn("window_days", F.lit(days).cast("int"))
    )


def recent_exceedances(
    m: DataFrame,
    days: int = 7,
    tr_limit: float = TR_LIMIT,
    who_limit: float = WHO_LIMIT,
    end: Anchor | datetime | str | None = None,
) -> DataFrame:
    """The report's recent-exceedance list: uncapped, since ``days`` before the anchor.

    Sorted by TR count, WHO count and worst value, all descending.
    """
    check_days(days)
    anchor = anchor_column(m, end)
    start = window_start(anchor, days)
    rows = m.where(F.col("value").isNotNull() & (F.col("timestamp") >= start) & on_days(m, start))
    grouped = rows.groupBy(city_of().alias("city")).agg(*_exceedance_aggs(tr_limit, who_limit))
    return grouped.where(mode_filter("both")).orderBy(
        F.col("tr_exceed_count").desc_nulls_last(),
        F.col("who_exceed_count").desc_nulls_last(),
        F.col("worst_value").desc_nulls_last(),
        F.col("city").asc_nulls_last(),
    )


def alert_history(
    m: DataFrame,
    days: int = 7,
    value_cap: float = VALUE_CAP,
    tr_limit: float = TR_LIMIT,
    who_limit: float = WHO_LIMIT,
    by: str = "city",
    parts: int | None = None,
) -> DataFrame:
    """Replay the city alert as computed at the end of every day in the table.

    For each calendar day D with readings, the anchor is the newest timestamp
    on D and the window is ``[anchor_D - days, anchor_D]``. Only the oldest day
    of a window is cut by time. So one pass reduces the readings to two sets of
    figures per (city, day): those of the whole day, and those from the time at
    which the window that ends ``days`` later begins. Each window then adds up
    ``days + 1`` such rows. Days without readings in the table end no window.

    The table of day ends is broadcast: it has one row per calendar day, of
    which a date column can hold under four million (about 60 MB).

    ``by="location_id"`` replays the alert per station instead of per city. With many of these, ``parts``
    spreads them over so many tasks, each of which adds up whole stations: all windows of a
    station are then summed where its days are, and memory follows the size of a part.
    """
    check_days(days)
    if by not in ("city", "location_id"):
        raise ValueError("by must be 'city' or 'location_id'")
    key = city_of().alias("city") if by == "city" else F.col("location_id")
    v, ts = F.col("value"), F.col("timestamp")
    day_ends = F.broadcast(
        m.where(ts.isNotNull()).groupBy(F.to_date(ts).alias("day")).agg(F.max(ts).alias("day_end"))
    )
    window_starts = day_ends.select(
        F.date_sub("day", days).alias("read_on"),
        (F.col("day_end") - F.make_dt_interval(days=F.lit(days))).alias("window_start"),
    )
    readings = m.where(v.isNotNull() & (v < F.lit(value_cap)) & ts.isNotNull()).select(
        key, "value", "timestamp", F.to_date(ts).alias("read_on")
    )
    late = ts >= F.col("window_start")
    figures = ["tr_exceed_count", "who_exceed_count", "worst_value", "latest_exceed_ts"]
    daily = (
        readings.join(window_starts, "read_on", "left")
        .groupBy(by, "read_on")
        .agg(
            *_exceedance_aggs(tr_limit, who_limit),
            F.count_if(late & (v >= F.lit(tr_limit))).alias("late_tr_exceed_count"),
            F.count_if(late & (v >= F.lit(who_limit))).alias("late_who_exceed_count"),
            F.max(F.when(late, v)).alias("late_worst_value"),
            F.max(F.when(late, ts)).alias("late_latest_exceed_ts"),
        )
    )
    if parts:
        daily = daily.repartition(parts, by)
    aged = daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days))))
    in_windows = aged.select(
        by,
        F.date_add("read_on", F.col("age")).alias("day"),
        *[F.when(F.col("age") < days, F.col(c)).otherwise(F.col(f"late_{c}")).alias(c) for c in figures],
    ).join(day_ends, "day", "left_semi")
    grouped = in_windows.groupBy("day", by).agg(
        F.sum("tr_exceed_count").alias("tr_exceed_count"),
        F.sum("who_exceed_count").alias("who_exceed_count"),
        F.max("worst_value").alias("worst_value"),
        F.max("latest_exceed_ts").alias("latest_exceed_ts"),
    )
    return grouped.where(mode_filter("both"))


ALERT_HISTORY_BY_LOCATION_SQL = """
WITH days AS (
  SELECT CAST("timestamp" AS DATE) AS day, max("timestamp") AS a
  FROM measurements WHERE "timestamp" IS NOT NULL GROUP BY 1
),
rows AS (
  SELECT location_id, value, "timestamp"
  FROM measurements
  WHERE value IS NOT NULL AND value < 1000 AND "timestamp" IS NOT NULL
)
SELECT d.day AS day, r.location_id AS location_id,
       count(*) FILTER (WHERE r.value >= 50) AS tr_exceed_count,
       count(*) FILTER (WHERE r.value >= 15) AS who_exceed_count,
       max(r.value) AS worst_value,
       max(r."timestamp") AS latest_exceed_ts
FROM days d JOIN rows r
  ON r."timestamp" BETWEEN d.a - INTERVAL 7 DAY AND d.a
GROUP BY d.day, r.location_id
HAVING count(*) FILTER (WHERE r.value >= 50) > 0 OR count(*) FILTER (WHERE r.value >= 15) > 0
"""

CITY_ALERTS_BOTH_SQL = """
WITH anchor AS (SELECT max("timestamp") AS a FROM measurements),
win AS (
  SELECT split_part(location_name, ' - ', 1) AS city, value, "timestamp", anchor.a AS a
  FROM measurements, anchor
  WHERE value IS NOT NULL AND value < 1000
    AND "timestamp" BETWEEN anchor.a - INTERVAL 7 DAY AND anchor.a
)
SELECT city,
       count(*) FILTER (WHERE value >= 50) AS tr_exceed_count,
       count(*) FILTER (WHERE value >= 15) AS who_exceed_count,
       max(value) AS worst_value,
       max("timestamp") AS latest_exceed_ts,
       max(a) AS window_end,
       CAST(7 AS INTEGER) AS window_days
FROM win
GROUP BY city
HAVING count(*) FILTER (WHERE value >= 50) > 0 OR count(*) FILTER (WHERE value >= 15) > 0
ORDER BY worst_value DESC NULLS LAST, city ASC NULLS LAST
"""

CITY_ALERTS_TR_SQL = """
WITH anchor AS (SELECT max("timestamp") AS a FROM measurements),
win AS (
  SELECT split_part(location_name, ' - ', 1) AS city, value, "timestamp", anchor.a AS a
  FROM measurements, anchor
  WHERE value IS NOT NULL AND value < 1000
    AND "timestamp" BETWEEN anchor.a - INTERVAL 7 DAY AND anchor.a
)
SELECT city,
       count(*) FILTER (WHERE value >= 50) AS tr_exceed_count,
       count(*) FILTER (WHERE value >= 15) AS who_exceed_count,
       max(value) AS worst_value,
       max("timestamp") AS latest_exceed_ts,
       max(a) AS window_end,
       CAST(7 AS INTEGER) AS window_days
FROM win
GROUP BY city
HAVING count(*) FILTER (WHERE value >= 50) > 0
ORDER BY tr_exceed_count DESC NULLS LAST, worst_value DESC NULLS LAST, city ASC NULLS LAST
"""

CITY_ALERTS_WHO_SQL = """
WITH anchor AS (SELECT max("timestamp") AS a FROM measurements),
win AS (
  SELECT split_part(location_name, ' - ', 1) AS city, value, "timestamp", anchor.a AS a
  FROM measurements, anchor
  WHERE value IS NOT NULL AND value < 1000
    AND "timestamp" BETWEEN anchor.a - INTERVAL 7 DAY AND anchor.a
)
SELECT city,
       count(*) FILTER (WHERE value >= 50) AS tr_exceed_count,
       count(*) FILTER (WHERE value >= 15) AS who_exceed_count,
       max(value) AS worst_value,
       max("timestamp") AS latest_exceed_ts,
       max(a) AS window_end,
       CAST(7 AS INTEGER) AS window_days
FROM win
GROUP BY city
HAVING count(*) FILTER (WHERE value >= 15) > 0
ORDER BY who_exceed_count DESC NULLS LAST, worst_value DESC NULLS LAST, city ASC NULLS LAST
"""

LOCATION_ALERTS_SQL = """
WITH anchor AS (SELECT max("timestamp") AS a FROM measurements),
win AS (
  SELECT location_id, value, "timestamp", anchor.a AS a
  FROM measurements, anchor
  WHERE value IS NOT NULL AND value < 1000
    AND "timestamp" BETWEEN anchor.a - INTERVAL 7 DAY AND anchor.a
)
SELECT location_id,
       count(*) FILTER (WHERE value >= 50) AS tr_exceed_count,
       count(*) FILTER (WHERE value >= 15) AS who_exceed_count,
       max(value) AS worst_value,
       max("timestamp") AS latest_exceed_ts,
       max(a) AS window_end,
       CAST(7 AS INTEGER) AS window_days
FROM win
GROUP BY location_id
HAVING count(*) FILTER (WHERE value >= 50) > 0 OR count(*) FILTER (WHERE value >= 15) > 0
"""

RECENT_EXCEEDANCES_SQL = """
WITH anchor AS (SELECT max("timestamp") AS a FROM measurements),
rows AS (
  SELECT split_part(location_name, ' - ', 1) AS city, value, "timestamp"
  FROM measurements, anchor
  WHERE value IS NOT NULL AND "timestamp" >= anchor.a - INTERVAL 7 DAY
)
SELECT city,
       count(*) FILTER (WHERE value >= 50) AS tr_exceed_count,
       count(*) FILTER (WHERE value >= 15) AS who_exceed_count,
       max(value) AS worst_value,
       max("timestamp") AS latest_exceed_ts
FROM rows
GROUP BY city
HAVING count(*) FILTER (WHERE value >= 50) > 0 OR count(*) FILTER (WHERE value >= 15) > 0
ORDER BY tr_exceed_count DESC, who_exceed_count DESC, worst_value DESC, city ASC NULLS LAST
"""

ALERT_HISTORY_SQL = """
WITH days AS (
  SELECT CAST("timestamp" AS DATE) AS day, max("timestamp") AS a
  FROM measurements WHERE "timestamp" IS NOT NULL GROUP BY 1
),
rows AS (
  SELECT split_part(location_name, ' - ', 1) AS city, value, "timestamp"
  FROM measurements
  WHERE value IS NOT NULL AND value < 1000 AND "timestamp" IS NOT NULL
)
SELECT d.day AS day, r.city AS city,
       count(*) FILTER (WHERE r.value >= 50) AS tr_exceed_count,
       count(*) FILTER (WHERE r.value >= 15) AS who_exceed_count,
       max(r.value) AS worst_value,
       max(r."timestamp") AS latest_exceed_ts
FROM days d JOIN rows r
  ON r."timestamp" BETWEEN d.a - INTERVAL 7 DAY AND d.a
GROUP BY d.day, r.city
HAVING count(*) FILTER (WHERE r.value >= 50) > 0 OR count(*) FILTER (WHERE r.value >= 15) > 0
"""
