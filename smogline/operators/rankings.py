"""City rankings by mean non-zero reading, all-time or in a trailing window.

Zeros are left out of the mean but count towards ``sample_count``, the
minimum sample size and the maximum; negative values are kept. Means and
maxima are rounded like PostgreSQL's ``ROUND(x::numeric, 2)`` and the
ranking sorts on the rounded mean. A city whose readings are all zero has a
NULL mean: it tops the dirtiest list and ends the cleanest one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions import city_of, mean_nonzero, round_half_away
from smogline.operators.window import Anchor, anchor_column, check_days, rows_in_window

KINDS = ("dirtiest", "cleanest")


def city_means(m: DataFrame, value_cap: float = 1000.0) -> DataFrame:
    """Per city: rounded non-zero mean, rounded maximum and sample count, below the cap."""
    v = F.col("value")
    return (
        m.where(v.isNotNull() & (v < F.lit(value_cap)))
        .groupBy(city_of().alias("city"))
        .agg(
            round_half_away(mean_nonzero(v)).alias("avg_pm10"),
            round_half_away(F.max(v)).alias("max_pm10"),
            F.count(F.lit(1)).alias("sample_count"),
        )
    )


def order_ranking(kind: str):
    if kind == "dirtiest":
        mean = F.col("avg_pm10").desc_nulls_first()
    else:
        mean = F.col("avg_pm10").asc_nulls_last()
    return [mean, F.col("city").asc_nulls_last()]


def _check(kind: str, min_samples: int, limit: int) -> None:
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, got {kind!r}")
    if not 1 <= min_samples <= 1000:
        raise ValueError(f"min_samples must be in 1..1000, got {min_samples!r}")
    if not 1 <= limit <= 100:
        raise ValueError(f"limit must be in 1..100, got {limit!r}")


def rank_cities(
    m: DataFrame,
    kind: str = "dirtiest",
    days: int | None = None,
    min_samples: int = 5,
    value_cap: float = 1000.0,
    limit: int = 10,
    end: Anchor | datetime | str | None = None,
) -> DataFrame:
    """The top (``dirtiest``) or bottom (``cleanest``) cities by rounded non-zero mean.

    With ``days`` set, only the trailing window counts (the whole table when
    it has no timestamps) and ``window_end`` / ``window_days`` are added,
    both NULL without an anchor.
    """
    _check(kind, min_samples, limit)
    rows = m
    anchor = None
    if days is not None:
        check_days(days)
        anchor = anchor_column(m, end)
        rows = m.where(anchor.isNull() | rows_in_window(m, anchor, days))
    ranked = (
        city_means(rows, value_cap)
        .where(F.col("sample_count") >= F.lit(min_samples))
        .orderBy(*order_ranking(kind))
        .limit(limit)
    )
    if anchor is not None:
        ranked = ranked.withColumn("window_end", anchor).withColumn(
            "window_days", F.when(anchor.isNotNull(), F.lit(days)).cast("int")
        )
    return ranked


_RANK_SELECT = """
SELECT split_part(location_name, ' - ', 1) AS city,
       round(CAST(printf('%.14e', avg(NULLIF(value, 0))) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_pm10,
       round(CAST(printf('%.14e', max(value)) AS DECIMAL(38,18)), 2)::DOUBLE AS max_pm10,
       count(*) AS sample_count
"""

RANK_DIRTIEST_SQL = _RANK_SELECT + """
FROM measurements
WHERE value IS NOT NULL AND value < 1000
GROUP BY 1
HAVING count(*) >= 5
ORDER BY avg_pm10 DESC NULLS FIRST, city ASC NULLS LAST
LIMIT 10
"""

RANK_CLEANEST_SQL = _RANK_SELECT + """
FROM measurements
WHERE value IS NOT NULL AND value < 1000
GROUP BY 1
HAVING count(*) >= 5
ORDER BY avg_pm10 ASC NULLS LAST, city ASC NULLS LAST
LIMIT 10
"""

_WINDOWED_FROM = """
FROM measurements, (SELECT max("timestamp") AS a FROM measurements) anchor
WHERE value IS NOT NULL AND value < 1000
  AND (anchor.a IS NULL OR "timestamp" BETWEEN anchor.a - INTERVAL 7 DAY AND anchor.a)
GROUP BY 1
HAVING count(*) >= 5
"""

_WINDOWED_SELECT = """
SELECT city, avg_pm10, max_pm10, sample_count,
       (SELECT max("timestamp") FROM measurements) AS window_end,
       CASE WHEN (SELECT max("timestamp") FROM measurements) IS NULL THEN NULL
            ELSE CAST(7 AS INTEGER) END AS window_days
FROM (
"""

RANK_DIRTIEST_WINDOWED_SQL = _WINDOWED_SELECT + _RANK_SELECT + _WINDOWED_FROM + """
) ranked
ORDER BY avg_pm10 DESC NULLS FIRST, city ASC NULLS LAST
LIMIT 10
"""

RANK_CLEANEST_WINDOWED_SQL = _WINDOWED_SELECT + _RANK_SELECT + _WINDOWED_FROM + """
) ranked
ORDER BY avg_pm10 ASC NULLS LAST, city ASC NULLS LAST
LIMIT 10
"""
