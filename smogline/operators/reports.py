"""Fixed reports: exceedance leaderboards and yearly trends.

The year is the calendar year of the local wall-clock timestamp. Year
filters are repeated on the ``day`` column of tables that have one, since only
comparisons of dates let the Parquet scan skip row groups.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions import city_of, mean_nonzero, round_half_away
from smogline.operators.window import on_days


TREND_YEARS = (2016, 2022)  # the years the project's trend report compares


def exceedance_leaderboard(m: DataFrame, level: float = 50.0, limit: int = 10) -> DataFrame:
    """The cities with the most readings at or above ``level``, over all time and uncapped."""
    return (
        m.where(F.col("value") >= F.lit(level))
        .groupBy(city_of().alias("city"))
        .agg(F.count(F.lit(1)).alias("exceed_count"))
        .orderBy(F.col("exceed_count").desc(), F.col("city").asc_nulls_last())
        .limit(limit)
    )


def _days_of_years(m: DataFrame, years: Iterable[int]) -> Column:
    ranges = [on_days(m, F.make_date(F.lit(y), F.lit(1), F.lit(1)), F.make_date(F.lit(y), F.lit(12), F.lit(31))) for y in years]
    return reduce(lambda a, b: a | b, ranges)


def trend_rows(m: DataFrame, value_cap: float = 1000.0) -> DataFrame:
    return m.where(F.col("value").isNotNull() & (F.col("value") < F.lit(value_cap)) & F.col("timestamp").isNotNull())


def yearly_trend(
    m: DataFrame, years: Iterable[int] | None = TREND_YEARS, value_cap: float = 1000.0
) -> DataFrame:
    """Rounded non-zero mean and sample count per year, in year order; every year when ``years`` is None."""
    rows = trend_rows(m, value_cap)
    if years is not None:
        years = sorted(set(int(y) for y in years))
        if not years:
            raise ValueError("years must name at least one year")
        rows = rows.where(_days_of_years(m, years) & F.year(F.col("timestamp")).isin(years))
    return (
        rows.groupBy(F.year(F.col("timestamp")).alias("year"))
        .agg(
            round_half_away(mean_nonzero(F.col("value"))).alias("avg_pm10"),
            F.count(F.lit(1)).alias("sample_count"),
        )
        .orderBy("year")
    )


def exceedance_by_year(m: DataFrame, tr_limit: float = 50.0, who_limit: float = 15.0) -> DataFrame:
    """Per city and year: readings at the TR and WHO limits, and all readings (uncapped)."""
    return (
        m.where(F.col("value").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(city_of().alias("city"), F.year(F.col("timestamp")).alias("year"))
        .agg(
            F.count_if(F.col("value") >= F.lit(tr_limit)).alias("tr_exceed_count"),
            F.count_if(F.col("value") >= F.lit(who_limit)).alias("who_exceed_count"),
            F.count(F.lit(1)).alias("sample_count"),
        )
    )


def city_year_trend(m: DataFrame, value_cap: float = 1000.0) -> DataFrame:
    """Per city and year, below the cap: rounded non-zero mean, rounded maximum and sample count."""
    return (
        trend_rows(m, value_cap)
        .groupBy(city_of().alias("city"), F.year(F.col("timestamp")).alias("year"))
        .agg(
            round_half_away(mean_nonzero(F.col("value"))).alias("avg_pm10"),
            round_half_away(F.max(F.col("value"))).alias("max_pm10"),
            F.count(F.lit(1)).alias("sample_count"),
        )
    )


def daily_city_means(m: DataFrame, value_cap: float = 1000.0) -> DataFrame:
    """Per city and local calendar day, below the cap: rounded non-zero mean, rounded maximum and count.

    The daily series behind a city's chart; one hash aggregate.
    """
    return (
        trend_rows(m, value_cap)
        .groupBy(city_of().alias("city"), F.to_date(F.col("timestamp")).alias("day"))
        .agg(
            round_half_away(mean_nonzero(F.col("value"))).alias("avg_pm10"),
            round_half_away(F.max(F.col("value"))).alias("max_pm10"),
            F.count(F.lit(1)).alias("sample_count"),
        )
    )


DAILY_CITY_MEANS_SQL = """
SELECT split_part(location_name, ' - ', 1) AS city,
       CAST("timestamp" AS DATE) AS day,
       round(CAST(printf('%.14e', avg(NULLIF(value, 0))) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_pm10,
       round(CAST(printf('%.14e', max(value)) AS DECIMAL(38,18)), 2)::DOUBLE AS max_pm10,
       count(*) AS sample_count
FROM measurements
WHERE value IS NOT NULL AND value < 1000 AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

EXCEEDANCE_LEADERBOARD_SQL = """
SELECT split_part(location_name, ' - ', 1) AS city, count(*) AS exceed_count
FROM measurements WHERE value >= 50
GROUP BY 1 ORDER BY exceed_count DESC, city ASC NULLS LAST LIMIT 10
"""

EXCEEDANCE_LEADERBOARD_WHO_SQL = """
SELECT split_part(location_name, ' - ', 1) AS city, count(*) AS exceed_count
FROM measurements WHERE value >= 15
GROUP BY 1 ORDER BY exceed_count DESC, city ASC NULLS LAST LIMIT 10
"""

YEARLY_TREND_SQL = """
SELECT CAST(year("timestamp") AS INTEGER) AS year,
       round(CAST(printf('%.14e', avg(NULLIF(value, 0))) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_pm10,
       count(*) AS sample_count
FROM measurements
WHERE value IS NOT NULL AND value < 1000 AND "timestamp" IS NOT NULL
  AND year("timestamp") IN (2016, 2022)
GROUP BY 1 ORDER BY 1
"""

YEARLY_TREND_ALL_YEARS_SQL = """
SELECT CAST(year("timestamp") AS INTEGER) AS year,
       round(CAST(printf('%.14e', avg(NULLIF(value, 0))) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_pm10,
       count(*) AS sample_count
FROM measurements
WHERE value IS NOT NULL AND value < 1000 AND "timestamp" IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

EXCEEDANCE_BY_YEAR_SQL = """
SELECT split_part(location_name, ' - ', 1) AS city,
       CAST(year("timestamp") AS INTEGER) AS year,
       count(*) FILTER (WHERE value >= 50) AS tr_exceed_count,
       count(*) FILTER (WHERE value >= 15) AS who_exceed_count,
       count(*) AS sample_count
FROM measurements
WHERE value IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

CITY_YEAR_TREND_SQL = """
SELECT split_part(location_name, ' - ', 1) AS city,
       CAST(year("timestamp") AS INTEGER) AS year,
       round(CAST(printf('%.14e', avg(NULLIF(value, 0))) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_pm10,
       round(CAST(printf('%.14e', max(value)) AS DECIMAL(38,18)), 2)::DOUBLE AS max_pm10,
       count(*) AS sample_count
FROM measurements
WHERE value IS NOT NULL AND value < 1000 AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""
