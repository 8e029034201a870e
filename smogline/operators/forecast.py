"""Forecasts of a city's daily level, with a test on the newest week beside them.

A city's level changes slowly and single days scatter widely around it, so the mean of the last two weeks of
daily means foretells a day better than the day before does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions import city_of
from smogline.operators.alerting import VALUE_CAP
from smogline.operators.window import Anchor, anchor_column

HORIZON = 7
DAYS_USED = 14


def forecast_city_levels(
    m: DataFrame, end: Anchor | None = None, horizon: int = HORIZON, days_used: int = DAYS_USED, value_cap: float = VALUE_CAP
) -> DataFrame:
    """Per city and day: the forecast daily mean, and the actual one if there is any.

    The newest ``horizon`` days are forecast from earlier readings only, to show how good the forecasts are, and as many
    days after them from all readings. Each forecast is the mean of the city's last ``days_used`` daily means,
    however old they are. Zeros, outliers and non-finite values don't count.
    """
    v = F.col("value")
    kept = m.where(F.col("timestamp").isNotNull() & (v < F.lit(value_cap)) & (v > F.lit(float("-inf"))) & (v != 0))
    daily = kept.groupBy(city_of().alias("city"), F.to_date("timestamp").alias("day")).agg(F.avg("value").alias("mean"))
    last = F.to_date(anchor_column(m, end))
    # A daily mean serves both the test and the coming days, unless it is one of the newest.
    known = daily.withColumn("until", F.explode(F.array(F.date_sub(last, horizon), last))).where("day <= until")
    place = "row_number() OVER (PARTITION BY city, until ORDER BY day DESC)"
    levels = known.withColumn("place", F.expr(place)).where(F.col("place") <= days_used).groupBy("city", "until").agg(F.avg("mean").alias("forecast"))
    coming = levels.select("city", F.explode(F.sequence(F.date_add("until", 1), F.date_add("until", horizon))).alias("day"), "forecast")
    actual = daily.where(F.col("day") > F.date_sub(last, horizon)).select("city", "day", F.col("mean").alias("actual"), F.lit(None).cast("double").alias("forecast"))
    both = coming.select("city", "day", F.lit(None).cast("double").alias("actual"), "forecast").union(actual)
    return both.groupBy("city", "day").agg(F.max("forecast").alias("forecast"), F.max("actual").alias("actual")).where("forecast IS NOT NULL")
