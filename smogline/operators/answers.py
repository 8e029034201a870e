"""Figures per city for every trailing window a caller may ask for, from one pass over the readings.

The windows are nested: a reading that is three to four days old lies in every window of four
days or more. So readings are added up once per city and age in days, and a window's figures are
the running totals over the ages. No reading is copied for each window that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions import city_of
from smogline.operators.alerting import TR_LIMIT, VALUE_CAP, WHO_LIMIT
from smogline.operators.window import Anchor, anchor_column

LONGEST_WINDOW = 60
_DAY_MICROS = 86_400_000_000


def answers_by_window(
    m: DataFrame, end: Anchor | None = None, longest: int = LONGEST_WINDOW,
    value_cap: float = VALUE_CAP, tr_limit: float = TR_LIMIT, who_limit: float = WHO_LIMIT,
) -> DataFrame:
    """Limit counts, worst value, newest time, samples and non-zero mean per window and city.

    Windows of 1 to ``longest`` days end at the newest timestamp, both ends inclusive. One more,
    with a NULL ``window_days``, holds all readings; without any timestamp it is the only one. A
    caller filters by counts and samples, sorts and limits the rows of one window.
    """
    v = F.col("value")
    age = F.timestamp_diff("MICROSECOND", F.col("timestamp"), anchor_column(m, end))
    first_window = F.when(age.isNotNull(), F.greatest(F.lit(1), F.ceil(age / F.lit(_DAY_MICROS)).cast("int")))
    beyond = F.lit(longest + 1)
    by_age = (
        m.where(v.isNotNull() & (v < F.lit(value_cap)))
        .groupBy(city_of().alias("city"), F.least(F.coalesce(first_window, beyond), beyond).alias("age"))
        .agg(
            F.count_if(v >= F.lit(tr_limit)).alias("tr"),
            F.count_if(v >= F.lit(who_limit)).alias("who"),
            F.max("value").alias("worst"),
            F.max("timestamp").alias("latest"),
            F.count(F.lit(1)).alias("samples"),
            F.sum(v).alias("total"),
            F.count_if(v != F.lit(0.0)).alias("nonzero"),
        )
    )
    up_to = "OVER (PARTITION BY city ORDER BY age)"
    totals = by_age.selectExpr(
        "city", "age", f"lead(age) {up_to} AS next_age",
        f"sum(tr) {up_to} AS tr_exceed_count", f"sum(who) {up_to} AS who_exceed_count",
        f"max(worst) {up_to} AS worst_value", f"max(latest) {up_to} AS latest_ts",
        f"sum(samples) {up_to} AS sample_count", f"sum(total) {up_to} / nullif(sum(nonzero) {up_to}, 0) AS mean_value",
    )
    # A total holds until the city's next age with readings; the last one is that of all readings too.
    last = f"least(coalesce(next_age, {longest + 1}) - 1, {longest})"
    windows = f"""concat(CASE WHEN age <= {last} THEN sequence(age, {last}) ELSE array() END,
                         CASE WHEN next_age IS NULL THEN array(CAST(NULL AS INT)) ELSE array() END)"""
    return totals.withColumn("window_days", F.explode(F.expr(windows))).select(
        "window_days", "city", "tr_exceed_count", "who_exceed_count", "worst_value", "latest_ts", "sample_count", "mean_value"
    )


ANSWERS_BY_WINDOW_SQL = """
WITH anchor AS (SELECT max("timestamp") AS t FROM measurements),
windows AS (
  SELECT CAST(d AS INTEGER) AS window_days, t - to_days(CAST(d AS INTEGER)) AS since, t AS until
  FROM anchor, range(1, 61) r(d) WHERE t IS NOT NULL
  UNION ALL SELECT NULL, NULL, NULL
),
kept AS (
  SELECT split_part(location_name, ' - ', 1) AS city, value, "timestamp" AS ts
  FROM measurements WHERE value IS NOT NULL AND value < 1000
)
SELECT window_days, city,
       count(*) FILTER (WHERE value >= 50) AS tr_exceed_count,
       count(*) FILTER (WHERE value >= 15) AS who_exceed_count,
       max(value) AS worst_value, max(ts) AS latest_ts, count(*) AS sample_count,
       avg(nullif(value, 0)) AS mean_value
FROM windows JOIN kept ON window_days IS NULL OR ts BETWEEN since AND until
GROUP BY ALL
"""
