"""One aggregation pass that several reports share.

The rankings, both exceedance leaderboards and the yearly trend all
aggregate the same rows by city or by year. ``city_year_summary`` reduces
the fact table once to one row per (city, year) with sums and counts that
roll up exactly, and the reports are derived from that small table, so the
fact table is scanned once instead of five times.

A mean rolled up from partial sums equals ``AVG`` up to floating-point
summation order, which the two-decimal rounding absorbs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions import city_of, round_half_away
from smogline.operators.alerting import TR_LIMIT, VALUE_CAP, WHO_LIMIT, mode_filter, mode_order
from smogline.operators.window import Anchor, in_window
from smogline.operators.rankings import KINDS, order_ranking
from smogline.operators.reports import TREND_YEARS


def city_year_summary(
    m: DataFrame,
    value_cap: float = VALUE_CAP,
    tr_limit: float = TR_LIMIT,
    who_limit: float = WHO_LIMIT,
    anchor: Anchor | None = None,
    days: int = 7,
) -> DataFrame:
    """Per (city, year): capped non-zero sum and count, capped max and count, limit counts, newest time.

    With an ``anchor``, the same pass also aggregates the trailing-window
    rows (``w_*`` columns), from which alerts and windowed rankings roll up.
    """
    v, ts = F.col("value"), F.col("timestamp")
    capped = v.isNotNull() & (v < F.lit(value_cap))
    nonzero = capped & (v != F.lit(0.0))
    measures = [
        F.sum(F.when(nonzero, v)).alias("nonzero_sum"),
        F.count_if(nonzero).alias("nonzero_count"),
        F.max(F.when(capped, v)).alias("capped_max"),
        F.count_if(capped).alias("capped_count"),
        F.count_if(v >= F.lit(tr_limit)).alias("tr_count"),
        F.count_if(v >= F.lit(who_limit)).alias("who_count"),
        F.max("timestamp").alias("newest"),
    ]
    if anchor is not None:
        inside = capped & F.coalesce(in_window(anchor.column(), days), F.lit(False))
        measures += [
            F.count_if(inside).alias("w_count"),
            F.count_if(inside & (v >= F.lit(tr_limit))).alias("w_tr_count"),
            F.count_if(inside & (v >= F.lit(who_limit))).alias("w_who_count"),
            F.max(F.when(inside, v)).alias("w_max"),
            F.max(F.when(inside, ts)).alias("w_newest"),
            F.sum(F.when(inside & (v != F.lit(0.0)), v)).alias("w_nonzero_sum"),
            F.count_if(inside & (v != F.lit(0.0))).alias("w_nonzero_count"),
        ]
    return m.groupBy(city_of().alias("city"), F.year(ts).alias("year")).agg(*measures)


def _mean(prefix: str = "") -> F.Column:
    return round_half_away(F.sum(f"{prefix}nonzero_sum") / F.sum(f"{prefix}nonzero_count"))


def ranking_from_summary(
    summary: DataFrame, kind: str, min_samples: int = 5, limit: int = 10, windowed: bool = False
) -> DataFrame:
    """The ranking (as ``rank_cities``) rolled up from the summary, all-time or over the window."""
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    prefix = "w_" if windowed else ""
    per_city = summary.groupBy("city").agg(
        _mean(prefix).alias("avg_pm10"),
        round_half_away(F.max("w_max" if windowed else "capped_max")).alias("max_pm10"),
        F.sum("w_count" if windowed else "capped_count").alias("sample_count"),
    )
    return (
        per_city.where(F.col("sample_count") >= F.lit(min_samples))
        .orderBy(*order_ranking(kind))
        .limit(limit)
    )


def alerts_from_summary(summary: DataFrame, threshold: str, anchor: Anchor, days: int = 7) -> DataFrame:
    """The city alerts (as ``alerts``) rolled up from a summary made with the same anchor."""
    per_city = summary.groupBy("city").agg(
        F.sum("w_count").alias("rows"),
        F.sum("w_tr_count").alias("tr_exceed_count"),
        F.sum("w_who_count").alias("who_exceed_count"),
        F.max("w_max").alias("worst_value"),
        F.max("w_newest").alias("latest_exceed_ts"),
    )
    return (
        per_city.where((F.col("rows") > 0) & mode_filter(threshold))
        .drop("rows")
        .withColumn("window_end", anchor.column())
        .withColumn("window_days", F.lit(days).cast("int"))
        .orderBy(*mode_order(threshold))
    )


def leaderboard_from_summary(summary: DataFrame, which: str = "tr", limit: int = 10) -> DataFrame:
    """The exceedance leaderboard (TR or WHO limit) rolled up from the summary."""
    counts = summary.groupBy("city").agg(F.sum(f"{which}_count").alias("exceed_count"))
    return (
        counts.where(F.col("exceed_count") > 0)
        .orderBy(F.col("exceed_count").desc(), F.col("city").asc_nulls_last())
        .limit(limit)
    )


def trend_from_summary(summary: DataFrame, years: Iterable[int] | None = TREND_YEARS) -> DataFrame:
    """The yearly trend rolled up from the summary."""
    rows = summary.where(F.col("year").isNotNull())
    if years is not None:
        rows = rows.where(F.col("year").isin(list(years)))
    per_year = rows.groupBy("year").agg(
        _mean().alias("avg_pm10"), F.sum("capped_count").alias("sample_count")
    )
    return per_year.where(F.col("sample_count") > 0).orderBy("year")
