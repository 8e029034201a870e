"""Report bundles: the seven fixed analysis reports and the service snapshot.

Both return one long table ``(report, position, payload)``: the report's
name, the row's place in the report's order (NULL for the per-station
list, which is ordered by its ``location_id``), and the row as JSON text.

The fact table is reduced once to a (city, year) summary that the rankings,
leaderboards and trend share; the summary is written to the shared folder
in that one pass, and the reports read it instead of re-scanning the table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline import operators as ops
from smogline.operators import summary as shared
from smogline.operators.rankings import order_ranking
from smogline.session import output_dir
from smogline.sources import versioned
from smogline.sources.files import json_fields
from smogline.sources.tables import read_measurements

log = logging.getLogger(__name__)


def _as_report(name: str, df: DataFrame, order=None) -> DataFrame:
    """Rows of one small report as (report, position, payload)."""
    payload = F.to_json(
        F.struct(*json_fields(df)), {"ignoreNullFields": "false"}
    )
    position = (
        F.row_number().over(Window.orderBy(*order)) if order is not None else F.lit(None).cast("int")
    )
    return df.select(
        F.lit(name).alias("report"), position.cast("int").alias("position"), payload.alias("payload")
    )


def _written(spark: SparkSession, df: DataFrame, *parts: str) -> DataFrame:
    """Write a small derived table under the shared folder and read it back.

    This cuts the lineage in one pass over the input; a ``checkpoint()``
    of an unpersisted DataFrame would compute it twice.
    """
    return versioned.publish(df, output_dir(spark, *parts)).read(spark, df.schema)


def _summary(spark: SparkSession, m: DataFrame) -> DataFrame:
    return _written(spark, shared.city_year_summary(m), "reports", "city_year_summary")


def analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven fixed reports: dirtiest, cleanest, TR and WHO leaderboards, yearly trend,
    latest per location and recent exceedances.
    """
    m = read_measurements(spark, tables_dir)
    summary = _summary(spark, m)
    end = ops.anchor_of(summary.select(F.col("newest").alias("timestamp")))
    count_order = [F.col("exceed_count").desc(), F.col("city").asc_nulls_last()]
    recent_order = [
        F.col("tr_exceed_count").desc(), F.col("who_exceed_count").desc(),
        F.col("worst_value").desc(), F.col("city").asc_nulls_last(),
    ]
    parts = [
        _as_report("dirtiest", shared.ranking_from_summary(summary, "dirtiest"), order_ranking("dirtiest")),
        _as_report("cleanest", shared.ranking_from_summary(summary, "cleanest"), order_ranking("cleanest")),
        _as_report("exceedance_tr", shared.leaderboard_from_summary(summary, "tr"), count_order),
        _as_report("exceedance_who", shared.leaderboard_from_summary(summary, "who"), count_order),
        _as_report("yearly_trend", shared.trend_from_summary(summary), [F.col("year")]),
        _as_report("latest_per_location", ops.latest_per_location(m)),
        _as_report("recent_exceedances", ops.recent_exceedances(m, end=end), recent_order),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ALERT_MODES = ("both", "tr", "who")


def serving_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precompute every response the monitoring service serves and publish them together.

    Responses: latest per station and per city, the seven-day alerts in each
    threshold mode, and the dirtiest and cleanest rankings, all-time and over
    seven days. After the anchor is collected, one pass over the fact table
    builds a (city, year) summary with both all-time and window measures,
    from which every alert and ranking rolls up. The responses are written as
    one versioned table partitioned by response and committed with one
    marker, so readers switch to a new snapshot all at once.
    """
    m = read_measurements(spark, tables_dir)
    end = ops.anchor_of(m)
    has_anchor = end.text is not None
    summary = _written(
        spark, shared.city_year_summary(m, anchor=end if has_anchor else None), "serving", "city_year_summary"
    )
    parts = [
        _as_report("latest_by_location", ops.latest_per_location(m)),
        _as_report("latest_by_city", ops.latest_per_city(m)),
    ]
    for mode in ALERT_MODES:
        if has_anchor:
            alerts = shared.alerts_from_summary(summary, mode, end)
        else:
            alerts = ops.alerts(m, threshold=mode, end=end)
        parts.append(_as_report(f"alerts_{mode}", alerts, _alert_order(mode)))
    for kind in ("dirtiest", "cleanest"):
        parts.append(_as_report(f"rank_{kind}", shared.ranking_from_summary(summary, kind), order_ranking(kind)))
        if has_anchor:
            windowed = shared.ranking_from_summary(summary, kind, windowed=True).withColumn(
                "window_end", end.column()
            ).withColumn("window_days", F.lit(7).cast("int"))
        else:
            windowed = ops.rank_cities(m, kind=kind, days=7, end=end)
        parts.append(_as_report(f"rank_{kind}_7d", windowed, order_ranking(kind)))
    snapshot = parts[0]
    for p in parts[1:]:
        snapshot = snapshot.unionByName(p)
    published = versioned.publish(
        snapshot, output_dir(spark, "serving", "snapshot"), partition_by=["report"]
    )
    log.info("serving snapshot published at %s (%s rows)", published.path, published.metrics["rows"])
    return spark.read.schema(snapshot.schema).parquet(published.path).select("report", "position", "payload")


def _alert_order(mode: str):
    worst = F.col("worst_value").desc()
    city = F.col("city").asc_nulls_last()
    if mode == "both":
        return [worst, city]
    return [F.col(f"{mode}_exceed_count").desc(), worst, city]
