"""The report bundles equal the individual queries they stand for."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from smogline import operators as ops
from smogline.plans import reports
from smogline.sources.files import JSON_TIMESTAMP
from smogline.sources.tables import read_measurements


def as_json_rows(df):
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                        {"timestampNTZFormat": JSON_TIMESTAMP, "ignoreNullFields": "false"})
    return [json.loads(r[0]) for r in df.select(payload).collect()]


def report_rows(bundle, name):
    rows = [r for r in bundle if r["report"] == name]
    rows.sort(key=lambda r: (r["position"] is None, r["position"] or 0, r["payload"]))
    return [json.loads(r["payload"]) for r in rows]


def close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.keys() == y.keys()
        for k in x:
            if isinstance(x[k], float) and isinstance(y[k], float):
                assert abs(x[k] - y[k]) <= 1e-9, (k, x, y)
            else:
                assert x[k] == y[k], (k, x, y)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, tables_dirs):
    return tables_dirs[request.param]


def test_analysis_report_matches_the_queries(spark, folder):
    m = read_measurements(spark, folder)
    bundle = reports.analysis_report(spark, folder).collect()
    close(report_rows(bundle, "dirtiest"), as_json_rows(ops.rank_cities(m, "dirtiest")))
    close(report_rows(bundle, "cleanest"), as_json_rows(ops.rank_cities(m, "cleanest")))
    close(report_rows(bundle, "exceedance_tr"), as_json_rows(ops.exceedance_leaderboard(m, 50.0)))
    close(report_rows(bundle, "exceedance_who"), as_json_rows(ops.exceedance_leaderboard(m, 15.0)))
    close(report_rows(bundle, "yearly_trend"), as_json_rows(ops.yearly_trend(m)))
    close(report_rows(bundle, "recent_exceedances"), as_json_rows(ops.recent_exceedances(m)))
    latest = sorted(report_rows(bundle, "latest_per_location"), key=lambda r: (r["location_id"] is None, r["location_id"] or 0))
    close(latest, as_json_rows(ops.latest_per_location(m)))


def test_serving_snapshot_holds_every_response(spark, folder):
    m = read_measurements(spark, folder)
    bundle = reports.serving_snapshot(spark, folder).collect()
    assert {r["report"] for r in bundle} >= {"latest_by_location", "alerts_both", "alerts_tr", "alerts_who"}
    for mode in ("both", "tr", "who"):
        close(report_rows(bundle, f"alerts_{mode}"), as_json_rows(ops.alerts(m, threshold=mode)))
    close(report_rows(bundle, "rank_dirtiest_7d"), as_json_rows(ops.rank_cities(m, "dirtiest", days=7)))
    assert len(report_rows(bundle, "latest_by_city")) == ops.latest_per_city(m).count()


def test_serving_snapshot_windowed_rankings(spark, folder):
    m = read_measurements(spark, folder)
    bundle = reports.serving_snapshot(spark, folder).collect()
    close(report_rows(bundle, "rank_cleanest_7d"), as_json_rows(ops.rank_cities(m, "cleanest", days=7)))
    close(report_rows(bundle, "rank_cleanest"), as_json_rows(ops.rank_cities(m, "cleanest")))
