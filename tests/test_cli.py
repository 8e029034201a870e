"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

import os

import pytest

from smogline.__main__ import jobs, main


def test_every_job_takes_a_tables_folder():
    names = set(jobs())
    assert {"alerts", "latest_per_city", "ingest_to_table", "serving_snapshot", "streaming_alerts"} <= names
    assert "refresh_table" not in names  # takes rows, not a tables folder


def test_list(capsys):
    assert main(["--list"]) == 0
    assert "alerts" in capsys.readouterr().out


def test_run_and_write(spark, tables_dirs, tmp_path):
    out = str(tmp_path / "alerts")
    assert main(["alerts", tables_dirs["sf0.001"], "--out", out, "--format", "json"]) == 0
    assert any(f.endswith(".json") for f in os.listdir(out))
    assert spark.read.json(out).count() >= 0


def test_settings_reach_the_job(spark, tables_dirs, tmp_path):
    out = str(tmp_path / "ranking")
    settings = ["--set", "limit=3", "--set", "days=30", "--set", "min_samples=1", "--set", "value_cap=500"]
    assert main(["rank_dirtiest_windowed", tables_dirs["sf0.001"], "--out", out, *settings]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 3 and all(r["window_days"] == 30 and r["max_pm10"] < 500 for r in rows)


def test_unknown_setting_is_refused(tables_dirs):
    with pytest.raises(SystemExit):
        main(["data_end", tables_dirs["sf0.001"], "--set", "days=3"])


def test_workers_find_the_package_in_the_files_of_the_job(spark):
    """The package that workers get is complete and is added once a session."""
    import zipfile

    from pyspark import SparkFiles

    from smogline.session import ship_package_to_workers

    ship_package_to_workers(spark)
    ship_package_to_workers(spark)
    sent = [name for name in spark.sparkContext._python_includes if name.startswith("smogline-package-")]
    assert len(sent) == 1
    names = zipfile.ZipFile(SparkFiles.get(sent[0])).namelist()
    assert "smogline/session.py" in names and "smogline/operators/quality.py" in names
