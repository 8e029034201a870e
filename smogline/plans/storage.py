"""Loading and exporting the fact table.

The fact table lives under the shared folder as a versioned Parquet table
(see :mod:`smogline.sources.versioned`): a refresh writes a new version and
switches to it only after the rows pass their checks, so a failed load
leaves the previous table in place. Surrogate ids come from
``monotonically_increasing_id``: unique and increasing within a load,
computed inside each task without a shuffle, but not dense.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline import schemas
from smogline.operators import catalog, latest, prepare, quality
from smogline.plans import ingest
from smogline.plans.sizing import broadcast_if_small
from smogline.session import output_dir, run_key
from smogline.sources import files, jdbc, versioned
from smogline.sources.tables import (
    read_daily_export,
    read_measurements,
    read_sensor_days,
    read_station_details,
    read_station_pages,
)

log = logging.getLogger(__name__)



def fact_table_dir(spark: SparkSession) -> str:
    """Where the loaded fact table's versions live."""
    return output_dir(spark, "tables", "measurements")


def fact_table(spark: SparkSession) -> DataFrame:
    """The loaded fact table with the ``day`` of each reading, on which window and year operators skip row groups."""
    return versioned.read_current(spark, fact_table_dir(spark), schemas.DATED_MEASUREMENTS)


def validate_fact_version(stats: dict) -> None:
    if stats.get("incomplete"):
        raise ValueError(f"{stats['incomplete']} rows lack a required column")
    if stats.get("bad_ids"):
        raise ValueError(f"{stats['bad_ids']} rows have a missing or non-positive id")


def fact_version_metrics():
    return [
        F.count_if(prepare.incomplete()).alias("incomplete"),
        F.count_if(F.col("id").isNull() | (F.col("id") <= 0)).alias("bad_ids"),
    ]


def with_surrogate_ids(rows: DataFrame, offset: int = 0) -> DataFrame:
    """Add ``id`` (unique, positive and greater than ``offset``) and ``day``, in the fact table's column order."""
    prepare.require_columns(rows, prepare.FACT_COLUMNS)
    ids = F.monotonically_increasing_id() + F.lit(offset + 1)
    return rows.select(ids.alias("id"), *prepare.FACT_COLUMNS, F.to_date("timestamp").alias("day"))


def cluster_by_time(rows: DataFrame) -> DataFrame:
    """Range-partition by ``timestamp`` and sort each partition by it.

    Every file of the written table then covers a narrow range of days, so that
    window and year queries skip the others.
    Range bounds come from a sample, which keeps partitions balanced even
    when one station reports far more often than the others.
    """
    return rows.repartitionByRange("timestamp").sortWithinPartitions("timestamp")


def refresh_table(
    rows: DataFrame, table_dir: str, tag: str | None = None, clustered: bool = True
) -> versioned.Published:
    """Replace the fact table with ``rows`` (the five conformed columns), assigning ids.

    The required columns are checked before anything is written; the new
    version is committed only when no row lacks a column or an id. With
    ``clustered`` the table is written in time order (see :func:`cluster_by_time`).
    """
    prepare.require_columns(rows, prepare.FACT_COLUMNS)
    conformed = prepare.conform_measurements(rows)
    if clustered:
        conformed = cluster_by_time(conformed)
    loaded = with_surrogate_ids(conformed)
    published = versioned.publish(
        loaded, table_dir, metrics=fact_version_metrics(), validate=validate_fact_version, tag=tag
    )
    log.info("fact table refreshed: %s rows loaded into %s", published.metrics["rows"], published.path)
    return published


def refresh_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the fact table with the conformed export rows and return it.

    The rows are written once before they are put in order of time, since that
    reads its input twice.
    """
    conformed, _ = ingest.conformed_frame(spark, tables_dir)
    staged = versioned.publish(conformed, output_dir(spark, "tables", "conformed")).read(spark, conformed.schema)
    published = refresh_table(staged, fact_table_dir(spark))
    return published.read(spark, schemas.MEASUREMENTS)


def load_csv(spark: SparkSession, csv_dir: str, table_dir: str | None = None) -> DataFrame:
    """Replace the fact table with the complete rows of a clean CSV and return it.

    Files and required columns are checked first, and unreadable text fails the load; either way the old
    table stays. Rows that lack a field are skipped and counted.
    """
    rows = prepare.loadable(files.read_csv_text(spark, csv_dir))
    audit = Observation("csv-load")
    observed = rows.observe(audit, F.count_if(prepare.incomplete()).alias("skipped"))
    staged = versioned.publish(observed.where(~prepare.incomplete()), output_dir(spark, "tables", "loaded_csv"))
    published = refresh_table(staged.read(spark, schemas.CONFORMED), table_dir or fact_table_dir(spark))
    log.info("csv load: %s rows loaded, %s skipped", published.metrics["rows"], dict(audit.get)["skipped"])
    return published.read(spark, schemas.MEASUREMENTS)


def rejected_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the export lines that can't be loaded, each with its reason, and return them."""
    lines = prepare.rejected_lines(read_daily_export(spark, tables_dir), ingest.sized_sensor_catalog(spark, tables_dir))
    counts = [F.count_if(F.col("reason") == reason).alias(reason.replace(" ", "_")) for reason in prepare.REASONS]
    published = versioned.publish(lines, output_dir(spark, "tables", "rejected_lines"), metrics=counts)
    log.info("rejected export lines: %s", published.metrics)
    return published.read(spark, lines.schema)


def repair_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the fact table with every station under its current listed name; logs the rows changed."""
    m = read_measurements(spark, tables_dir).withColumn("old_name", F.col("location_name"))
    repaired = catalog.with_current_names(m, read_station_pages(spark, tables_dir))
    changed = F.count_if(~F.col("location_name").eqNullSafe(F.col("old_name"))).alias("changed")
    audit = Observation("names")
    published = versioned.publish(
        repaired.observe(audit, changed).drop("old_name"), output_dir(spark, "tables", "measurements_renamed")
    )
    log.info("station names: %s of %s rows changed", dict(audit.get)["changed"], published.metrics["rows"])
    return published.read(spark, schemas.MEASUREMENTS)


def existing_version(spark: SparkSession, table_dir: str) -> str:
    """The current version of a fact table; an error if there is none."""
    current = versioned.current_version(spark, table_dir)
    if current is None:
        raise FileNotFoundError(f"no fact table under {table_dir}; refresh it first")
    return current


def highest_id(m: DataFrame) -> int:
    """The greatest id in use, 0 for an empty table."""
    return int(m.agg(F.max("id").alias("top")).first()["top"] or 0)


def append_to_table(spark: SparkSession, table_dir: str, rows: DataFrame) -> int:
    """Append conformed rows to the current fact-table version with ids above its maximum.

    The rows are written to a folder of their own and become visible together,
    as a new version that extends the current one; a stopped append leaves the
    table as it was. Nothing is de-duplicated against the existing rows.
    Returns the number of rows appended.
    """
    current = existing_version(spark, table_dir)
    prepare.require_columns(rows, prepare.FACT_COLUMNS)
    top = highest_id(versioned.read_version(spark, current, schemas.MEASUREMENTS))
    new_rows = with_surrogate_ids(prepare.conform_measurements(rows), offset=top)
    published = versioned.publish(
        new_rows, table_dir, metrics=fact_version_metrics(), validate=validate_fact_version, extends=current
    )
    count = int(published.metrics["rows"])
    log.info("appended %s rows to %s as %s (ids above %s)", count, current, published.path, top)
    return count


def export_clean_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned rows as a CSV folder with a header and return them read back by name."""
    clean = ingest.clean_frame(spark, tables_dir)
    target = f"{output_dir(spark, 'exports', 'clean_csv')}/{versioned.new_version_name()}"
    files.write_csv(clean, target)
    return files.read_csv_typed(spark, target, schemas.CLEAN)


# The service's latest-reading record.
LATEST_RECORD = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)


def export_results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the latest reading per station as JSON records and return them read back."""
    records = latest.latest_per_location(read_measurements(spark, tables_dir))
    records = records.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LATEST_RECORD.fields])
    return files.publish_json(records, output_dir(spark, "exports", "latest_json"))


def dedupe_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the fact table without repeated loads; logs the rows removed."""
    m = read_measurements(spark, tables_dir)
    published = versioned.publish(quality.dedupe_measurements(m), output_dir(spark, "tables", "measurements_deduped"))
    kept_rows = published.metrics["rows"]
    removed = m.count() - kept_rows  # answered from the files' footers
    log.info("dedupe: %s rows removed, %s kept", removed, kept_rows)
    return published.read(spark, schemas.MEASUREMENTS)


QUARANTINE_STATUS = "status"


def quarantine_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the fact table into usable and quarantined rows in one pass.

    Both tables come from one write partitioned by ``status``: the usable
    table is the ``status=usable`` folder, the quarantine table (with its
    reason) the ``status=quarantined`` folder. Returns every id with its
    reason (NULL when usable).
    """
    m = read_measurements(spark, tables_dir)
    reason = quality.quarantine_reason()
    labelled = m.select(
        *m.columns,
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("usable")).otherwise(F.lit("quarantined")).alias(QUARANTINE_STATUS),
    )
    published = versioned.publish(
        labelled, output_dir(spark, "tables", "measurements_split"), partition_by=[QUARANTINE_STATUS]
    )
    log.info("quarantine split written to %s", published.path)
    split = T.StructType([*schemas.MEASUREMENTS.fields, T.StructField("reason", T.StringType())])
    return spark.read.schema(split).parquet(published.path).select("id", "reason")


def usable_rows(spark: SparkSession, split_version: str) -> DataFrame:
    """The usable table of a quarantine split (fact columns only)."""
    return spark.read.schema(schemas.MEASUREMENTS).parquet(f"{split_version}/{QUARANTINE_STATUS}=usable")


def quarantined_rows(spark: SparkSession, split_version: str) -> DataFrame:
    """The quarantine table of a split: fact columns plus the reason."""
    schema = T.StructType([*schemas.MEASUREMENTS.fields, T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(f"{split_version}/{QUARANTINE_STATUS}=quarantined")


def ingest_to_table(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Run the whole ingest, from landed pages to a replaced fact table, restartably.

    Stages (stations, sensors, daily, clean) are published under
    ``ingest/<run_id>/``; a rerun with the same ``run_id`` reads back the
    stages a stopped run finished and rebuilds only the rest. By default the
    run id stands for the landed files as they are now, so a call after new
    pages have landed ingests them. The returned rows are always the current
    fact table: if another load has replaced it since, it is written again.
    """
    landed = [f"{tables_dir}/{name}.parquet" for name in ("station_pages", "station_details", "sensor_days")]
    run_id = run_id or run_key(tables_dir, *versioned.file_states(spark, landed))
    stage_root = output_dir(spark, "ingest", run_id)
    pages = read_station_pages(spark, tables_dir)
    details = read_station_details(spark, tables_dir)

    stations = versioned.publish_once(spark, lambda: catalog.station_catalog(pages), f"{stage_root}/stations")
    sensors_v = versioned.publish_once(
        spark, lambda: catalog.sensor_catalog(pages, details), f"{stage_root}/sensors"
    )
    sensors = broadcast_if_small(spark.read.parquet(sensors_v.path))
    daily_v = versioned.publish_once(
        spark,
        lambda: catalog.daily_measurements(read_sensor_days(spark, tables_dir), sensors),
        f"{stage_root}/daily",
    )
    daily = spark.read.parquet(daily_v.path)
    clean_v = versioned.publish_once(
        spark,
        lambda: prepare.clean_daily(
            daily.select("sensor_id", "location_id", "date_utc", "value"), sensors
        ),
        f"{stage_root}/clean",
    )
    log.info("ingest %s stages: stations %s, sensors %s, daily %s, clean %s",
             run_id, stations.path, sensors_v.path, daily_v.path, clean_v.path)

    table_dir = fact_table_dir(spark)
    done = versioned.tagged_version(spark, table_dir, run_id)
    if done is None or done != versioned.current_version(spark, table_dir):
        clean = spark.read.schema(schemas.CLEAN).parquet(clean_v.path)
        done = refresh_table(clean, table_dir, tag=run_id).path
    return versioned.read_version(spark, done, schemas.MEASUREMENTS)


def load_to_database(
    spark: SparkSession,
    tables_dir: str,
    url: str,
    table: str = "pollution_data",
    properties: dict[str, str] | None = None,
) -> int:
    """Load the conformed rows, with ids, into a relational table in batches of 5,000 rows.

    The rows are validated (the conform step drops incomplete ones) before
    the table is touched. Returns the number of rows loaded.
    """
    conformed, _ = ingest.conformed_frame(spark, tables_dir)
    rows = with_surrogate_ids(conformed).drop("day")
    loaded = Observation("jdbc-load")
    jdbc.write_table(rows.observe(loaded, F.count(F.lit(1)).alias("rows")), url, table, properties)
    return int(loaded.get["rows"])
