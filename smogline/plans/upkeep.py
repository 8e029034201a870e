"""Keeping a loaded fact table current: merging landed readings, telling what changed, compacting files.

A merge rewrites only the files that hold a changed reading. All other files stay as they are and belong
to the new version too, so its cost follows what has landed, not the size of the table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline import operators as ops
from smogline import schemas
from smogline.operators import catalog, merge, prepare
from smogline.operators.window import on_days
from smogline.plans import storage
from smogline.plans.sizing import broadcast_if_small
from smogline.session import output_dir, run_key
from smogline.sources import versioned
from smogline.sources.tables import read_sensor_days, read_station_details, read_station_pages

log = logging.getLogger(__name__)

FILE_BYTES = 256 << 20  # size that compaction aims at
FILE_ROWS = 8 << 20  # at most: a task sorts the rows of a file in about 1 GB of memory
SENT_READINGS = 1_000_000  # landed ones that may be sent to every task, in some 60 MB


@dataclass
class Merged:
    """A finished merge: the table's version, and how many readings it changed and added."""

    version: str
    changed: int
    added: int


def _met(rows: DataFrame, spans: DataFrame, wanted: bool = True) -> DataFrame:
    """The rows between their sensor's ``first`` and ``last`` landed time, or all others."""
    inside = F.coalesce(F.col("timestamp").between(F.col("first"), F.col("last")), F.lit(False))
    return rows.join(spans, "sensor_id", "left").where(inside if wanted else ~inside).select(rows.columns)


def _news(landed: DataFrame) -> DataFrame:
    """The landed values as a join side that is sent or hashed, so that the many stored rows needn't be sorted to meet them."""
    news = landed.select(*merge.KEYS, F.col("value").alias("landed_value"))
    sent = broadcast_if_small(news, SENT_READINGS)
    return news.hint("shuffle_hash") if sent is news else sent


def merge_readings(spark: SparkSession, table_dir: str, readings: DataFrame, tag: str | None = None) -> Merged:
    """Give known readings their newly landed value and add the new ones, as one new version.

    ``readings`` has the five fact columns, once per sensor and time. Every stored row of that sensor and time
    takes the value, repeated ones too, and nothing else in it changes. New readings get ids above the highest
    one. If nothing differs, no version is written. A stopped merge leaves the table as it was.

    Only rows between a sensor's first and last landed time are joined with the landed ones. The others can't
    change, so those of a rewritten file are copied as they lie.
    """
    base = storage.existing_version(spark, table_dir)
    landed = versioned.publish(readings.select(prepare.FACT_COLUMNS), output_dir(spark, "merge", "landed"))
    landed = landed.read(spark, schemas.CONFORMED)
    first, last = landed.agg(F.min("timestamp").cast("string"), F.max("timestamp").cast("string")).first()
    spans = broadcast_if_small(landed.groupBy("sensor_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    stored = versioned.read_version(spark, base, schemas.DATED_MEASUREMENTS)
    near = stored.where(on_days(stored, F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
    news = _news(landed)
    differs = ~F.col("value").eqNullSafe(F.col("landed_value"))

    touched = (
        _met(near.select(*merge.KEYS, "value", versioned.file_key("_metadata.file_path").alias("file")), spans)
        .join(news, merge.KEYS).where(differs).groupBy("file").count().collect()  # one row a file
    )
    files = [f"{table_dir.rstrip('/')}/{row['file']}" for row in touched]
    changed = sum(row["count"] for row in touched)
    added = versioned.publish(
        landed.join(_met(near.select(merge.KEYS), spans), merge.KEYS, "left_anti"), output_dir(spark, "merge", "added")
    )
    count = int(added.metrics["rows"])
    if not changed and not count:
        log.info("merge: nothing differs from %s", base)
        return Merged(base, 0, 0)
    new_rows = storage.with_surrogate_ids(
        added.read(spark, schemas.CONFORMED).sortWithinPartitions("timestamp"), offset=storage.highest_id(stored)
    )
    if files:
        stored_rows = spark.read.schema(schemas.DATED_MEASUREMENTS).parquet(*files)
        old_rows = _met(stored_rows, spans).join(news, merge.KEYS, "left")
        value = F.when(F.col("landed_value").isNotNull(), F.col("landed_value")).otherwise(F.col("value"))
        old_rows = old_rows.withColumn("value", value).select(new_rows.columns).sortWithinPartitions("timestamp")
        new_rows = old_rows.union(new_rows).union(_met(stored_rows, spans, wanted=False).select(new_rows.columns))
    published = versioned.publish(new_rows, table_dir, tag=tag, extends=base, replaces=files)
    log.info("merge: %s readings changed in %s files, %s added, now at %s", changed, len(files), count, published.path)
    return Merged(published.path, changed, count)


def landed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings of landed day pages, ready to merge."""
    sensors = catalog.sensor_catalog(read_station_pages(spark, tables_dir), read_station_details(spark, tables_dir))
    return merge.landed_readings(read_sensor_days(spark, tables_dir), sensors)


def merge_day_pages(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge landed day pages into the loaded fact table (or the one at ``table_dir``) and return it."""
    merged = merge_readings(spark, table_dir or storage.fact_table_dir(spark), landed_readings(spark, tables_dir))
    return versioned.read_version(spark, merged.version, schemas.MEASUREMENTS)


def daily_update(spark: SparkSession, tables_dir: str, table_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Merge landed day pages and tell which city alerts began, continue or ended through it.

    ``run_id`` stands for the landed files as they are now unless it is given. A rerun of an unfinished
    run finds the version that it had merged and compares it with the one before, so it gives the same rows.
    """
    table_dir = table_dir or storage.fact_table_dir(spark)
    landed = [f"{tables_dir}/{name}.parquet" for name in ("station_pages", "station_details", "sensor_days")]
    run_id = run_id or run_key(tables_dir, *versioned.file_states(spark, landed))
    done = versioned.tagged_version(spark, table_dir, run_id)
    if done is None:
        before = storage.existing_version(spark, table_dir)
        done = merge_readings(spark, table_dir, landed_readings(spark, tables_dir), tag=run_id).version
    else:
        before = next((v for v in versioned.newest_first(spark, table_dir) if v < done), done)
    old, new = (versioned.read_version(spark, version, schemas.DATED_MEASUREMENTS) for version in (before, done))
    return merge.alert_changes(ops.alerts(old, end=ops.anchor_of(old)), ops.alerts(new, end=ops.anchor_of(new)))


def compact_table(spark: SparkSession, table_dir: str, file_bytes: int = FILE_BYTES, file_rows: int = FILE_ROWS) -> str:
    """Store the rows of a table's small files in few large ones, in order of time; returns the current version.

    Files of at least half of ``file_bytes`` stay. New ones hold about ``file_rows`` rows at most, however well
    these compress, so that the memory of a task doesn't depend on it. Readers of earlier versions aren't disturbed, and rows
    appended meanwhile belong to the new version too. With nothing to gain no version is written. Once
    no reader needs the old files, :func:`smogline.sources.versioned.remove_unused` removes them.
    """
    base = storage.existing_version(spark, table_dir)
    files = versioned.data_files(spark, base)
    small = {path: size for path, size in files.items() if size < file_bytes / 2}
    wanted = -(-sum(small.values()) // file_bytes)
    if wanted < len(small):
        wanted = max(wanted, -(-spark.read.parquet(*small).count() // file_rows))
    if wanted >= len(small):
        log.info("compaction: the %s files of %s stay", len(files), base)
        return base
    rows = spark.read.schema(schemas.DATED_MEASUREMENTS).parquet(*small)
    rows = rows.repartitionByRange(wanted, "timestamp").sortWithinPartitions("timestamp")
    version = versioned.publish(rows, table_dir, extends=base, replaces=small, same_rows=True).path
    log.info("compaction: %s files before, %s after, now at %s", len(files), len(versioned.data_files(spark, version)), version)
    return version
