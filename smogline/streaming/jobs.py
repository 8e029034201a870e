"""Streaming versions of the monitoring and ingest jobs.

Every job reads its table as a stream of Parquet files, keeps progress in
a checkpoint folder, and writes through a sink that is exactly-once on
restart:

- ingest and cleaning append to a file sink, whose commit log hides the
  files of a batch that did not finish;
- latest readings and the leaderboard keep their state in Spark's state
  store (one row per station or city) and publish the full current result
  after each batch as a version tagged with the batch id, so a replayed
  batch finds its version instead of writing a second one;
- alerts keep their own compact state of (city, timestamp) aggregates
  inside the trailing window, also versioned by batch id. Rows that can no
  longer enter the window (older than the newest time minus the window)
  are pruned, since the newest time only grows.

A late row, with an old timestamp, changes a result only if it ranks
first or falls inside the final window, exactly as in the batch jobs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from smogline import schemas
from smogline.functions import city_of
from smogline.operators import catalog, prepare
from smogline.operators.alerting import TR_LIMIT, VALUE_CAP, WHO_LIMIT
from smogline.sources import versioned

log = logging.getLogger(__name__)

VERSIONS_KEPT = 10  # results a running stream leaves for readers of earlier ones


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files as a stream with a declared schema.

    A single Parquet file is streamed from its folder with a file-name
    filter, as the file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if versioned.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def _epoch_tag(epoch_id: int) -> str:
    return f"batch{epoch_id:012d}"


def _desc_time_nulls_first(ts: Column) -> list[Column]:
    return [ts.isNotNull(), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - ts]


def _desc_value(v: Column) -> list[Column]:
    return [~F.isnan(v), -v]


def _asc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def _keyed_struct(keys: list[Column], payload: list[str]) -> Column:
    fields = [k.alias(f"k{i}") for i, k in enumerate(keys)]
    return F.struct(*fields, *[F.col(c).alias(c) for c in payload])


def latest_location_state(readings: DataFrame) -> DataFrame:
    """Streaming aggregate: per station, the reading that ranks first as in ``latest_per_location``.

    The ranking is encoded as a struct whose ``min`` is the first row, so
    the state is one row per station.
    """
    ts, v, name = F.col("timestamp"), F.col("value"), F.col("location_name")
    best = _keyed_struct(
        _desc_time_nulls_first(ts) + _desc_value(v) + _asc_nulls_last(name),
        ["location_name", "value", "timestamp"],
    )
    return (
        readings.where(v.isNotNull())
        .groupBy("location_id")
        .agg(F.min(best).alias("best"))
        .select(
            "location_id",
            city_of(F.col("best.location_name")).alias("city"),
            F.col("best.location_name").alias("location_name"),
            F.col("best.value").alias("value"),
            F.col("best.timestamp").alias("timestamp"),
        )
    )


def latest_city_state(readings: DataFrame) -> DataFrame:
    """Streaming aggregate: per city, the reading that ranks first as in ``latest_per_city``."""
    ts, v, name, loc = F.col("timestamp"), F.col("value"), F.col("location_name"), F.col("location_id")
    best = _keyed_struct(
        _desc_time_nulls_first(ts) + _asc_nulls_last(loc) + _desc_value(v) + _asc_nulls_last(name),
        ["location_id", "location_name", "value", "timestamp"],
    )
    return (
        readings.where(v.isNotNull())
        .groupBy(city_of().alias("city"))
        .agg(F.min(best).alias("best"))
        .select(
            "city",
            F.col("best.location_id").alias("location_id"),
            F.col("best.location_name").alias("location_name"),
            F.col("best.value").alias("value"),
            F.col("best.timestamp").alias("timestamp"),
        )
    )


def leaderboard_state(readings: DataFrame, level: float = TR_LIMIT) -> DataFrame:
    """Streaming aggregate: readings at or above ``level`` per city."""
    return (
        readings.where(F.col("value") >= F.lit(level))
        .groupBy(city_of().alias("city"))
        .agg(F.count(F.lit(1)).alias("exceed_count"))
    )


def top_cities(counts: DataFrame, limit: int = 10) -> DataFrame:
    return counts.orderBy(F.col("exceed_count").desc(), F.col("city").asc_nulls_last()).limit(limit)


def _publish_each_batch(result_dir: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that publishes each batch's full result, once per batch id."""
    published = []

    def publish_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        tag = _epoch_tag(epoch_id)
        if versioned.tagged_version(spark, result_dir, tag) is not None:
            return
        out = shape(batch) if shape is not None else batch
        published.append(versioned.publish(out, result_dir, tag=tag).path)
        versioned.keep_newest(spark, published, VERSIONS_KEPT)

    return publish_batch


def start_complete_result(
    state: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    shape: Callable[[DataFrame], DataFrame] | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, publishing the current result after each batch."""
    writer = (
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publish_each_batch(result_dir, shape))
    )
    return _trigger(writer, once).start()


def start_append(
    rows: DataFrame, table_dir: str, checkpoint_dir: str, once: bool = True
) -> StreamingQuery:
    """Append a stream's rows to a Parquet table through the exactly-once file sink."""
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
    )
    return _trigger(writer, once).start()


def daily_ingest_rows(day_rows: DataFrame, sensors: DataFrame, pollutant: str = "pm10") -> DataFrame:
    """Stream-static join: landed day rows to the (static) sensor catalogue."""
    return catalog.daily_measurements(day_rows, sensors, pollutant)


def clean_rows(export_rows: DataFrame, sensors: DataFrame) -> DataFrame:
    """Stream-static left join: export lines cleaned and named from the static catalogue."""
    return prepare.clean_measurements(export_rows, sensors)


# Streaming alerts -------------------------------------------------------

ALERT_STATE = StructType(
    [
        schemas.T.StructField("city", schemas.T.StringType()),
        schemas.T.StructField("timestamp", schemas.T.TimestampNTZType()),
        schemas.T.StructField("tr_count", schemas.T.LongType()),
        schemas.T.StructField("who_count", schemas.T.LongType()),
        schemas.T.StructField("worst", schemas.T.DoubleType()),
    ]
)
ANCHOR_STATE = StructType([schemas.T.StructField("anchor", schemas.T.TimestampNTZType())])


def _previous(spark: SparkSession, table_dir: str, epoch_id: int, schema: StructType) -> DataFrame | None:
    """The newest committed state of a batch before ``epoch_id``."""
    for path in versioned.newest_first(spark, table_dir):
        tag = path.rsplit("-", 1)[-1]
        if tag.startswith("batch") and int(tag[len("batch"):]) < epoch_id:
            return spark.read.schema(schema).parquet(path)
    return None


def alert_batch_function(
    state_dir: str,
    result_dir: str,
    days: int = 7,
    value_cap: float = VALUE_CAP,
    tr_limit: float = TR_LIMIT,
    who_limit: float = WHO_LIMIT,
):
    """The ``foreachBatch`` function of the streaming alerts."""
    published = []

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        tag = _epoch_tag(epoch_id)
        if versioned.tagged_version(spark, result_dir, tag) is not None:
            return
        published.extend(
            _process_alert_batch(batch, epoch_id, tag, state_dir, result_dir, days, value_cap, tr_limit, who_limit)
        )
        versioned.keep_newest(spark, published, 3 * VERSIONS_KEPT)  # anchor, window and alerts of each batch

    return process


def _process_alert_batch(batch, epoch_id, tag, state_dir, result_dir, days, value_cap, tr_limit, who_limit):
    spark = batch.sparkSession
    v, ts = F.col("value"), F.col("timestamp")
    valid = v.isNotNull() & (v < F.lit(value_cap))
    # 1. One pass over the batch: (city, time) aggregates of every timed row.
    # Kept in memory for the two uses below; it is no larger than the
    # batch's distinct (city, time) pairs.
    per_time = (
        batch.where(ts.isNotNull())
        .groupBy(city_of().alias("city"), "timestamp")
        .agg(
            F.count_if(valid).alias("n"),
            F.count_if(valid & (v >= F.lit(tr_limit))).alias("tr_count"),
            F.count_if(valid & (v >= F.lit(who_limit))).alias("who_count"),
            F.max(F.when(valid, v)).alias("worst"),
        )
        .persist()
    )
    try:
        return _merge_alert_state(spark, per_time, epoch_id, tag, state_dir, result_dir, days)
    finally:
        per_time.unpersist()


def _merge_alert_state(spark, per_time, epoch_id, tag, state_dir, result_dir, days):
    ts = F.col("timestamp")
    # The anchor: newest time over every row seen so far.
    prev_anchor = _previous(spark, f"{state_dir}/anchor", epoch_id, ANCHOR_STATE)
    anchors = per_time.agg(F.max(ts).alias("anchor"))
    if prev_anchor is not None:
        anchors = anchors.unionByName(prev_anchor)
    anchor_text = anchors.agg(F.max("anchor").cast("string").alias("a")).first()["a"]
    anchor = F.lit(anchor_text).cast("timestamp_ntz")
    anchor_v = versioned.publish(
        spark.createDataFrame([(anchor_text,)], "a string").select(
            F.col("a").cast("timestamp_ntz").alias("anchor")
        ),
        f"{state_dir}/anchor",
        tag=tag,
    )
    fresh = per_time.where(F.col("n") > 0).drop("n")
    # The window state: (city, time) aggregates merged and pruned to the window.
    prev_state = _previous(spark, f"{state_dir}/window", epoch_id, ALERT_STATE)
    merged = fresh if prev_state is None else fresh.unionByName(prev_state)
    state = (
        merged.where(ts >= anchor - F.make_dt_interval(days=F.lit(days)))
        .groupBy("city", "timestamp")
        .agg(
            F.sum("tr_count").alias("tr_count"),
            F.sum("who_count").alias("who_count"),
            F.max("worst").alias("worst"),
        )
    )
    state_v = versioned.publish(state, f"{state_dir}/window", tag=tag)
    # The alerts of the current window; their version marks the batch as done.
    window = spark.read.schema(ALERT_STATE).parquet(state_v.path)
    alerts = (
        window.groupBy("city")
        .agg(
            F.sum("tr_count").alias("tr_exceed_count"),
            F.sum("who_count").alias("who_exceed_count"),
            F.max("worst").alias("worst_value"),
            F.max("timestamp").alias("latest_exceed_ts"),
        )
        .where((F.col("tr_exceed_count") > 0) | (F.col("who_exceed_count") > 0))
        .withColumn("window_end", anchor)
        .withColumn("window_days", F.lit(days).cast("int"))
    )
    return [anchor_v.path, state_v.path, versioned.publish(alerts, result_dir, tag=tag).path]


def start_alerts(
    readings: DataFrame, state_dir: str, result_dir: str, checkpoint_dir: str, once: bool = True
) -> StreamingQuery:
    """Keep the seven-day city alerts current as readings arrive."""
    writer = (
        readings.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(alert_batch_function(state_dir, result_dir))
    )
    return _trigger(writer, once).start()
