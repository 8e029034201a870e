"""Where to resume the download of day pages that stopped before a sensor's last page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.operators.catalog import DEFAULT_POLLUTANT, OK


def unfinished_day_pages(requests: DataFrame, sensors: DataFrame, pollutant: str = DEFAULT_POLLUTANT) -> DataFrame:
    """Sensors of a pollutant whose pages were not read up to an empty one, with the page to resume from.

    ``requests`` is the log of page requests, ``sensors`` the sensor catalogue. A page is read once any
    request for it succeeded, whatever failed before or after. The download resumes at the first page that
    isn't read, even if later ones are; ``attempts`` and ``last_status`` tell what became of that
    page so far. A sensor that was never requested resumes at page 1.
    """
    wanted = sensors.where((F.col("parameter") == F.lit(pollutant)) & F.col("sensor_id").isNotNull()).select("sensor_id").distinct()
    read = F.col("status") == F.lit(OK)
    pages = requests.where("page >= 1").groupBy("sensor_id", "page").agg(
        F.count_if(read).alias("reads"),
        F.coalesce(F.max(F.when(read, F.col("results"))), F.lit(0)).alias("results"),
        F.count(F.lit(1)).alias("tries"),
        F.max(F.struct("fetched_at", "status")).getField("status").alias("status"),
    )
    # The first pages are read without a gap as long as a page's number is the count of pages read up to it.
    in_order = pages.withColumn("gapless", F.expr("reads > 0 AND page = count_if(reads > 0) OVER (PARTITION BY sensor_id ORDER BY page)"))
    resumed = in_order.withColumn("resume_page", F.expr("1 + count_if(gapless) OVER (PARTITION BY sensor_id)"))
    at_resume = F.col("page") == F.col("resume_page")
    progress = resumed.groupBy("sensor_id").agg(
        F.max("resume_page").alias("resume_page"),
        F.coalesce(F.bool_or(F.col("gapless") & (F.col("results") == 0)), F.lit(False)).alias("finished"),
        F.max(F.when(at_resume, F.col("tries"))).alias("attempts"),
        F.max(F.when(at_resume, F.col("status"))).alias("last_status"),
    )
    return wanted.join(progress, "sensor_id", "left").where("finished IS NULL OR NOT finished").select(
        "sensor_id",
        F.coalesce("resume_page", F.lit(1)).cast("int").alias("resume_page"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_status",
    )


UNFINISHED_DAY_PAGES_SQL = """
WITH RECURSIVE sensors AS (
  SELECT location_id, unnest(sensors) AS sensor FROM station_details WHERE status = 200
),
wanted AS (
  SELECT DISTINCT s.sensor.id AS sensor_id
  FROM sensors s SEMI JOIN (SELECT * FROM station_pages WHERE coordinates IS NOT NULL) p ON p.location_id = s.location_id
  WHERE s.sensor.parameter.name = 'pm10' AND s.sensor.id IS NOT NULL
),
pages AS (
  SELECT sensor_id, page, max(results) AS results FROM day_requests WHERE status = 200 GROUP BY ALL
),
walk AS (
  SELECT sensor_id, 1 AS page, false AS finished FROM wanted
  UNION ALL
  SELECT w.sensor_id, w.page + 1, w.finished OR p.results = 0
  FROM walk w JOIN pages p ON p.sensor_id = w.sensor_id AND p.page = w.page
),
stops AS (SELECT sensor_id, max(page) AS page, bool_or(finished) AS finished FROM walk GROUP BY sensor_id)
SELECT s.sensor_id, s.page AS resume_page, count(r.sensor_id) AS attempts,
       max_by(r.status, (r.fetched_at, r.status)) AS last_status
FROM stops s LEFT JOIN day_requests r ON r.sensor_id = s.sensor_id AND r.page = s.page
WHERE NOT s.finished
GROUP BY ALL
"""
