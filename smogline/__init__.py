"""smogline: air-quality monitoring on Spark.

The library turns landed station listings, station detail responses and
sensor day pages into a clean fact table of local-time readings, and
answers the monitoring questions asked of it: the latest reading per
station or city, cities over the national (TR) or WHO limit in a trailing
window, the most and least polluted cities, exceedance counts and yearly
trends.

Layout:

- ``functions``: column expressions shared by every job (city derivation,
  PostgreSQL-style rounding, UTC text to local wall-clock time, id parsing).
- ``sources``: declared-schema readers, CSV/JSON/JDBC writers, versioned
  table publishing and the distributed API fetcher.
- ``operators``: DataFrame-to-DataFrame functions, one per question.
- ``plans``: jobs over a folder of tables: ``job(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the live jobs.

Run a job from the command line with ``python -m smogline JOB TABLES_DIR``
(``--list`` shows them all).
"""

__version__ = "0.2.0"
