"""Intermediate tables in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from smogline.session import output_dir, ship_package_to_workers
from smogline.sources.versioned import keep_newest

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_tables: ContextVar[list[str] | None] = ContextVar("tables", default=None)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared folder, and read from there.

    The shuffle files of the write are removed with its end, since nothing reads them again.
    """
    ship_package_to_workers()
    spark = df.sparkSession
    path = output_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)
    if (tables := _tables.get()) is not None:
        tables.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def only_last_stays(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Of the tables saved inside, all but the last are removed at the end, or when the yielded function is called."""
    tables: list[str] = []
    outer = _tables.get()
    token = _tables.set(tables)
    try:
        yield lambda: keep_newest(spark, tables, 1)
    finally:
        _tables.reset(token)
        keep_newest(spark, tables, 1)
        if outer is not None:
            outer.extend(tables)
