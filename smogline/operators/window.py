"""The trailing-window anchor and the window filter.

Every trailing window ends at the newest timestamp in the whole fact table
(not at the current time), before any filter on value, and both ends are
inclusive, so seven days span eight daily readings.

Two ways to supply the anchor:

- ``end=None``: the anchor is a scalar subquery of the same DataFrame. The
  plan stays lazy, but the bound is not known when the scan is planned.
- ``end=anchor_of(m)``: the anchor is collected first (one scalar, one pass
  over the ``timestamp`` column). The bound is then a literal. Jobs use this
  form.

Spark does not push comparisons of wall-clock times into Parquet, only those
of dates. A fact table written by this library therefore holds the ``day`` of
each reading, and every filter on times is repeated on it: with a literal
bound, row groups outside the window are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TS = "timestamp"
DAY = "day"


@dataclass(frozen=True)
class Anchor:
    """A collected anchor: the newest timestamp as text, or None when the table has none."""

    text: str | None

    def column(self) -> Column:
        return F.lit(self.text).cast("timestamp_ntz")


def anchor_of(m: DataFrame) -> Anchor:
    """Collect the newest non-null timestamp of ``m`` (a single scalar).

    With a ``day`` column, only the newest day's readings are searched.
    """
    if DAY in m.columns:
        newest = m.agg(F.max(DAY).alias("newest")).first()["newest"]
        if newest is not None:
            m = m.where(on_days(m, F.lit(newest)))
    row = m.agg(F.max(TS).cast("string").alias("data_end")).first()
    return Anchor(row["data_end"])


def anchor_column(m: DataFrame, end: Anchor | datetime | str | None) -> Column:
    """The anchor as a column: a literal when known, else a scalar subquery of ``m``."""
    if end is None:
        return m.agg(F.max(TS)).scalar()
    if isinstance(end, Anchor):
        return end.column()
    return F.lit(str(end)).cast("timestamp_ntz")


def check_days(days: int, low: int = 1, high: int = 60) -> int:
    if not isinstance(days, int) or isinstance(days, bool) or not low <= days <= high:
        raise ValueError(f"days must be an integer in {low}..{high}, got {days!r}")
    return days


def window_start(anchor: Column, days: int) -> Column:
    return anchor - F.make_dt_interval(days=F.lit(days))


def in_window(anchor: Column, days: int) -> Column:
    """``anchor - days <= timestamp <= anchor``; NULL (false) without an anchor."""
    return F.col(TS).between(window_start(anchor, days), anchor)


def on_days(m: DataFrame, first: Column, last: Column | None = None) -> Column:
    """Whether a row's ``day`` lets it hold a time from ``first`` to ``last``.

    True for rows without a day and for tables without the column, so the
    times themselves must be compared as well.
    """
    if DAY not in m.columns:
        return F.lit(True)
    inside = F.col(DAY) >= F.to_date(first)
    if last is not None:
        inside = inside & (F.col(DAY) <= F.to_date(last))
    return F.col(DAY).isNull() | inside


def rows_in_window(m: DataFrame, anchor: Column, days: int) -> Column:
    """:func:`in_window`, repeated on the days of ``m`` for the scan."""
    return in_window(anchor, days) & on_days(m, window_start(anchor, days), anchor)


def data_end(m: DataFrame) -> DataFrame:
    """One row: the newest timestamp in the table, NULL when none has one."""
    return m.agg(F.max(TS).alias("data_end"))


def trailing_window(m: DataFrame, days: int = 7, end: Anchor | datetime | str | None = None) -> DataFrame:
    """The rows inside the trailing window; every row when there is no anchor."""
    days = check_days(days, 1, 3660)
    anchor = anchor_column(m, end)
    return m.where(anchor.isNull() | rows_in_window(m, anchor, days))
