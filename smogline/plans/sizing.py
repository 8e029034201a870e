"""Broadcast a join side only after checking its size.

Catalyst's size estimate for a derived table (after an explode and a join)
can be far off in either direction. A job that joins a large table to a
small derived one (the sensor catalogue) counts the small side first and
marks it for broadcast only under a row bound; beyond it, the join stays a
shuffle join, where adaptive execution splits a skewed key.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Sensor catalogue rows small enough to ship to every executor (about 100 bytes each).
CATALOGUE_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = CATALOGUE_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    rows = df.count()
    if rows <= max_rows:
        return F.broadcast(df)
    log.info("join side has %s rows (> %s): left to a shuffle join", rows, max_rows)
    return df
