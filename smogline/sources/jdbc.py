"""Load a DataFrame into a relational table over JDBC, replacing its content.

Rows go in batches of ``batchsize`` statements per round trip. Spark's JDBC
writer commits per partition, so a load is not one transaction: validate
the rows before calling this, and load into a staging table then rename
when readers must never see a partial load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LOAD_BATCH_ROWS = 5000  # rows per batched insert


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batchsize: int = LOAD_BATCH_ROWS,
    num_partitions: int | None = None,
) -> None:
    """Replace ``table``'s rows with ``df`` (truncate, keeping the table's DDL).

    ``num_partitions`` bounds the concurrent connections; credentials belong
    in ``properties`` (never in a column or a log line).
    """
    if num_partitions is not None:
        df = df.coalesce(num_partitions)
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batchsize))
        .jdbc(url, table, properties=dict(properties or {}))
    )
