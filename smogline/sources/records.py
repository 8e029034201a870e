"""Reading large CSV files in many tasks, also when quoted fields hold line breaks.

A line break ends a record only outside quotes, and whether a piece of a file begins inside quotes depends on
all text before it. So the quotes of each piece are counted first; adding them up over a file's pieces
tells where each one begins. Then every piece is cut into records on its own, and the few records that
cross from one piece to the next are put together.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.session import ship_package_to_workers

_WHOLE, _END, _START, _MIDDLE = range(4)  # a record, or a part of one that crosses pieces
_PARTS = "file string, start bigint, part int, first boolean, record string"


def _cut(inside: set[tuple[str, int]]):
    """Lines in order to records; ``inside`` names the pieces of files that begin within quotes."""
    names = [field.split(" ")[0] for field in _PARTS.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, held, continued, first = None, [], False, False

        def rows(found: list[tuple[int, bool, str]]) -> pa.RecordBatch:
            part, firsts, records = zip(*found, strict=True)
            count, (file, start) = len(found), piece
            columns = [pa.array([file] * count), pa.array([start] * count, pa.int64()), pa.array(part, pa.int32()), pa.array(firsts), pa.array(records, pa.string())]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            files, starts, values = batch.columns
            runs = pc.run_end_encode(pc.binary_join_element_wise(files.cast(pa.string()), starts.cast(pa.string()), "\n"))
            begin = 0
            for end in runs.run_ends.to_pylist():
                own = (files[begin].as_py(), starts[begin].as_py())
                if own != piece:
                    if held:
                        yield rows([(_MIDDLE if continued else _START, first, "\n".join(held))])
                    piece, held, continued, first = own, [], own in inside, own[1] == 0
                lines = values.slice(begin, end - begin)
                begin = end
                odd = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) % 2
                open_after = odd != (bool(held) or continued)
                if not held and not continued and not first and not open_after.any():
                    count = len(lines)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([own[0]] * count), pa.array([own[1]] * count, pa.int64()), pa.array(np.zeros(count, np.int32)), pa.array(np.zeros(count, bool)), lines.cast(pa.string())], names
                    )
                    continue
                found = []
                for line, still_open in zip(lines.to_pylist(), open_after.tolist(), strict=True):
                    held.append(line)
                    if not still_open:
                        found.append((_END if continued else _WHOLE, first, "\n".join(held)))
                        held, continued, first = [], False, False
                if found:
                    yield rows(found)
        if held:
            yield rows([(_MIDDLE if continued else _START, first, "\n".join(held))])

    return cut


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as ``record`` text; ``first`` marks the first one of each file.

    Every task reads a piece of a file. A compressed file is one piece.
    """
    ship_package_to_workers(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    odd = lines.groupBy("file", "start").agg((F.sum(F.regexp_count("value", F.lit('"'))) % 2).alias("odd"))
    before = "sum(odd) OVER (PARTITION BY file ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) % 2 = 1"
    inside = odd.withColumn("inside", F.expr(before)).where("inside").select("file", "start")
    crossed = {tuple(row) for row in inside.collect()}  # at most one row a piece, fewer than the tasks of the scan
    parts = lines.mapInArrow(_cut(crossed), _PARTS)
    whole = parts.where(f"part = {_WHOLE}").select("first", "record")
    if not crossed:  # then only an unclosed quote at the end of a file can leave a part
        return whole.union(parts.where(f"part != {_WHOLE}").select("first", "record")) if odd.where("odd = 1").limit(1).count() else whole
    in_order = f"sum(CAST(part = {_START} AS INT)) OVER (PARTITION BY file ORDER BY start, part)"
    joined = parts.where(f"part != {_WHOLE}").withColumn("number", F.expr(in_order)).groupBy("file", "number").agg(
        F.bool_or("first").alias("first"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "part", "record"))), lambda r: r.record), "\n").alias("record"),
    )
    return whole.union(joined.select("first", "record"))


def header_of(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """The first line and its column names; an error without any text."""
    line = spark.read.option("lineSep", "\n").text(path).first()
    if line is None:
        raise ValueError(f"no header in {path}")
    header = line.value.removeprefix("\ufeff").removesuffix("\r")
    return header, next(csv.reader([header]), [])
