"""Removing passages that occur more than once in a corpus, byte for byte.

Only text that may repeat is sorted. Every window of ``SPAN`` bytes is filed under the
smallest hash of the shorter strings in it, so equal windows always meet, and windows filed
together that overlap form one segment. Segments alone under their hash can't repeat, and
equal segments repeat as a whole. Of the rest, each different segment goes once to a
shard, whose suffixes are sorted by induction; neighbours with a common prefix of
``SPAN`` bytes are the repeats. Shards are cut by size, and Spark's shuffle keeps on disk what
doesn't fit in memory. A passage common to very many documents puts more segments under one
hash than a shard can hold; their windows are counted one by one instead, over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.storage import saved
from smogline.llm.suffixes import suffix_order
from smogline.llm.words import SpanHashes, portions, text_bytes

SPAN, INNER = 400, 256
SHARD_BYTES = 4_000_000
_PLACES = 20  # bits for a place in a stretch of text
_STRETCH = 1 << 19


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    n = len(values)
    blocks = np.full((-(-n // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[:n] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def segments(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """A text's segments: the hash each is filed under, a hash of its bytes, its start and its size."""
    mask = np.uint64((1 << _PLACES) - 1)
    for at in range(0, len(data) - SPAN + 1, _STRETCH):
        part = data[at : at + _STRETCH + SPAN - 1]
        hashes = SpanHashes(part, fold_case=False)
        inner = hashes.windows(INNER)
        place = _least((inner & ~mask) | np.arange(len(inner), dtype=np.uint64), SPAN - INNER + 1) & mask
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        size = np.diff(np.append(first, len(place))) + SPAN - 1
        yield inner[place[first].astype(np.int64)], hashes.of(first, first + size), first + at, size


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        found, rows = [], []
        for k, data in enumerate(text_bytes(batch.column(2))):
            for part in segments(data) if len(data) >= SPAN else ():
                found.append(part)
                rows.append(np.full(len(part[0]), k))
        if found:
            key, content, start, size = (np.concatenate(c) for c in zip(*found, strict=True))
            rows = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))],
                ["doc", "mark", "key", "content", "start", "size"],
            )


def repeated_starts(text: np.ndarray, usable: np.ndarray) -> np.ndarray:
    """Those ``usable`` starts of a buffer whose next ``SPAN`` bytes also begin at another usable start."""
    order = suffix_order(text, SPAN)
    order = order[usable[order]]
    padded = np.append(text, np.zeros(8, np.uint8))
    eight = np.zeros(len(text), np.uint64)
    for k in range(8):
        eight |= padded[k : k + len(text)].astype(np.uint64) << np.uint64(8 * k)
    same = np.arange(len(order) - 1)
    for k in range(0, SPAN, 8):  # the common prefix of neighbours, eight bytes at a time
        same = same[eight[order[same] + k] == eight[order[same + 1] + k]]
    out = np.zeros(len(order), bool)
    out[same] = out[same + 1] = True
    return order[out]


def _covered(shard: pd.DataFrame) -> pd.DataFrame:
    size = shard["size"].to_numpy(np.int64)
    begins = np.concatenate(([0], np.cumsum(size + 1)))[:-1]
    text = np.frombuffer(b"\0".join(shard["bytes"]) + b"\0", np.uint8)
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, begins + size - SPAN + 1, -1)
    starts = repeated_starts(text, np.cumsum(change[:-1]) > 0)
    change[:] = 0
    np.add.at(change, starts, 1)
    np.add.at(change, starts + SPAN, -1)
    inside = np.concatenate(([False], np.cumsum(change[:-1]) > 0))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[0::2], edges[1::2]
    segment = np.searchsorted(begins, first, "right") - 1
    offset = shard["start"].to_numpy(np.int64)[segment] - begins[segment]
    out = pd.DataFrame({"doc": shard["doc"].to_numpy()[segment], "mark": shard["mark"].to_numpy()[segment], "first": first + offset, "last": last + offset})
    return out[shard["alone"].to_numpy()[segment]]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the segments: a hash of its bytes and where it starts in its text."""
    for batch in portions(batches):
        data = np.frombuffer(b"\0".join(batch.column("bytes").to_pylist()) + b"\0", np.uint8)
        size, start = (batch.column(name).to_numpy().astype(np.int64) for name in ("size", "start"))
        begins = np.concatenate(([0], np.cumsum(size + 1)))[:-1]
        number = size - SPAN + 1
        rows = np.repeat(np.arange(len(size)), number)
        offset = np.arange(len(rows)) - np.repeat(np.cumsum(number) - number, number)
        at = begins[rows] + offset
        content = SpanHashes(data, fold_case=False).of(at, at + SPAN)
        own = [batch.column(name).take(pa.array(rows)) for name in ("doc", "mark", "key", "start", "alone")]
        yield pa.RecordBatch.from_arrays(
            [*own, pa.array(content.view(np.int64)), pa.array(start[rows] + offset)], ["doc", "mark", "key", "segment", "alone", "content", "start"]
        )


def _covered_by_count(cut: DataFrame) -> DataFrame:
    """What ``_covered`` finds, for any number of segments under one hash.

    Windows of one segment start less than ``SPAN`` bytes apart, so its first and last
    repeated windows bound all that repeats in it.
    """
    windows = cut.mapInArrow(_windows, "doc long, mark long, key long, segment int, alone boolean, content long, start long")
    repeated = windows.groupBy("key", "content").agg(F.count("*").alias("n")).where("n > 1").select("key", "content")
    found = windows.where("alone").drop("alone").join(repeated.hint("merge"), ["key", "content"])
    return found.groupBy("doc", "mark", "segment").agg(F.min("start").alias("first"), (F.max("start") + SPAN).alias("last")).drop("segment")


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        columns: list[list] = [[], [], [], []]
        for data, runs in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            gone = 0
            kept, at = [], 0
            spans = 0
            for run in sorted((r["first"], r["last"]) for r in runs or ()):
                if not spans or run[0] > at:
                    spans += 1
                    kept.append(data[at : run[0]])
                    at = run[0]
                gone += max(0, run[1] - at)
                at = max(at, run[1])
            kept.append(data[at:])
            for column, value in zip(columns, (len(data), gone, spans, b"".join(k.tobytes() for k in kept)), strict=True):
                column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes that stay.

    A byte goes if any string of ``SPAN`` bytes that covers it also starts elsewhere in the
    texts, as they stand in UTF-8; no string crosses documents. ``kept`` can thus end inside a
    character. Null texts are empty. Repeated rows repeat each other; null ids are kept apart by
    their texts.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("doc"), F.xxhash64(F.col(id_col).isNull(), text).alias("mark"), text.alias("text"), F.col(id_col).alias("id"))
    kind = "doc long, mark long, "
    filed = docs.select("doc", "mark", "text").mapInArrow(_filed, kind + "key long, content long, start int, size int")
    counted = filed.withColumns(
        {
            "filed": F.expr("count(*) OVER (PARTITION BY key)"),
            "equal": F.expr("count(*) OVER (PARTITION BY key, content)"),
            "place": F.expr("row_number() OVER (PARTITION BY key, content ORDER BY doc, mark, start)"),
        }
    )
    found = saved(counted.where("filed > 1").selectExpr("doc", "mark", "key", "start", "size", "equal = 1 AS alone", "filed > equal AND place = 1 AS sorted"), "segments")
    whole = found.where("NOT alone").selectExpr("doc", "mark", "CAST(start AS LONG) AS first", "CAST(start + size AS LONG) AS last")

    asked = found.where("sorted")
    shards = 1 + (asked.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES
    crowded = asked.groupBy("key").agg(F.sum("size").alias("total")).where(f"total > {SHARD_BYTES}").selectExpr("key", "true AS crowded")
    asked = asked.join(crowded, "key", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    lists = asked.groupBy("doc", "mark").agg(F.collect_list(F.struct("key", "start", "size", "alone", "crowded")).alias("parts"))
    cut = docs.select("doc", "mark", "text").dropDuplicates(["doc", "mark"]).join(lists, ["doc", "mark"]).selectExpr(
        "doc", "mark",
        "inline(transform(parts, p -> struct(p.key, p.start, p.size, p.alone, p.crowded, substring(CAST(text AS BINARY), p.start + 1, p.size) AS bytes)))",
    )
    sharded = cut.where("NOT crowded").withColumn("shard", F.expr(f"pmod(key, {shards})"))
    partial = saved(sharded.groupBy("shard").applyInPandas(_covered, kind + "first long, last long"), "partial")
    if not crowded.isEmpty():
        partial = partial.union(saved(_covered_by_count(cut.where("crowded")), "crowded"))
    runs = whole.union(partial).groupBy("doc", "mark").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    done = docs.join(runs, ["doc", "mark"], "left").select("id", "text", "runs")
    return done.mapInArrow(_removed, f"doc {dict(docs.dtypes)['id']}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("doc", id_col)
