"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Vectors are quantised to integers, and every anchor meets every row, block by block. Scores
are exact inner products without a multiplication for each component: for eight components
of an anchor at a time a table holds the sums of all their subsets. A row is kept as bit
planes, so that one byte of a plane names the subset of eight components whose bit is
set. Looking up a plane's bytes and shifting the total from plane to plane gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.storage import saved

BLOCK_ROWS = 50_000  # rows, or anchors, that meet in one task
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 256, 2048  # keep tables and scores in the processor's cache
_LEAST = np.iinfo(np.int64).min


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Integers (rows, components) as bytes (rows, planes, groups of eight), lowest plane first, in two's complement."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def from_planes(packed: np.ndarray) -> np.ndarray:
    """The integers of :func:`bit_planes`, with zeros up to a multiple of eight components."""
    bits = np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(packed.shape[1], dtype=np.int64)
    weights[-1] = -weights[-1]
    return np.einsum("npc,p->nc", bits, weights)


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """For each group of eight components the sums of all 256 subsets, as (groups, subsets, anchors)."""
    parts = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    sums = np.zeros((len(parts), 256, len(anchors)), kind)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + parts[:, k, None]
    return sums


def scores(sums: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Inner products (anchors, rows): the highest plane counts negatively, each lower one after a shift."""
    total = np.zeros((len(packed), sums.shape[2]), sums.dtype)
    for plane in reversed(range(packed.shape[1])):
        total <<= 1
        add = np.subtract if plane == packed.shape[1] - 1 else np.add
        for group, table in enumerate(sums):
            add(total, table[packed[:, plane, group]], out=total)
    return np.ascontiguousarray(total.T)


class _Best:
    """The ``k`` best of each line seen so far. Rows come in order of id, so an earlier one wins a tie."""

    def __init__(self, lines: int, k: int):
        self.ids, self.scores, self.k = np.zeros((lines, k), np.int64), np.full((lines, k), _LEAST), k

    def add(self, scored: np.ndarray, usable: np.ndarray, ids: np.ndarray) -> None:
        lowest = np.iinfo(scored.dtype).min
        left, line = np.where(usable, scored, lowest), np.arange(len(scored))
        for _ in range(min(self.k, len(ids))):
            at = left.argmax(axis=1)
            best = left[line, at].astype(np.int64)
            best[best == lowest] = _LEAST
            if (best == _LEAST).all():
                break
            left[line, at] = lowest
            both = np.concatenate([self.scores, best[:, None]], 1)
            order = np.argsort(-1 - both, axis=1, kind="stable")[:, : self.k]  # -1 - x is safe for the least number
            self.scores = np.take_along_axis(both, order, 1)
            self.ids = np.take_along_axis(np.concatenate([self.ids, ids[at][:, None]], 1), order, 1)

    def rows(self, **columns: np.ndarray) -> pd.DataFrame:
        line, place = np.nonzero(self.scores > _LEAST)
        return pd.DataFrame({c: v[line] for c, v in columns.items()} | {"id": self.ids[line, place], "score": self.scores[line, place]})


def _unpacked(rows: pd.DataFrame, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows["planes"]), np.uint8).reshape(len(rows), planes, -1)


def _best_positives(planes: int, kind: type, k: int):
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        out = [pd.DataFrame({"anchor": [], "id": [], "score": []}, dtype=np.int64)]
        same = dict(iter(rows.groupby("label")))
        for label, own in anchors.groupby("label"):
            if label not in same:
                continue
            packed, ids = _unpacked(same[label], planes), same[label]["id"].to_numpy()
            for first in range(0, len(own), _ANCHORS_AT_ONCE):
                part = own.iloc[first : first + _ANCHORS_AT_ONCE]
                sums, names = subset_sums(from_planes(_unpacked(part, planes)), kind), part["id"].to_numpy()
                best = _Best(len(part), k)
                for a in range(0, len(ids), _ROWS_AT_ONCE):
                    b = a + _ROWS_AT_ONCE
                    best.add(scores(sums, packed[a:b]), ids[None, a:b] != names[:, None], ids[a:b])
                out.append(best.rows(anchor=names))
        return pd.concat(out)

    return run


def _best_negatives(planes: int, kind: type, k: int, low: int, high: int):
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        packed, ids, labels = _unpacked(rows, planes) if len(rows) else None, rows["id"].to_numpy(), rows["label"].to_numpy()
        out = [pd.DataFrame({"anchor": [], "positive": [], "positive_score": [], "id": [], "score": []}, dtype=np.int64)]
        for first in range(0, len(anchors) if len(rows) else 0, _ANCHORS_AT_ONCE):
            part = anchors.iloc[first : first + _ANCHORS_AT_ONCE]
            sums = subset_sums(from_planes(_unpacked(part, planes)), kind)
            names, own = part["id"].to_numpy(), part["label"].to_numpy()
            positives = [p[n] if n < len(p) else None for n in range(max(map(len, part["positives"]))) for p in part["positives"]]
            line = np.array([n % len(part) for n, p in enumerate(positives) if p is not None])
            ids_of, score_of = np.array([(p["id"], p["score"]) for p in positives if p is not None], np.int64).T
            # Bounds as whole numbers, in Python's own so that no product overflows.
            least = np.array([-(-low * int(s) // 100) for s in score_of], np.int64)
            most = np.array([high * int(s) // 100 for s in score_of], np.int64)
            best = _Best(len(line), k)
            for a in range(0, len(ids), _ROWS_AT_ONCE):
                b = a + _ROWS_AT_ONCE
                scored, other = scores(sums, packed[a:b]), labels[None, a:b] != own[:, None]
                inside = scored[line]
                best.add(inside, other[line] & (inside >= least[:, None]) & (inside <= most[:, None]), ids[a:b])
            out.append(best.rows(anchor=names[line], positive=ids_of, positive_score=score_of))
        return pd.concat(out)

    return run


def hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    ``anchors`` is a condition on the columns of ``vectors``. A score is the inner product of two vectors, each
    component ``x`` taken as ``floor(scale * x)``; ties go to the smaller id. An anchor's positives are its best
    rows of the same label. A positive's negatives are the best rows of other labels whose score lies within ``percent``
    of the positive's, so that near copies (likely wrong labels) and easy rows stay out.

    Rows without an id, label or vector, or with a null or non-finite component, take no part, repeated rows
    count once, and only vectors of one length are compared. An anchor without positives, or a positive without
    negatives, gives no row. Values too large for 64-bit scores are an error.
    """
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(F.expr(anchors), F.lit(False)).alias("anchor"),
    ).where(f"id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND {finite}")
    rows = rows.withColumn("vector", F.expr(f"transform(vector, x -> floor({scale} * x))"))
    top, width = rows.selectExpr("max(greatest(array_max(vector), -1 - array_min(vector)))", "max(size(vector))").first()
    planes = int(top or 0).bit_length() + 1
    bits = 2 * planes + (width or 1).bit_length()
    if bits > 62:
        raise ValueError(f"components up to {top} don't leave room for 64-bit scores; use a smaller scale")
    kind = np.int32 if bits < 31 else np.int64

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, packed = batch.column("vector"), np.empty(len(batch), object)
            widths, values = batch.column("width").to_numpy(), vectors.flatten().to_numpy()
            for width in np.unique(widths):
                own = np.repeat(widths == width, widths)
                packed[widths == width] = [row.tobytes() for row in bit_planes(values[own].reshape(-1, width), planes)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column(3), batch.column(4), pa.array(packed, pa.binary())], names)

    names = ["id", "label", "anchor", "width", "planes"]
    rows = rows.withColumn("width", F.size("vector")).mapInArrow(pack, "id long, label long, anchor boolean, width int, planes binary").distinct()
    rows = saved(rows, "planes")
    count, asked = rows.selectExpr("count(*)", "count_if(anchor)").first()
    least = rows.sparkSession.sparkContext.defaultParallelism
    slices, blocks = max(1 + count // block_rows, least), 1 + asked // block_rows

    def with_every_block(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return df.selectExpr("*", f"pmod(xxhash64(id), {own_count}) AS {own}", f"explode(sequence(0L, {other_count - 1}L)) AS {other}")

    keys = ["width", "slice", "block"]
    candidates = with_every_block(rows.drop("anchor"), "slice", slices, "block", blocks).groupBy(*keys)
    wanted = rows.where("anchor").drop("anchor")

    def best(df: DataFrame, by: str, k: int) -> DataFrame:
        return df.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY {by} ORDER BY score DESC, id)")).where(f"rank <= {k}")

    found = candidates.cogroup(with_every_block(wanted, "block", blocks, "slice", slices).groupBy(*keys)).applyInPandas(
        _best_positives(planes, kind, positives), "anchor long, id long, score long"
    )
    found = best(found, "anchor", positives).groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    wanted = saved(wanted.join(found, "id"), "positives")
    found = candidates.cogroup(with_every_block(wanted, "block", blocks, "slice", slices).groupBy(*keys)).applyInPandas(
        _best_negatives(planes, kind, negatives, *percent), "anchor long, positive long, positive_score long, id long, score long"
    )
    return best(found, "anchor, positive", negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
