"""Packing tokenized documents into few sequences of fixed length.

Best fit runs in every partition on its own and emits the nearly full sequences. The
underfull ones then meet those of other partitions as items of a further round, in
ever fewer partitions, until one round changes nothing.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.characters import text_runs
from smogline.llm.storage import saved

LENGTH = 1024
END_ID = 2
NEARLY_FULL = 4  # free places at which a sequence is emitted before the last round
ITEMS_A_TASK = 200_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The printable character that a byte-level vocabulary file writes for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary read from a ``tokenizers`` file; tasks get it by value.

    Merges of such a vocabulary are ranked by the id they make, so ``tiktoken`` returns the
    same ids several times faster.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.file, spec = zlib.compress(text.encode()), json.loads(text)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        of = _byte_characters()
        self.ranks = {bytes(of[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in self.special}

    def encoder(self):
        import tiktoken

        encoding = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=self.ranks, special_tokens=self.special)
        slow = []

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # a run of blanks too long for its splitting pattern
                from tokenizers import Tokenizer  # seldom needed, and large

                slow[:] = slow or [Tokenizer.from_str(zlib.decompress(self.file).decode())]
                return np.array(slow[0].encode(text, add_special_tokens=False).ids, np.uint32)

        return encode


def tokenized_pieces(docs: DataFrame, vocabulary: Vocabulary, length: int = LENGTH) -> DataFrame:
    """``doc``, ``text`` to pieces of at most ``length`` ids: ``doc``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Every document ends with ``END_ID``. Only longer ones are cut, and only a first piece may be shorter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encoder()
        for batch, texts in text_runs(batches, 1):
            rows, out = [], []
            for k, text in enumerate(texts):
                ids = np.append(encode(text or ""), END_ID).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids), length), len(ids)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    rows.append(k)
                    out.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            piece, start, size, crc = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())],
                ["doc", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc", "text").mapInArrow(run, f"doc {dict(docs.dtypes)['doc']}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, length: int) -> np.ndarray:
    """A bin for each item: longest items first, each into the fullest bin that still takes it."""
    bins = np.empty(len(sizes), np.int64)
    free: dict[int, list[int]] = {}
    gaps: list[int] = []
    made = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = bisect_left(gaps, size)
        if at < len(gaps):
            gap = gaps[at]
            chosen = free[gap].pop()
            if not free[gap]:
                gaps.pop(at)
        else:
            gap, chosen, made = length, made, made + 1
        bins[item] = chosen
        left = gap - size
        if left:
            if not free.setdefault(left, []):
                insort(gaps, left)
            free[left].append(chosen)
    return bins


def _round(length: int):
    """One best-fit round over a partition: each item's new bin, place in it, and the bin's fill."""

    def run(items: pd.DataFrame) -> pd.DataFrame:
        bins = best_fit(items["fill"].to_numpy(), length)
        order = np.argsort(bins, kind="stable")
        fill, bins = items["fill"].to_numpy()[order], bins[order]
        ends = np.cumsum(fill)
        first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
        counts = np.diff(np.append(first, len(bins)))
        offset = ends - fill - np.repeat((ends - fill)[first], counts)
        item = items["item"].to_numpy()[order]
        return pd.DataFrame({"item": item, "bin": np.repeat(item[first], counts), "offset": offset, "total": np.repeat(np.add.reduceat(fill, first), counts)})

    return run


def _fitted(items: DataFrame, parts: int, length: int) -> DataFrame:
    """``items`` (``item``, ``fill``) after one round in ``parts`` partitions."""
    placed = items.withColumn("part", F.expr(f"pmod(xxhash64(item, {parts}), {parts})"))
    return placed.groupBy("part").applyInPandas(lambda group: _round(length)(group), "item long, bin long, offset long, total long")


def pack(pieces: DataFrame, length: int = LENGTH, items_a_task: int = ITEMS_A_TASK) -> DataFrame:
    """``pieces`` (unique ``item``, ``length``) with the ``sequence_id`` and ``offset`` they get.

    A round has as many partitions as its items need, so no task holds more than about
    ``items_a_task`` of them. The rounds end with the first that runs in one partition, or
    that merges hardly anything.
    """
    whole = pieces.where(F.col("length") >= length).selectExpr("item", "item AS sequence_id", "0L AS offset")
    items = pieces.where(F.col("length") < length).selectExpr("item", "length AS fill")
    count, rounds = items.count(), []
    while count:
        parts = -(-count // items_a_task)
        rounds.append(saved(_fitted(items, parts, length), "round"))
        items = rounds[-1].where(f"offset = 0 AND total < {length - NEARLY_FULL}").selectExpr("bin AS item", "total AS fill")
        left = items.count()
        if parts == 1 or (len(rounds) > 1 and left > 0.99 * count):
            break
        count = left
    if not rounds:
        return whole
    placed = rounds[0].selectExpr("item", "bin AS sequence_id", "offset")
    for later in rounds[1:]:
        moved = later.selectExpr("item AS sequence_id", "bin", "offset AS further")
        placed = placed.join(moved, "sequence_id", "left").selectExpr(
            "item", "coalesce(bin, sequence_id) AS sequence_id", "offset + coalesce(further, 0L) AS offset"
        )
    return placed.unionByName(whole)


def packed_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row for each piece of every document, with its place in a sequence of at most ``length`` ids.

    Columns: ``id_col``, ``piece``, ``start`` (ids of its document before it), ``length``, ``ids_crc32`` (of its
    32-bit little-endian ids), ``sequence_id`` and ``offset``. ``tokenizer`` is a byte-level BPE file, by default
    ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``. A null or empty text is a piece of one id. Repeated
    rows are packed as often as they come, and null ids stay.
    """
    vocabulary = Vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    pieces = saved(tokenized_pieces(docs, vocabulary, length).withColumn("item", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("item", "length"), length)
    return pieces.join(places, "item").select(F.col("doc").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
