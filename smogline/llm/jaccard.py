"""Documents linked by the Jaccard similarity of their word shingles, exactly.

Documents and shingles form a sparse incidence matrix, and two documents' overlap
is an entry of its product with its transpose. The product is taken in blocks.
A block holds the documents that agree on a whole slice of their shingles, and
slices are cut so finely, by the set sizes, that two documents similar enough
always agree on one. A shingle that very many documents share thus puts no two of
them into a block. Within a block, overlaps are accumulated over ranges of columns,
and pairs that stay below the overlap their sizes call for are discarded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.components import connected_components
from smogline.llm.storage import only_last_stays, saved
from smogline.llm.words import mix, portions, shingle_sets
from smogline.plans.sizing import broadcast_if_small

SMALL = 48  # sets up to this size meet by pairs of their first shingles
_TURNS = 8  # ways to slice a set before it falls back on pairs
_FILTER_BITS = 1 << 24
_KEY_BYTES = 6  # of a block's key that are sent
_PACKED_KEYS = 1 << 20  # keys that a task packs at once
_SHARD_BYTES = 10 << 20  # text whose keys, some 0.1 to 0.2 a byte, are compared at once
_TILE_DOCS, _TILE_SHINGLES, _COLUMNS = 1000, 1_000_000, 2048


@lru_cache(maxsize=64)  # a large set's pairs fill megabytes
def _pairs(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def _levels(n: int, percent: int) -> Iterator[int]:
    """Largest set size of every level at which a set of ``n`` can meet a partner of its size or more."""
    top, size = n * 100 // percent, SMALL * 5 // 4
    while size < n:
        size = size * 5 // 4
    if top > SMALL:
        yield size
        while size < top:
            size = size * 5 // 4
            yield size


def _first_pairs(x: np.ndarray, percent: int, level: int) -> np.ndarray:
    """Pairs among the first shingles: similar sets share at least two of these."""
    i, j = _pairs(min(len(x), len(x) - -(-len(x) * percent // 100) + 2))
    return mix(x[i] * np.uint64(0xD6E8FEB86659FD93) + mix(x[j] + np.uint64(level)))


def _slice_keys(x: np.ndarray, slices: int, seed: int) -> np.ndarray:
    """A key for every one of ``slices`` equal parts of the hash range that holds two of the sorted ``x`` or more."""
    sums = np.zeros(len(x) + 1, np.uint64)
    np.cumsum(x, out=sums[1:])
    at = np.append(np.searchsorted(x, np.arange(slices, dtype=np.uint64) * np.uint64(2**64 // slices)), len(x))
    heavy = at[1:] - at[:-1] > 1
    return mix(sums[at[1:][heavy]] - sums[at[:-1][heavy]] + np.uint64(seed))


def block_keys(x: np.ndarray, percent: int) -> np.ndarray:
    """Keys such that two different sets at least ``percent`` % similar share one.

    ``x`` is sorted. At a level for sets of up to ``size`` shingles, similar sets
    differ in at most ``most`` of them, hence agree on all but ``most`` slices of the
    hash range. Slices of fewer than two shingles give no key. A set with more than
    ``most`` keys is sure to meet its partners; any other hashes its shingles anew and adds
    the slices of that turn. Of two similar sets, either one is sure in some turn that both
    take, or both go through all turns and then meet by pairs of their first shingles.
    """
    n = len(x)
    if n * 100 // percent == n:
        return x[:0]  # only an equal set is similar enough
    keys = [_first_pairs(x, percent, 0)] if n <= SMALL else []
    turns = [x]
    for size in _levels(n, percent):
        most = (n + size) * (100 - percent) // (100 + percent)
        slices = 2 * size * (100 - percent) // (100 + percent) * 135 // 100 + 2
        for turn in range(_TURNS):
            if turn == len(turns):
                turns.append(np.sort(mix(x + np.uint64(turn))))
            keys.append(_slice_keys(turns[turn], slices, size * _TURNS + turn))
            if len(keys[-1]) > most:
                break
        else:
            keys.append(_first_pairs(x, percent, size))
    return np.concatenate(keys) if keys else x[:0]


def _planes(x: np.ndarray, count: int) -> np.ndarray:
    """The lowest ``count`` bytes of every number, all first ones first: bytes that seldom differ compress well so."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(-1, 8)[:, :count].T)


def _from_planes(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(count, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :count] = planes.T
    return out.view(np.uint64).ravel()


def _packed(keys: np.ndarray, shards: int, **numbers: np.ndarray) -> pa.RecordBatch:
    """The keys and the ``numbers`` of each, in one row for each of ``shards`` equal parts of the range of keys."""
    order = np.argsort(keys)
    keys = keys[order]
    shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    at = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(keys))
    spans = list(zip(at[:-1], at[1:], strict=True))
    columns = {"shard": pa.array(shard[at[:-1]]), "keys": pa.array([_planes(keys[a:b], _KEY_BYTES).tobytes() for a, b in spans], pa.binary())}
    for name, values in numbers.items():
        values = values[order]
        columns[name] = pa.array([_planes(values[a:b], 8).tobytes() for a, b in spans], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def _unpacked(shard: pa.Table, name: str, count: int = 8) -> np.ndarray:
    return np.concatenate([_from_planes(x, count) for x in shard.column(name).to_pylist()])


def _keyed(width: int, percent: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, total = [], [], 0
        for batch in portions(batches):
            for doc, x in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), width), strict=True):
                own = block_keys(x, percent)
                if len(own):
                    keys.append(own)
                    docs.append(np.full(len(own), doc, np.int64))
                    total += len(own)
                if total >= _PACKED_KEYS:
                    yield _packed(np.concatenate(keys), shards, docs=np.concatenate(docs))
                    keys, docs, total = [], [], 0
        if total:
            yield _packed(np.concatenate(keys), shards, docs=np.concatenate(docs))

    return run


def _shared_keys(shard: pa.Table) -> pa.Table:
    """The keys of a part of the range that several documents have: one row of ``keys`` for a document ``a`` and their least one ``b``."""
    key, doc = _unpacked(shard, "keys", _KEY_BYTES), _unpacked(shard, "docs").view(np.int64)
    order = np.argsort(key)
    key, doc = key[order], doc[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    least, greatest = np.minimum.reduceat(doc, starts), np.maximum.reduceat(doc, starts)
    counts = np.diff(np.append(starts, len(key)))
    kept = np.repeat(least != greatest, counts)
    key = key[kept] | np.uint64((shard.column("shard")[0].as_py() & 0xFFFF) << 8 * _KEY_BYTES)
    a, b = doc[kept], np.repeat(least, counts)[kept]
    order = np.lexsort((b, a))
    key, a, b = key[order], a[order], b[order]
    starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(a)])
    keys = pa.ListArray.from_arrays(pa.array(np.append(starts, len(a)), pa.int32()), pa.array(key.view(np.int64)))
    return pa.table({"a": a[starts], "b": b[starts], "keys": keys})


def _blocks(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``a``, ``b`` and ``keys`` for every document ``a`` of blocks with several documents, of which ``b`` is the least.

    Most keys belong to one document alone. They are the bulk of what moves here, so they travel packed, without their
    highest bytes, which the shard tells in part. Two keys that differ only there at worst make a needless block.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    packed = docs.mapInArrow(_keyed(width, percent, 1 + n_bytes // _SHARD_BYTES), "shard long, keys binary, docs binary")
    return packed.groupBy("shard").applyInArrow(_shared_keys, "a long, b long, keys array<long>")


def _with_sets(width: int, wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(wanted.value, np.uint8))
        for batch in portions(batches):
            ids = batch.column(0).to_numpy()
            keep = bits[_slot(ids)]
            sizes, prints, sets = [], [], []
            for k, x in enumerate(shingle_sets(batch.column(1), width)):
                sizes.append(len(x))
                prints.append((int(x.sum(dtype=np.uint64)) << 64 | int(np.bitwise_xor.reduce(mix(x)))).to_bytes(16, "big") if len(x) else None)
                sets.append(x.view(np.int64) if keep[k] else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(sets, pa.list_(pa.int64()))],
                ["doc", "size", "print", "shingles"],
            )

    return run


def _slot(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.view(np.uint64)) & np.uint64(_FILTER_BITS - 1)).astype(np.int64)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(_slot(batch.column(0).to_numpy())))], ["slot"])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Numbers of common shingles of all pairs: the product of the incidence matrix with its transpose, by column blocks."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order]
    new = np.append(True, np.diff(shingles[order]) != 0)
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    kept = shared[column]
    rows, column = rows[kept], (np.cumsum(shared) - 1)[column[kept]]
    overlaps = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        block = np.zeros((len(sets), _COLUMNS), np.float32)
        block[rows[a:b], column[a:b] - start] = 1
        overlaps += block @ block.T
    return overlaps


def _links(percent: int):
    def run(members: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, family in members.groupby("family"):
            doc, size = family["doc"].to_numpy(), family["size"].to_numpy()
            common = _overlaps(family["shingles"].tolist())
            linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
            least = np.argsort(np.argsort(doc))
            while True:  # each document takes the least label among its links, until none changes
                less = np.minimum(least, np.where(linked, least[None, :], len(doc)).min(axis=1))
                if (less == least).all():
                    break
                least = less
            found.append(pd.DataFrame({"a": doc, "b": np.sort(doc)[least]}))
        found = pd.concat(found)
        return found[found.a != found.b]

    return run


def _tiles() -> str:
    """How many tiles a group of ``docs`` documents with ``n`` shingles fills."""
    return f"CAST(ceil(greatest(docs / {_TILE_DOCS}, n / {_TILE_SHINGLES})) AS INT)"


def _compared(sets: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar documents of every place.

    ``places``: ``doc``, ``family``, ``i``, ``j``; those with ``i`` = ``j`` = -1 are small and share tasks.
    They are worked out on ids and sizes, so that the sets themselves move only here: once, if there
    are few enough places to send them to every task.
    """
    places = broadcast_if_small(saved(places, "places"))
    packs = 1 + (sets.agg(F.sum("size")).first()[0] or 0) // _TILE_SHINGLES
    places = places.withColumn("pack", F.expr(f"CASE WHEN i = -1 AND j = -1 THEN pmod(xxhash64(family), {packs}) ELSE family END"))
    return sets.join(places, "doc").groupBy("pack", "i", "j").applyInPandas(_links(percent), "a long, b long")


def _near_representatives(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Places where every document meets the least document of its blocks, and the one it shares most blocks with."""
    shared = blocks.where("a != b").groupBy("a", "b").agg(F.sum(F.size("keys")).alias("n"))
    chosen = shared.groupBy("a").agg(F.array_distinct(F.array(F.min("b"), F.expr("max_by(b, struct(n, -b))"))).alias("b"))
    leaves = chosen.selectExpr("a AS doc", "explode(b) AS family").join(members.select("doc", "size"), "doc")
    total = saved(leaves.groupBy("family").agg(F.count("*").alias("docs"), F.sum("size").alias("n")).selectExpr("family", f"{_tiles()} AS tiles"), "stars")
    placed = leaves.join(total, "family").selectExpr("doc", "family", "tiles", "pmod(xxhash64(doc), tiles) AS i")
    placed = placed.union(total.selectExpr("family AS doc", "family", "tiles", "explode(sequence(0L, tiles - 1L)) AS i"))
    return placed.selectExpr("doc", "family", "if(tiles = 1, -1L, i) AS i", "if(tiles = 1, -1L, i) AS j")


def _with_components(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, _PACKED_KEYS * batch.num_rows // (1 + len(batch.column(2).flatten())))
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                counts = part.column(2).value_lengths().to_numpy()
                keys = mix(part.column(2).flatten().to_numpy().view(np.uint64))
                docs, components = (np.repeat(part.column(k).to_numpy(), counts) for k in (0, 1))
                yield _packed(keys, shards, docs=docs, components=components)

    return run


def _mixed_blocks(shard: pa.Table) -> pa.Table:
    """Each document ``a`` of a block with several components, its ``component``, and the block's least document ``b``."""
    key = _unpacked(shard, "keys", _KEY_BYTES)
    doc, component = (_unpacked(shard, name).view(np.int64) for name in ("docs", "components"))
    order = np.argsort(key)
    key, doc, component = key[order], doc[order], component[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    mixed = np.minimum.reduceat(component, starts) != np.maximum.reduceat(component, starts)
    counts = np.diff(np.append(starts, len(key)))
    kept = np.repeat(mixed, counts)
    least = np.repeat(np.minimum.reduceat(doc, starts), counts)
    found = pa.table({"a": doc[kept], "b": least[kept], "component": component[kept]})
    return found.group_by(["a", "b", "component"]).aggregate([])


def _still_apart(members: DataFrame, blocks: DataFrame, found: DataFrame) -> DataFrame:
    """Places where documents meet that share a block and aren't in one component yet.

    A component that fills tiles of its own meets only the tiles of others.
    """
    own = blocks.groupBy("a").agg(F.flatten(F.collect_list("keys")).alias("keys"))  # a text's keys, bounded by its length
    known = own.join(found.selectExpr("node AS a", "component"), "a", "left").selectExpr("a", "coalesce(component, a) AS component", "keys")
    known = saved(known, "known")
    shards = 1 + (known.agg(F.sum(F.size("keys"))).first()[0] or 0) // _PACKED_KEYS
    packed = known.mapInArrow(_with_components(shards), "shard long, keys binary, docs binary, components binary")
    left = packed.groupBy("shard").applyInArrow(_mixed_blocks, "a long, b long, component long").distinct()
    left = saved(left, "apart")
    families = connected_components(left.select("a", "b")).selectExpr("node AS doc", "component AS family")
    inside = left.selectExpr("a AS doc", "component").distinct().join(families, "doc").join(members.select("doc", "size"), "doc")
    inside = saved(inside, "inside")
    counts = F.count("*").alias("docs"), F.sum("size").alias("n")
    whole = inside.groupBy("family").agg(*counts).selectExpr("family", f"{_tiles()} AS tiles")
    own = inside.groupBy("family", "component").agg(*counts).selectExpr("family", "component", f"IF(docs >= {_TILE_DOCS} OR n >= {_TILE_SHINGLES}, {_tiles()}, 0) AS own")
    tiled = inside.join(whole, "family").join(own, ["family", "component"]).selectExpr(
        "doc", "family", "tiles", "IF(own > 0, component, NULL) AS only",
        "IF(own > 0, xxhash64(component, pmod(xxhash64(doc), own)), pmod(xxhash64(component), tiles)) AS tile",
    )
    tiled = saved(tiled, "tiled")
    tiles = tiled.where("tiles > 1").select("family", "only", "tile").distinct()
    pairs = tiles.alias("x").join(tiles.alias("y"), "family").where("x.only IS NULL OR y.only IS NULL OR x.only != y.only")
    pairs = pairs.selectExpr("family", "x.only AS only", "x.tile AS tile", "least(x.tile, y.tile) AS i", "greatest(x.tile, y.tile) AS j")
    same = (F.col("t.family") == F.col("p.family")) & (F.col("t.tile") == F.col("p.tile")) & F.col("t.only").eqNullSafe(F.col("p.only"))
    large = tiled.alias("t").join(pairs.alias("p"), same).selectExpr("t.doc", "t.family", "p.i", "p.j").distinct()
    return large.union(tiled.where("tiles = 1").selectExpr("doc", "family", "-1L", "-1L"))


def _similar(sets: DataFrame, blocks: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar members of every family.

    ``sets``: ``doc``, ``size``, ``shingles``; ``blocks``: ``keys`` of document ``a`` by their least document ``b``;
    ``families``: ``doc``, ``family``. In a small family all members are compared. Those of a large one are first
    linked to representatives of their blocks; then only documents that share a block across components are compared.
    """
    members = sets.select("doc", "size").join(families, "doc")
    total = members.groupBy("family").agg(F.count("*").alias("docs"), F.sum("size").alias("n")).selectExpr("family", f"{_tiles()} AS tiles")
    members = saved(members.join(total, "family"), "members")
    links = _compared(sets, members.where("tiles = 1").selectExpr("doc", "family", "-1L AS i", "-1L AS j"), percent)
    large = members.where("tiles > 1")
    if large.isEmpty():
        return links
    blocks = saved(blocks.join(large.selectExpr("doc AS a"), "a", "left_semi"), "large-blocks")
    near = saved(_compared(sets, _near_representatives(large, blocks), percent), "near")
    rest = _compared(sets, _still_apart(large, blocks, connected_components(near)), percent)
    return links.union(near).union(rest)


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """Per document: its id, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of distinct ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    id reachable by links, the document's own included. Words end at ASCII white space
    and A-Z count as a-z. A text shorter than ``width`` words is one shingle; null, empty
    and blank texts have none and link with nothing. Rows with a null id are left out,
    repeated rows stay, and other columns are ignored.

    ``percent`` should be 80 or more: below that, ever more sets need pairs of shingles as keys.
    Blocks that have documents in common make a family. Copies with equal sets stand
    for one document there, and only links that join components leave a family.
    """
    with only_last_stays(docs.sparkSession):
        return saved(_components(docs, id_col, text_col, width, percent), "components")


def _components(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text")).where("doc IS NOT NULL")
    blocks = saved(_blocks(docs, width, percent), "blocks")
    families = saved(connected_components(blocks.select("a", "b")), "families")
    slots = families.select("node").mapInArrow(_slots, "slot long").distinct().toPandas().slot.to_numpy()
    bits = np.zeros(_FILTER_BITS, bool)
    bits[slots] = True
    wanted = spark.sparkContext.broadcast(np.packbits(bits).tobytes())
    sets = saved(docs.mapInArrow(_with_sets(width, wanted), "doc long, size long, print binary, shingles array<long>"), "sets")

    first = sets.where("print IS NOT NULL").groupBy("print").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = saved(sets.select("doc", "print").join(first, "print").where("doc != first").selectExpr("doc AS a", "first AS b").distinct(), "copies")
    different = families.selectExpr("node AS doc", "component AS family").join(copies.selectExpr("a AS doc"), "doc", "left_anti")
    links = _similar(sets.where("shingles IS NOT NULL").select("doc", "size", "shingles"), blocks, different, percent)
    found = connected_components(copies.union(links))
    return (
        sets.select("doc", "size")
        .join(found.withColumnRenamed("node", "doc"), "doc", "left")
        .select(F.col("doc").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))
    )
