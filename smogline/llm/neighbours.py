"""Approximate nearest neighbours by cosine, from a pruned directed graph for each shard.

Greedy searches over the growing graph propose a vector's neighbours. Of these an edge
goes to the nearest, and to any other that isn't much nearer to an earlier pick than to the
vector itself, which keeps edges in diverse directions. A query runs a beam search in
every shard, and the shards' finds are merged by their exact cosines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.storage import saved

SHARD_ROWS = 4000
QUERY_BLOCK = 5000
DEGREE, BUILD_BEAM, SEARCH_BEAM = 32, 64, 128
RELAXED = 1.2  # how many times nearer an earlier pick must be to replace an edge
_ENTRIES, _EXPANDED, _BATCH = 48, 6, 512


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``beam`` nearest points it met, nearest first, and their dot products (unit vectors).

    Each step follows the edges of the best points not yet expanded. ``edges`` are padded with -1.
    """
    n, count = len(points), len(queries)
    row = np.arange(count)[:, None]
    entries = np.linspace(0, n - 1, min(_ENTRIES, n)).astype(np.int64)
    seen = np.zeros((count, n + 1), bool)
    seen[:, -1] = True  # the padding
    found = np.full((count, beam), -1)
    near = np.full((count, beam), -np.inf, np.float32)
    done = np.ones((count, beam), bool)
    fresh = np.broadcast_to(entries, (count, len(entries)))
    while True:
        seen[row, fresh] = True
        dots = np.einsum("qkd,qd->qk", points[fresh], queries)
        dots[fresh < 0] = -np.inf
        every, ids = np.concatenate([near, dots], 1), np.concatenate([found, fresh], 1)
        expanded = np.concatenate([done, fresh < 0], 1)
        best = np.argsort(-every, axis=1, kind="stable")[:, :beam]
        near, found, done = every[row, best], ids[row, best], expanded[row, best]
        if done.all():
            return found, near
        pick = np.argsort(done, axis=1, kind="stable")[:, :_EXPANDED]
        nodes = np.where(done[row, pick], -1, found[row, pick])
        done[row, pick] = True
        fresh = np.where(nodes[:, :, None] >= 0, edges[nodes], -1).reshape(count, -1)
        fresh = np.sort(fresh, axis=1)
        repeated = np.concatenate([np.zeros((count, 1), bool), fresh[:, 1:] == fresh[:, :-1]], 1)
        fresh = np.where(repeated | seen[row, fresh], -1, fresh)


def pruned(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse edges for each node, out of its candidates (padded with -1)."""
    row = np.arange(len(nodes))[:, None]
    away = 2 - 2 * np.einsum("qkd,qd->qk", points[candidates], points[nodes])
    away[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    order = np.argsort(away, axis=1, kind="stable")
    candidates, away = candidates[row, order], away[row, order]
    vectors, out = points[candidates], np.full((len(nodes), DEGREE), -1)
    for k in range(DEGREE):
        first = away.argmin(axis=1)
        usable = np.isfinite(away[row[:, 0], first])
        if not usable.any():
            break
        out[usable, k] = candidates[row[:, 0], first][usable]
        between = 2 - 2 * np.einsum("qkd,qd->qk", vectors, vectors[row[:, 0], first])
        away[RELAXED**2 * between <= away] = np.inf
        away[row[:, 0], first] = np.inf
    return out


def _padded(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and each one's values in a row padded with -1."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    place = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    out = np.full((len(first), place.max() + 1), -1)
    out[np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys)))), place] = values
    return keys[first], out


def build_graph(points: np.ndarray) -> np.ndarray:
    """Edges of every unit vector, padded with -1."""
    n, rng = len(points), np.random.default_rng(0)
    edges = np.where(rng.random((n, DEGREE)) < 0.5, rng.integers(0, n, (n, DEGREE)), -1)
    for batch in np.array_split(rng.permutation(n), -(-n // _BATCH)):
        found, _ = beam_search(points, edges, points[batch], min(BUILD_BEAM, n))
        edges[batch] = pruned(points, batch, np.concatenate([found, edges[batch]], 1))
        source = np.repeat(batch, DEGREE)[edges[batch].ravel() >= 0]
        target = edges[batch].ravel()[edges[batch].ravel() >= 0]
        if len(target):
            nodes, back = _padded(target, source)
            for part in np.array_split(np.arange(len(nodes)), -(-len(nodes) // _BATCH)):
                edges[nodes[part]] = pruned(points, nodes[part], np.concatenate([edges[nodes[part]], back[part]], 1))
    return edges


def _unit(vectors: pd.Series) -> np.ndarray:
    out = np.array(vectors.tolist(), np.float64)
    scale = np.abs(out).max(axis=1, keepdims=True)  # keeps squares of huge or tiny values finite
    out /= scale
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _indexed(shard: pd.DataFrame) -> pd.DataFrame:
    edges = build_graph(_unit(shard["vector"]).astype(np.float32))
    return shard.assign(node=np.arange(len(shard)), edges=list(edges))


def _searched(k: int, beam: int):
    def run(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(index) and len(queries):
            index = index.sort_values("node")
            exact, wanted = _unit(index["vector"]), _unit(queries["vector"])
            points, edges, ids = exact.astype(np.float32), np.array(index["edges"].tolist()), index["ids"].tolist()
            for start in range(0, len(queries), _BATCH):
                asked = wanted[start : start + _BATCH]
                found, _ = beam_search(points, edges, asked.astype(np.float32), min(beam, len(points)))
                scores = np.einsum("qkd,qd->qk", exact[found], asked)
                for query, nodes, score in zip(queries["id"].iloc[start : start + _BATCH], found, scores, strict=True):
                    pairs = sorted((-s, i) for node, s in zip(nodes, score.tolist(), strict=True) if node >= 0 for i in ids[node] if i != query)
                    out += [(query, i, -s) for s, i in pairs[:k]]
        return pd.DataFrame(out, columns=["query_id", "id", "score"])

    return run


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS, beam: int = SEARCH_BEAM,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the cosine in double precision.

    Every row of ``vectors`` is indexed. ``queries`` has the same columns, and a row is no
    neighbour of its own id. Ties go to the smaller id; with fewer than ``k`` others all are
    returned. Vectors of one direction are one point of the graph, and of their ids only the smallest
    ``k + 1`` can be among the results. Vectors that are null or zero, or hold null or non-finite
    values, take no part, nor do rows without an id; only vectors of one length are compared.
    """
    usable = "vector IS NOT NULL AND id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
    of = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable).distinct()
    direction = F.expr("transform(vector, x -> x / array_max(transform(vector, y -> abs(y))))")
    ranked = of(vectors).withColumn("vector", direction).distinct().withColumn("place", F.expr("row_number() OVER (PARTITION BY vector ORDER BY id)")).where(f"place <= {k + 1}")
    points = ranked.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    count, asked = vectors.count(), saved(of(queries), "queries")
    shards, blocks = 1 + count // shard_rows, 1 + asked.count() // QUERY_BLOCK
    shape = "size(vector) AS width"
    placed = points.selectExpr("vector", "ids", shape, f"pmod(xxhash64(vector), {shards}) AS shard")
    graph = placed.groupBy("width", "shard").applyInPandas(
        _indexed, "vector array<double>, ids array<long>, width int, shard long, node long, edges array<long>"
    )
    graph = saved(graph, "graph").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sent = asked.selectExpr("id", "vector", shape, f"pmod(xxhash64(id), {blocks}) AS block", f"explode(sequence(0L, {shards - 1}L)) AS shard")
    keys = ["width", "shard", "block"]
    graph = graph.withColumn("block", F.col("block").cast("long"))
    found = graph.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(_searched(k, beam), "query_id long, id long, score double")
    best = found.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)")).where(f"rank <= {k}")
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
