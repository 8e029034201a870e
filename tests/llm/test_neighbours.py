"""Nearest neighbours against brute force, with odd vectors."""

import numpy as np

from smogline.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int, score string"


def test_recall_exact_scores_and_order(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 24))
    x = np.concatenate([centres[rng.integers(0, 8, 1500)] + 0.05 * rng.normal(size=(1500, 24)), rng.normal(size=(500, 24))]).astype(np.float32)
    x[700:900] = x[700]  # many copies of one vector
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    df = spark.createDataFrame(rows + [(5000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(None, [1.0] * 24, 1, "x"), rows[9]], SCHEMA)
    found = nearest_neighbours(df, df.where("vec_id % 20 = 0"), shard_rows=600).toPandas()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = total = 0
    assert set(found.query_id) == set(range(0, 2000, 20))
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        cosines = unit @ unit[query]
        assert list(own["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(own.score, cosines[own.vec_id], atol=1e-12)
        cosines[query] = -2
        best = np.lexsort((np.arange(2000), -cosines.round(12)))[:5]
        hits, total = hits + len(set(best) & set(own.vec_id)), total + 5
    assert hits / total >= 0.95


def test_few_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 1, "x"), (2, [2.0, 0.0], 1, "x"), (3, [0.0, 1.0], 1, "x")], SCHEMA)
    rows = sorted(tuple(r) for r in nearest_neighbours(df, df).collect())
    assert rows == [(1, 1, 2, 1.0), (1, 2, 3, 0.0), (2, 1, 1, 1.0), (2, 2, 3, 0.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).collect() == []


def test_parallel_vectors_tie_and_the_smallest_ids_win(spark):
    rows = [(i, [2.0**-i, 2.0 ** (1 - i)], 1, "x") for i in range(300)] + [(1000, [1.0, 2.5], 1, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int, score string")
    found = nearest_neighbours(df, df.where("vec_id IN (7, 250, 1000)")).collect()
    near = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (7, 250, 1000)}
    assert near == {7: [0, 1, 2, 3, 4], 250: [0, 1, 2, 3, 4], 1000: [0, 1, 2, 3, 4]}
