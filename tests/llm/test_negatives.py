"""Hard negatives against a plain search of all rows, with ties, repeats and odd vectors."""

import math

import numpy as np
import pytest

from smogline.llm.negatives import bit_planes, from_planes, hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string"


def plain_search(rows, every, positives, negatives):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows]
    out = []
    for anchor, own, label in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            usable = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out += [(anchor, positive, n + 1, s[1], -score, -s[0]) for n, s in enumerate(usable[:negatives])]
    return out


@pytest.mark.parametrize("kind", [np.int32, np.int64])
def test_table_scores_are_inner_products(kind):
    rng = np.random.default_rng(0)
    anchors, rows = rng.integers(-256, 256, (7, 21)), rng.integers(-256, 256, (50, 21))
    packed = bit_planes(anchors, 9)
    assert (from_planes(packed)[:, :21] == anchors).all()
    assert (scores(subset_sums(from_planes(packed), kind), bit_planes(rows, 9)) == anchors @ rows.T).all()


def test_equals_plain_search_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    x = (rng.integers(-3, 4, (400, 10)) / 4).astype(np.float32)  # many equal scores
    x[50:90] = x[50]
    rows = [(int(i) * 3, v.tolist(), int(label)) for i, v, label in zip(rng.permutation(400), x, rng.choice(5, 400, p=[0.6, 0.1, 0.1, 0.1, 0.1]), strict=True)]
    odd = [(9000, None, 1), (9010, [0.5] * 10, None), (9020, [None] + [1.0] * 9, 1), (9030, [float("nan")] * 10, 1), (9040, [float("-inf")] * 10, 1), (9050, [], 1), (None, [1.0] * 10, 1), (9060, [1.0], 1)]
    df = spark.createDataFrame([(*r, "a", "b") for r in rows + odd + rows[:5]], SCHEMA)
    found = hard_negatives(df, "vec_id % 10 = 0", block_rows=90)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(rows, 10, 5, 3))
    assert found.count() > 100


def test_few_rows_empty_table_and_huge_values(spark):
    df = spark.createDataFrame([(0, [1.0], 1, "", ""), (1, [1.0], 1, "", ""), (2, [0.75], 2, "", "")], SCHEMA)
    assert [tuple(r) for r in hard_negatives(df, "vec_id = 0").collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert hard_negatives(df, "vec_id = 5").collect() == []
    assert hard_negatives(df.limit(0), "vec_id = 0").collect() == []
    with pytest.raises(ValueError, match="smaller scale"):
        hard_negatives(spark.createDataFrame([(0, [1e30], 1, "", "")], SCHEMA), "vec_id = 0")
