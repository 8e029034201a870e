"""Components of similar documents against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from smogline.llm import jaccard
from smogline.llm.jaccard import block_keys, jaccard_components
from smogline.llm.words import shingle_sets

SCHEMA = "doc_id long, text string, size int, component string"


def shingles(text):
    words = [w for w in (text or "").translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(rows):
    sets = {d: shingles(t) for d, t in rows}
    component = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    return {(d, len(sets[d]), component[d]) for d in sets}


def texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    out = [None, "", " \n\t ", "one", "One", "one two three", "one two three four", "É é", "é é", "a b c d e", "A b c d e"]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([5, 8, 12, 30, 60, 90, 400, 1500]))
        out.append(" ".join(words))
        for _ in range(rng.choice([0, 1, 4])):
            for _ in range(max(1, int(len(words) * rng.choice([0.002, 0.01, 0.02, 0.03])))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                words += rng.choices(vocabulary, k=len(words) // 20)
            out.append(" ".join(words))
    return out


def test_components_match_comparison_of_all_pairs(spark):
    rows = list(enumerate(texts()))
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], SCHEMA)
    found = {tuple(r) for r in jaccard_components(df).collect()}
    assert found == expected(rows)
    assert len({c for _, _, c in found}) < len(rows) - 30


def test_large_family_is_not_compared_all_against_all(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(200)]
    rows = texts()
    for k in range(300):
        own = words[:170] + [f"v{i}" for i in range(30)] if k % 10 == 0 else list(words)  # shares blocks, but isn't similar
        own[rng.randrange(170)] = f"x{k}"
        rows.append(" ".join(own))
    rows = list(enumerate(rows))
    moved, links = spark.sparkContext.accumulator(0), jaccard._links

    def counted(percent):
        run = links(percent)

        def count(members):
            moved.add(len(members))
            return run(members)

        return count

    monkeypatch.setattr(jaccard, "_TILE_DOCS", 20)
    monkeypatch.setattr(jaccard, "_links", counted)
    found = {tuple(r) for r in jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == expected(rows)
    assert moved.value < 6 * len(rows)


def test_blocks_of_a_large_family_are_picked_once(spark, monkeypatch):
    words = [f"w{i}" for i in range(200)]
    rows = [(k, " ".join([*words[:k], f"x{k}", *words[k + 1 :]])) for k in range(60)]
    picked, near = [], jaccard._near_representatives

    def watched(members, blocks):
        picked.append((blocks._jdf.queryExecution().optimizedPlan().toString(), blocks.count(), blocks.select("a", "b").distinct().count()))
        return near(members, blocks)

    monkeypatch.setattr(jaccard, "_TILE_DOCS", 20)
    monkeypatch.setattr(jaccard, "_near_representatives", watched)
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}
    [(plan, count, different)] = picked
    assert "Join" not in plan  # it is read more than once
    assert count == different  # however many keys there are


def test_keys_shared_with_one_document_are_one_row():
    keys, docs = [7, 8, 9, 7, 8, 9, 9, 5, 6, 6], [1, 1, 1, 2, 2, 2, 3, 3, 3, 4]
    packed = jaccard._packed(np.array(keys, np.uint64), 1, docs=np.array(docs))
    found = {(r["a"], r["b"]): sorted(r["keys"]) for r in jaccard._shared_keys(pa.Table.from_batches([packed])).to_pylist()}
    assert found == {(1, 1): [7, 8, 9], (2, 1): [7, 8, 9], (3, 1): [9], (3, 3): [6], (4, 3): [6]}
    lone = jaccard._packed(np.array([7, 8], np.uint64), 1, docs=np.array([1, 2]))
    assert jaccard._shared_keys(pa.Table.from_batches([lone])).num_rows == 0


def test_only_blocks_with_several_components_leave_their_shard():
    keys = [[7, 8, 9], [7, 8], [8, 9], [5]]
    known = pa.record_batch({"a": pa.array([1, 2, 3, 4]), "component": pa.array([1, 1, 3, 4]), "keys": pa.array(keys, pa.list_(pa.int64()))})
    packed = pa.Table.from_batches(jaccard._with_components(1)(iter([known])))
    assert packed.num_rows == 1  # however many keys there are
    found = {tuple(row.values()) for row in jaccard._mixed_blocks(packed).to_pylist()}
    assert found == {(1, 1, 1), (2, 1, 1), (3, 1, 3)}


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_similar_sets_share_a_block(percent):
    rng = np.random.default_rng(3)
    for n in [6, 7, 8, 13, 14, 30, 48, 49, 50, 57, 72, 73, 110, 500, 3000]:
        for _ in range(60):
            common = int(rng.integers(n * percent // 100, n + 1))
            x = rng.integers(0, 2**63, n * 2, dtype=np.uint64) * np.uint64(2)
            a = np.unique(x[:n])
            extra = int(rng.integers(0, n * 100 // percent - n + 1))
            b = np.unique(np.concatenate([x[:common], x[n : n + extra]]))
            both = len(np.intersect1d(a, b))
            if 100 * both >= percent * (len(a) + len(b) - both) and both < max(len(a), len(b)):
                assert len(np.intersect1d(block_keys(a, percent), block_keys(b, percent)))


@pytest.mark.parametrize("percent", [80, 85])
def test_keys_grow_with_the_set_only(percent):
    rng = np.random.default_rng(4)
    for n in [60, 200, 1000, 5000, 20000]:
        keys = [len(block_keys(np.unique(rng.integers(0, 2**64, n, dtype=np.uint64)), percent)) for _ in range(20)]
        assert np.mean(keys) < 3 * n


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, "A b c  d\ne")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in jaccard_components(df).collect()) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert jaccard_components(df.limit(0)).collect() == []


def test_shingles_do_not_cross_texts():
    sizes = [len(x) for x in shingle_sets(pa.array(["a b c", None, "d e f g h", "a b c"]), 4)]
    assert sizes == [1, 0, 2, 1]
