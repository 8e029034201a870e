"""Repeated passages against a search for every single string."""

import random
from collections import Counter

import numpy as np
import pytest

from smogline.llm import repeats
from smogline.llm.repeats import SPAN, without_repeats
from smogline.llm.suffixes import suffix_order


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + SPAN] for d in data for i in range(len(d) - SPAN + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - SPAN + 1):
            if seen[d[i : i + SPAN]] > 1:
                gone[i : i + SPAN] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((len(d), int(gone.sum()), runs, bytes(b for b, g in zip(d, gone, strict=False) if not g)))
    return out


def texts():
    rng = random.Random(12)
    fresh = lambda n: "".join(rng.choices("abcdé  \n", k=n))
    passage, long = fresh(700), fresh(3000)
    out = [None, "", "short", fresh(2000), long, long, passage, "x" * 1000, "x" * 450, "The " * 300, "he The " * 5 + "The " * 200]
    out += [fresh(rng.randrange(300)) + passage + fresh(rng.randrange(300)) for _ in range(8)]
    out += [fresh(50) + passage[: SPAN + k] + fresh(50) for k in (-60, -5, 0, 1, 7)]
    for _ in range(12):
        chars = list(long)
        for _ in range(rng.choice([1, 5, 20])):
            chars[rng.randrange(len(chars))] = "#"
        out.append("".join(chars))
    out.append(passage + fresh(90) + passage)
    return out


def test_removed_bytes_match_a_search_for_every_string(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in enumerate(rows)], "doc_id long, text string, size int, key string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert found == dict(enumerate(expected(rows)))


def test_passage_in_more_documents_than_a_shard_holds(spark, monkeypatch):
    rng = random.Random(14)
    fresh = lambda n: "".join(rng.choices("abcdé  \n", k=n))
    passage = fresh(600)
    rows = texts() + [fresh(rng.randrange(200, 300)) + passage + fresh(rng.randrange(200, 300)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    sort = repeats._covered

    def bounded(shard):
        assert shard["size"].sum() < 30_000, "one task sorts all contexts of the passage"
        return sort(shard)

    monkeypatch.setattr(repeats, "SHARD_BYTES", 5000)
    monkeypatch.setattr(repeats, "_covered", bounded)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert found == dict(enumerate(expected(rows)))


def test_repeated_rows_null_ids_and_empty_table(spark):
    rng = random.Random(13)
    a, b = ("".join(rng.choices("abcdefgh", k=500)) for _ in range(2))
    docs = spark.createDataFrame([(1, a), (1, a), (None, b), (None, "x")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(docs).collect()) == [(0, 0), (0, 0), (1, 500), (1, 500)]
    assert without_repeats(docs.limit(0)).collect() == []


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_suffixes_in_order(letters):
    rng = np.random.default_rng(letters)
    for _ in range(300):
        text = rng.integers(97, 97 + letters, rng.integers(1, 60)).astype(np.uint8)
        data = text.tobytes()
        assert suffix_order(text, 10**9).tolist() == sorted(range(len(data)), key=lambda i: data[i:])
