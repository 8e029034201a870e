"""Fingerprints against exact shingle sets."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from smogline.llm import fingerprints as fp
from smogline.llm.queries import document_fingerprints


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_against_exact_sets(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    base = rng.choices(words, k=4000)
    pairs = [(" ".join(base), " ".join(base[:k] + rng.choices(words, k=4000 - k))) for k in (4000, 3000, 2000, 400)]
    pairs += [(" ".join(base), " ".join(base[:1000])), ("a b", "a b"), ("", ""), ("", "a b c"), ("a b c d e f", "a b c d e g")]
    a, b = fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))
    df = spark.createDataFrame(pairs, "a string, b string").select("a", "b", a.alias("x"), b.alias("y"))
    x, y = F.col("x"), F.col("y")
    for r in df.select("a", "b", fp.resemblance(x, y).alias("r"), fp.containment(y, x).alias("c"), fp.distinct_shingles(x).alias("n")).collect():
        s, t = shingles(r.a), shingles(r.b)
        assert r.r == pytest.approx(len(s & t) / len(s | t) if s | t else 1, abs=0.1)
        assert r.c == pytest.approx(len(s & t) / len(t) if t else 1, abs=0.2)
        assert r.n == pytest.approx(len(s), rel=0.25)


def test_merged_parts_equal_the_whole(spark):
    parts = [" ".join(f"{p}{i}" for i in range(300)) for p in "ab"]
    border = " ".join([*parts[0].split()[-4:], *parts[1].split()[:4]])
    df = spark.createDataFrame([(*parts, border)], "a string, b string, c string")
    a, b, c, whole = (fp.fingerprint(x) for x in (F.col("a"), F.col("b"), F.col("c"), F.concat_ws(" ", "a", "b")))
    row = df.select(a.alias("a"), b.alias("b"), c.alias("c"), whole.alias("w")).select(
        fp.merged(fp.merged(F.col("a"), F.col("b")), F.col("c")).alias("m"), "w"
    )
    assert row.where("m = w").count() == 1


@pytest.mark.parametrize("ids", [[5], [3, 1, 2], [-(2**62), 2**62, 0, 7], list(range(0, 9000, 3))])
def test_edited_text_takes_the_next_documents_start(spark, tmp_path, ids):
    text = {i: None if i % 7 == 0 else "é" * (k % 5) + f" {i} " * (k % 4) for k, i in enumerate(ids)}
    spark.createDataFrame([(i, t, 9) for i, t in text.items()], "doc_id long, text string, part int").write.parquet(f"{tmp_path}/documents.parquet")
    order = sorted(ids)
    found = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == len(ids)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        own, other = text[i] or "", text[after] or ""
        edited = own[: len(own) - len(own) // 2] + other[: len(own) // 2]
        assert found[i].n_chars == len(own)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i].fingerprint == found[after].fingerprint) == (shingles(own) == shingles(other))


def test_a_far_off_id_leaves_the_ranges_even(spark):
    ids = spark.range(20_000).union(spark.createDataFrame([(10**15,)], "id long"))
    docs = ids.selectExpr("id AS doc_id", "CAST(id AS STRING) AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = fp.compare_with_next(docs).select(F.spark_partition_id().alias("task"), "next_sketch").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    counts = Counter(r.task for r in tasks)
    assert sum(counts.values()) == 20_001 and max(counts.values()) < 15_000


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fp.compare_with_next(empty).collect() == []
