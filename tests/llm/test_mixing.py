"""Rates that bring the domains of a mix to their target shares."""

import random

import pytest
from pyspark.sql import functions as F

from smogline.llm.mixing import labelled_sample, mixed, mixing_rates

SHARES = {"a": 0.4, "b": 0.4, "c": 0.2}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(10)
    words = {d: [f"{d}{i}" for i in range(200)] for d in "abc"}
    rows = []
    for i in range(900):
        domain = "aaaaaabbc"[i % 9]
        other = rng.choice("abc")
        k = rng.randrange(5, 200)
        text = rng.choices(words[domain], k=k) + (rng.choices(words[other], k=k // 2) if i % 5 == 0 else [])
        rows.append((i, " ".join(text), domain, 1, 2.0))
    rows += [(1000, None, "a", 1, 2.0), (1001, "", None, 1, 2.0), (None, "a1 a2", "a", 1, 2.0), (3, rows[3][1], "a", 1, 2.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens int, rate double")


@pytest.mark.parametrize("least", [1.0, 0.0])
def test_expected_tokens_meet_the_target_shares(docs, least):
    labelled = labelled_sample(docs, docs.where("doc_id < 450").select("doc_id"), "lang")
    rates = mixing_rates(docs, labelled, SHARES, least=least).collect()
    assert len(rates) == 904 and min(r.rate for r in rates) >= least
    tokens = [sum(r.n_tokens * r.rate * r.posterior[k] for r in rates) for k in range(3)]
    assert [t / sum(tokens) for t in tokens] == pytest.approx([0.4, 0.4, 0.2], abs=0.01)
    assert sum(r.copies for r in rates) == pytest.approx(sum(r.rate for r in rates), rel=0.05)
    assert all(abs(r.copies - r.rate) < 1 for r in rates)


def test_mixed_rows_keep_their_columns(docs):
    labelled = labelled_sample(docs, docs.select("doc_id"), "lang")
    rows = mixed(docs, labelled, SHARES)
    assert rows.columns == docs.columns
    assert rows.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    shares = dict(rows.groupBy("lang").agg(F.sum(F.size(F.split("text", " ")))).collect())
    assert shares["b"] > 1.5 * dict(docs.groupBy("lang").agg(F.sum(F.size(F.split("text", " ")))).collect())["b"]


def test_empty_table_and_no_labels(docs):
    none = docs.select("text", F.col("lang").alias("domain")).limit(0)
    assert mixing_rates(docs.limit(0), none, SHARES).collect() == []
    assert len(mixing_rates(docs, none, SHARES).collect()) == 904
