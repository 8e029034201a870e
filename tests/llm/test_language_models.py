"""Character models, cross-entropy difference and perplexity bounds."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from smogline.llm.characters import CASED, GRAMS, SYMBOLS, count_grams, grams, log_probabilities, mean_losses, symbols
from smogline.llm.crossentropy import cross_entropy_difference
from smogline.llm.quality import perplexity_scores

SCHEMA = "doc_id long, text string, lang string, n int, kind string, id int"


def rows(rng, n, alphabet, start=0):
    return [(start + i, "".join(rng.choices(alphabet, k=rng.randrange(60, 300))), "xx", 1, "y", 7) for i in range(n)]


def test_probabilities_sum_to_one_and_prefer_what_was_seen():
    row, _ = symbols(["the cat sat on the mat. " * 20, "Über 12 Öfen\n"], CASED)
    table = np.exp(log_probabilities(np.bincount(grams(row), minlength=GRAMS)).astype(float)).reshape(-1, SYMBOLS)
    assert np.allclose(table.sum(axis=1), 1, atol=1e-5)
    t, h, e, q = (int(CASED[ord(c)]) for c in "theq")
    context = (1 * SYMBOLS + t) * SYMBOLS + h
    assert table[context, e] > 0.9 > 0.01 > table[context, q] > 0
    empty = log_probabilities(np.zeros(GRAMS, np.int64))
    assert np.allclose(empty, -math.log(SYMBOLS))


def test_counts_and_losses_against_plain_python(spark):
    texts = ["abab", None, "", "The End.", "abab", "x" * 3000, "né\tà 日本 𝛼"]
    df = spark.createDataFrame([(i, i % 2, t) for i, t in enumerate(texts)], "doc long, kind int, text string")
    expected = Counter()
    for i, t in enumerate(texts):
        if t:
            row = [0, 0, 0, *(int(CASED[min(ord(c), len(CASED) - 1)]) for c in t), 0, 0, 0]
            for k in range(3, len(row)):
                a, b, c, d = row[k - 3 : k + 1]
                expected[i % 2, ((a * SYMBOLS + b) * SYMBOLS + c) * SYMBOLS + d] += 1
    counts = count_grams(df)
    found = Counter({(k, int(g)): int(n[g]) for k, n in counts.items() for g in np.flatnonzero(n)})
    for key, n in expected.items():
        assert abs(found[key] - n) <= 1 or key[1] == 0  # breaks between texts depend on how these are batched
    table = log_probabilities(sum(counts.values()))
    for r in mean_losses(df, {"loss": table}).collect():
        t = texts[r.doc] or ""
        assert r.n_tokens == len(t)
        row = [0, 0, 0, *(int(CASED[min(ord(c), len(CASED) - 1)]) for c in t)]
        loss = [-table[((row[k - 3] * SYMBOLS + row[k - 2]) * SYMBOLS + row[k - 1]) * SYMBOLS + row[k]] for k in range(3, len(row))]
        assert r.loss == (pytest.approx(np.mean(loss), rel=1e-4) if loss else None)


def test_difference_ranks_target_like_texts_first(spark):
    rng = random.Random(2)
    table = rows(rng, 60, "abcde ") + rows(rng, 200, "vwxyz ", 100) + [(900, None, None, 1, "y", 7), (901, "", "xx", 1, "y", 7)]
    docs = spark.createDataFrame(table, SCHEMA)
    scores = {r.doc_id: r for r in cross_entropy_difference(docs, docs.where("doc_id < 30")).collect()}
    assert len(scores) == len(table)
    assert max(scores[i].difference for i in range(30, 60)) < min(scores[i].difference for i in range(100, 300))
    assert scores[900].difference is None and scores[901].n_tokens == 0
    assert cross_entropy_difference(docs.limit(0), docs.limit(0)).collect() == []


def test_junk_and_repetition_fall_outside_the_bounds(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(60)]
    prose = [(i, " ".join(rng.choices(words, k=120)), "xx" if i % 2 else None, 1, "y", 7) for i in range(200)]
    odd = [(500, "#%&*" * 50, "xx", 1, "y", 7), (501, "aaaa" * 100, None, 1, "y", 7), (502, None, "xx", 1, "y", 7), (503, prose[5][1], "new", 1, "y", 7)]
    docs = spark.createDataFrame(prose + odd, SCHEMA)
    kept = {r.doc_id: r.keep for r in perplexity_scores(docs, docs.where("doc_id < 200"), low=0.0, high=1.0).collect()}
    assert len(kept) == 204 and sum(kept[i] for i in range(200)) == 200
    assert not (kept[500] or kept[501] or kept[502]) and kept[503]
    assert perplexity_scores(docs.limit(0), docs.limit(0)).collect() == []


def prose_and_shuffled_prose(spark):
    """240 texts, and from 1000 on the first 40 of them with their words in random order."""
    rng = random.Random(4)
    follows = {w: rng.sample(range(80), 3) for w in range(80)}  # made-up grammar: three words can follow each word
    names = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(80)]

    def prose():
        at, out = rng.randrange(80), []
        for _ in range(150):
            out.append(names[at])
            at = rng.choice(follows[at])
        return out

    texts = [prose() for _ in range(240)]
    table = [(i, " ".join(t), "xx", 1, "y", 7) for i, t in enumerate(texts)]
    table += [(1000 + i, " ".join(rng.sample(t, len(t))), "xx", 1, "y", 7) for i, t in enumerate(texts[:40])]
    return spark.createDataFrame(table, SCHEMA)


def test_words_in_random_order_are_unlike_the_target(spark):
    docs = prose_and_shuffled_prose(spark)
    loss = {r.doc_id: r.target_loss for r in cross_entropy_difference(docs, docs.where("doc_id < 200")).collect()}
    assert max(loss[i] for i in range(240)) < min(loss[1000 + i] for i in range(40))


def test_words_in_random_order_are_not_ordinary(spark):
    docs = prose_and_shuffled_prose(spark)
    found = {r.doc_id: r for r in perplexity_scores(docs, docs.where("doc_id < 200"), low=0.0, high=1.0).collect()}
    assert max(found[i].perplexity for i in range(240)) < min(found[1000 + i].perplexity for i in range(40))
    assert not any(found[1000 + i].keep for i in range(40))
