"""Restoring disguised words, and held-out accuracy of toxicity scores.

All texts and the toxic word ("grumblar") are made up for the test.
"""

import random

import numpy as np
import pytest

from smogline.llm.characters import FOLDED, GRAMS, grams, log_probabilities, symbols
from smogline.llm.toxicity import _suspicious, restorer, toxicity_scores

SCHEMA = "doc_id long, text string, score double, label string"


@pytest.fixture(scope="module")
def restore():
    text = "the idiot and the clown said hello to a stupid moron in the little garden. " * 50
    row, _ = symbols([text], FOLDED)
    return restorer(log_probabilities(np.bincount(grams(row), minlength=GRAMS)))


@pytest.mark.parametrize(
    "disguised, plain",
    [("1d10t", "idiot"), ("$tup1d", "stupid"), ("m0r0n", "moron"), ("i d i o t", "idiot"), ("c-l-o-w-n", "clown"), ("moroooon", "moron"), ("heeellooo", "hello"),
     ("idi07", "idiot"), ("clow" + "n" * 90, "clown"), ("m" + "0" * 60 + "ron", "moron"), (" ".join("theidiotandtheclownsaidhello"), "the idiot and the clown said hello")],
)
def test_restores_disguised_words(restore, disguised, plain):
    assert restore(f"you {disguised}, there") == f"you {plain}, there"


@pytest.mark.parametrize("text", ["hello little clown", "the 3 gardens of 1984", "stupid$$$ hello###", "hello! moron!!!1", "a b", ""])
def test_leaves_plain_text_alone(restore, text):
    assert restore(text) == text


def test_every_disguised_word_is_looked_at():
    for text in ["idi07", "a idi07", "moro7 b", "clo$", "x clownnn"]:
        assert len(_suspicious(np.frombuffer(f"\n{text}\n".encode(), np.uint8))), text


def test_scores_on_unseen_documents(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abdegilmnorstu", k=rng.randrange(3, 8))) for _ in range(500)]
    forms = ["grumblar"] * 6 + ["grumb1ar", "g r u m b l a r", "GRUMBLAR", "grummmblar"]
    table, labels = [], []
    for i in range(600):
        text = rng.choices(words, k=rng.randrange(20, 200))
        if i % 3 == 0:
            text.insert(rng.randrange(len(text)), forms[i // 3 % 10] if i >= 300 else "grumblar")
        table.append((i, " ".join(text), 0.5, "z"))
        if i < 300:
            labels.append((i, int(i % 3 == 0)))
    table += [(700, None, 0.5, "z"), (701, "", 0.5, "z"), (702, "word " * 30_000, 0.5, "z"), (None, "grumblar", 0.5, "z"), (5, table[5][1], 0.5, "z")]
    docs, known = spark.createDataFrame(table, SCHEMA), spark.createDataFrame([*labels, (None, 1), (1, None)], "doc_id long, toxic int")
    scores = [tuple(r) for r in toxicity_scores(docs, known).collect()]
    assert len(scores) == len(table)
    by_id = dict(scores)
    wrong = [i for i in range(300, 600) if (by_id[i] >= 0.5) != (i % 3 == 0)]
    assert len(wrong) <= 3, wrong
    assert by_id[700] == by_id[701] < 0.5 and by_id[702] < 0.5 <= by_id[None]


def test_without_toxic_examples_or_rows(spark):
    docs = spark.createDataFrame([(1, "a word", 0.5, "z")], SCHEMA)
    known = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert [tuple(r) for r in toxicity_scores(docs, known).collect()] == [(1, 0.0)]
    assert toxicity_scores(docs.limit(0), known.limit(0)).collect() == []
