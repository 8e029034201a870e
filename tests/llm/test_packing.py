"""Packed sequences: exact ids, no gaps or overlaps, and few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from smogline.llm.packing import best_fit, pack, packed_documents


def gapless(rows, length):
    sequences = defaultdict(list)
    for sequence, offset, size in rows:
        sequences[sequence].append((offset, size))
    for places in sequences.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= length
    return len(sequences)


def test_best_fit_takes_the_fullest_bin():
    bins = best_fit(np.array([5, 6, 4, 3, 2]), 10)
    assert bins[1] == bins[2] and bins[0] == bins[3] == bins[4]


def test_rounds_over_many_partitions_stay_near_the_bound(spark):
    rng = random.Random(8)
    sizes = [rng.choice([rng.randrange(1, 100), rng.randrange(1, 400), 100]) % 101 for _ in range(4000)]
    sizes = [s or 1 for s in sizes]
    pieces = spark.createDataFrame(list(enumerate(sizes)), "item long, length long")
    rows = pack(pieces, length=100, items_a_task=500).collect()
    assert sorted(r.item for r in rows) == list(range(4000))
    used = gapless([(r.sequence_id, r.offset, sizes[r.item]) for r in rows], 100)
    assert used <= 1.02 * sum(sizes) / 100 + 1
    assert pack(pieces.limit(0), length=100).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pieces_hold_the_documents_ids(spark):
    from tokenizers import Tokenizer

    words = ["Hello", " world", "\n\n", "  ", "don't", " 12345", "日本", "é", "<|endoftext|>", "\t", " naïve", "!!!", "ſ"]
    rng = random.Random(9)
    texts = [None, "", "a", "x" * 5000] + ["".join(rng.choices(words, k=k)) for k in (3, 50, 700, 1022, 4000, 9000)]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece int, length int")
    rows = packed_documents(docs).collect()
    gapless([(r.sequence_id, r.offset, r.length) for r in rows], 1024)
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 1024 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("text", [" ", "\n", "a"])
def test_long_runs_of_one_character_are_encoded(text):
    from tokenizers import Tokenizer

    from smogline.llm.packing import Vocabulary

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    long = f"before{text * 2_000_000}after"
    assert Vocabulary(path).encoder()(long).tolist() == Tokenizer.from_file(path).encode(long, add_special_tokens=False).ids
