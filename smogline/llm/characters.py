"""Character language models of order four with modified Kneser-Ney smoothing.

Characters fall into ``SYMBOLS`` classes, so that a model is a table of
``SYMBOLS ** 4`` log-probabilities whatever the size of the corpus. Counting runs
over all texts in parallel; the table is small enough to be sent to every task.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.words import portions

SYMBOLS = 48
ORDER = 4
GRAMS = SYMBOLS**ORDER
BREAK, SPACE, LETTER_A, UPPER, DIGIT = 0, 1, 2, 28, 29
_OWN = dict(zip("éèêçäöüßñóíáú", range(34, 47), strict=True))
_PUNCTUATION = dict.fromkeys(".!?", 30) | dict.fromkeys(",;:", 31) | dict.fromkeys("'\"()[]-", 32)
OTHER_MARK, OTHER_LETTER = 33, 47


def _symbol(char: str, cased: bool) -> int:
    if char.isspace():
        return BREAK if char in "\n\r" else SPACE
    if cased and char.isupper():
        return UPPER
    char = char.lower()[:1]
    base = unicodedata.normalize("NFD", char)[:1]
    if char in _OWN:
        return _OWN[char]
    if "a" <= base <= "z":
        return LETTER_A + ord(base) - ord("a")
    if char.isdigit():
        return DIGIT
    return _PUNCTUATION.get(char, OTHER_LETTER if char.isalpha() else OTHER_MARK)


def _alphabet(cased: bool) -> np.ndarray:
    return np.array([_symbol(chr(c), cased) for c in range(0x3000)] + [OTHER_LETTER], np.uint8)


#: Symbol of every code point; the last entry is for all later ones.
CASED, FOLDED = _alphabet(True), _alphabet(False)


def symbols(texts: list[str | None], alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' symbols in one row, three breaks before each text, and where each text starts."""
    texts = [t or "" for t in texts]
    codes = np.frombuffer(("\n\n\n" + "\n\n\n".join(texts) + "\n\n\n").encode("utf-32-le", "replace"), np.uint32)
    starts = 3 + np.concatenate(([0], np.cumsum([len(t) + 3 for t in texts])))
    return alphabet[np.minimum(codes, len(alphabet) - 1)], starts


def grams(row: np.ndarray) -> np.ndarray:
    """At each place from the fourth on, the number of the four symbols that end there."""
    wide = row.astype(np.int32)
    out = wide[:-3] * SYMBOLS
    for k in (1, 2):
        out += wide[k : k - 3]
        out *= SYMBOLS
    out += wide[3:]
    return out


def text_runs(batches: Iterator[pa.RecordBatch], column: int, size: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Slices of the batches with about ``size`` characters of text at most, and these texts."""
    for batch in portions(batches):
        texts, start, total = batch.column(column).to_pylist(), 0, 0
        for k, text in enumerate(texts):
            total += len(text or "")
            if total >= size or k == len(texts) - 1:
                yield batch.slice(start, k + 1 - start), texts[start : k + 1]
                start, total = k + 1, 0


def _counted(alphabet: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        waiting: dict[int, list[np.ndarray]] = {}

        def count(kind: int) -> None:
            found = np.bincount(np.concatenate(waiting.pop(kind)), minlength=GRAMS)
            totals[kind] = totals[kind] + found if kind in totals else found

        for batch, texts in text_runs(batches, 1):
            kinds = batch.column(0).to_numpy(zero_copy_only=False)
            for kind in np.unique(kinds).tolist():
                row, _ = symbols([t for t, k in zip(texts, kinds, strict=True) if k == kind and t], alphabet)
                waiting.setdefault(kind, []).append(grams(row))
                if sum(map(len, waiting[kind])) > 1 << 22:
                    count(kind)
        for kind in list(waiting):
            count(kind)
        for kind, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), kind, np.int32)), pa.array(at.astype(np.int32)), pa.array(total[at])], ["kind", "gram", "n"]
            )

    return run


def count_grams(texts: DataFrame, alphabet: np.ndarray = CASED) -> dict[int, np.ndarray]:
    """Counts of all four-symbol sequences of every ``kind`` of text (columns ``kind`` int, ``text``)."""
    counted = texts.select(F.col("kind").cast("int"), "text").mapInArrow(_counted(alphabet), "kind int, gram int, n long")
    totals = counted.groupBy("kind", "gram").agg(F.sum("n").alias("n")).toPandas()
    out = {}
    for kind, rows in totals.groupby("kind"):
        out[int(kind)] = np.zeros(GRAMS, np.int64)
        out[int(kind)][rows.gram.to_numpy()] = rows.n.to_numpy()
    return out


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney's discounts for counts of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = ((counts == k).sum() for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Natural log-probability of each sequence's last symbol after the first three.

    The highest order uses the counts themselves, each lower order the number of
    different symbols seen before a sequence; all orders are interpolated, down to
    equal shares, so that no symbol is impossible.
    """
    counts = counts.reshape((SYMBOLS,) * ORDER)
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        own = counts
        for k in range(ORDER - order):
            own = (own > 0).sum(axis=0) if k == ORDER - order - 1 else own.sum(axis=0)
        discount = _discounts(own)[np.minimum(own, 3)]
        total = own.sum(axis=-1, keepdims=True)
        kept = np.where(total > 0, discount.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1.0)
        p = np.maximum(own - discount, 0) / np.maximum(total, 1) + kept * p
    return np.log(p).astype(np.float32).ravel()


def mean_losses(docs: DataFrame, models: dict[str, np.ndarray], alphabet: np.ndarray = CASED) -> DataFrame:
    """``docs`` (``doc``, ``text``) to ``doc``, ``n_tokens`` and each model's mean loss in nats a character.

    The loss of an empty or null text is null. A line break stands before the first character.
    """
    names = list(models)
    tables = docs.sparkSession.sparkContext.broadcast(np.stack([models[n] for n in names]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_runs(batches, 1):
            row, starts = symbols(texts, alphabet)
            at = grams(row)
            lengths = np.diff(starts) - 3
            columns = [batch.column(0), pa.array(lengths)]
            for table in tables.value:
                sums = np.concatenate(([0.0], np.cumsum(table[at], dtype=np.float64)))
                first = starts[:-1] - 3
                loss = (sums[first] - sums[first + lengths]) / np.maximum(lengths, 1)
                columns.append(pa.array(loss, mask=lengths == 0))
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_tokens", *names])

    kind = dict(docs.dtypes)["doc"]
    return docs.select("doc", "text").mapInArrow(run, f"doc {kind}, n_tokens long, " + ", ".join(f"{n} double" for n in names))
