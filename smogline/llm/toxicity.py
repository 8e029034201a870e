"""Toxicity scores that see through disguised spelling.

Words written with digits for letters, with letters set apart or repeated are read
as noisy forms of ordinary ones: a lattice holds the letters that each character may
stand for, and the best path under a character language model of the whole corpus
restores the word. A classifier of word beginnings, learned from labelled documents,
then scores the restored text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.characters import FOLDED, ORDER, SPACE, SYMBOLS, count_grams, log_probabilities, text_runs
from smogline.llm.storage import saved
from smogline.llm.words import SEPARATOR, SpanHashes, distinct, joined

#: At most so many labelled documents train the classifier.
TRAINING_DOCS = 40_000
#: A word beginning counts if so many toxic documents have it (or one in 200 of them)
#: and it is so many times (natural logarithm) as frequent in toxic as in other ones.
LEAST_DOCS, LEAST_ODDS = 4, 3.0

#: Letters that a character may stand for, besides itself.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
_SIGNS = re.escape("".join(STANDS_FOR))
_LETTER = r"[^\W\d_]"
_DISGUISED = re.compile(
    rf"(?<![\w{_SIGNS}])(?:(?=[\w{_SIGNS}]*{_LETTER})[\w{_SIGNS}]*(?:[{_SIGNS}]{_LETTER}|{_LETTER}[{_SIGNS}]|({_LETTER})\1\1)[\w{_SIGNS}]*"
    rf"|{_LETTER}(?:([ .*_-]){_LETTER}(?:\2{_LETTER})+)(?!\w))"
)
_REPEATS = re.compile(r"(.)\1+")
_APART_LETTERS = re.compile(rf"{_LETTER}[ .*_-]{_LETTER}(?:[ .*_-]{_LETTER})+")
_LONGEST = 40  # longer runs, repeats aside, are keys and encoded data, not words
_REPEAT_COST, _SIGN_COST = 0.5, 0.5


def restorer(model: np.ndarray):
    """A function that replaces the disguised words of a lower-case text by their most likely reading."""

    def loss(state: tuple[int, int, int], symbol: int) -> float:
        return -float(model[((state[0] * SYMBOLS + state[1]) * SYMBOLS + state[2]) * SYMBOLS + symbol])

    def decode(word: str) -> str:
        apart = _APART_LETTERS.fullmatch(word) is not None  # may be several words
        letters = [c for c in word if c not in " .*_-"]
        marks = max(k for k, c in enumerate(letters) if c.isalpha()) + 1
        # A path's text is a chain of readings, so that long phrases cost no copies.
        paths: dict[tuple, tuple[float, tuple | None]] = {(0, 0, 0): (0.0, None)}
        ended: list[tuple[float, tuple | None]] = []
        k = 0
        while k < len(letters):
            if k >= marks:  # the rest may be marks after the word
                ended += [(cost + _SIGN_COST + loss(state, SPACE), text) for state, (cost, text) in paths.items()]
            run = 1
            while k + run < len(letters) and letters[k + run] == letters[k]:
                run += 1
            char = letters[k]
            readings = [(c, _SIGN_COST) for c in STANDS_FOR.get(char, "")] or [(char, 0.0)]
            if apart and k:
                readings += [(" " + c, extra) for c, extra in readings]
            after: dict[tuple, tuple[float, tuple | None]] = {}
            for state, (cost, text) in paths.items():
                for reading, extra in readings:
                    for times in range(1, min(run, 2) + 1):
                        now, total = state, cost + extra + (_REPEAT_COST if times < run else 0.0)
                        new = reading + reading[-1] * (times - 1)
                        for c in new:
                            s = int(FOLDED[min(ord(c), len(FOLDED) - 1)])
                            total += loss(now, s)
                            now = (now[1], now[2], s)
                        if now not in after or total < after[now][0]:
                            after[now] = (total, (text, new))
            paths, k = after, k + run
        ended += [(cost + loss(state, SPACE), text) for state, (cost, text) in paths.items()]
        text, parts = min(ended, key=lambda path: path[0])[1], []
        while text:
            text, part = text
            parts.append(part)
        return "".join(reversed(parts))

    cached = lru_cache(maxsize=200_000)(decode)

    def restored(m: re.Match) -> str:
        word = _REPEATS.sub(lambda r: r[0][:3], m[0])  # more repeats read alike
        if len(word) <= _LONGEST:
            new = cached(word)
        elif m[2] or len(_REPEATS.sub(r"\1", word)) <= _LONGEST:
            new = decode(word)
        else:
            return m[0]
        plain = m[0].startswith(new) and not any(c.isalpha() for c in m[0][len(new) :])
        return m[0] if plain else new  # marks after a plain word stay

    return lambda text: _DISGUISED.sub(restored, text)


_BYTES = np.arange(256)
_SMALL_LETTER = (_BYTES >= 97) & (_BYTES <= 122)
_PLAIN_LETTER = _SMALL_LETTER | ((_BYTES >= 65) & (_BYTES <= 90))
_WORD = _PLAIN_LETTER | (_BYTES >= 128)
_SIGN = np.isin(_BYTES, [ord(c) for c in STANDS_FOR if ord(c) < 128] + [0xAC])
_APART = np.isin(_BYTES, [ord(c) for c in " .*_-"])
_BEGINNINGS = (3, 4, 5, 6, 8)


def _suspicious(data: np.ndarray) -> np.ndarray:
    """Places of a buffer near which a disguised word may stand."""
    data = np.append(data, np.full(3, SEPARATOR, np.uint8))
    letter, word, sign = _PLAIN_LETTER[data], _WORD[data], _SIGN[data]
    signs = (sign[:-3] & word[1:-2]) | (word[:-3] & sign[1:-2])
    repeats = letter[:-3] & (data[:-3] == data[1:-2]) & (data[:-3] == data[2:-1])
    apart = ~word[:-3] & letter[1:-2] & _APART[data[2:-1]] & letter[3:]
    apart[:-2] &= apart[2:]  # two single letters in a row
    apart[-2:] = False
    return np.flatnonzero(signs | repeats | apart)


def _restored(texts: list[str | None], restore) -> pa.Array:
    """The texts with their disguised words restored."""
    texts = [t or "" for t in texts]
    for first, data, begins in joined(pa.array(texts, pa.large_string())):
        for k in set(np.searchsorted(begins, _suspicious(data), "right").tolist()):
            at = first + min(max(k - 1, 0), len(begins) - 2)
            texts[at] = restore(texts[at].lower())
    return pa.array(texts, pa.large_string())


def _word_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every word starts, and hashes of its beginnings and of the whole word (0: none)."""
    inside = _WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    hashes = SpanHashes(data)
    out = np.zeros((len(_BEGINNINGS) + 1, len(starts)), np.uint64)
    for k, length in enumerate(_BEGINNINGS):
        long = np.flatnonzero(ends - starts > length)
        out[k, long] = hashes.of(starts[long], starts[long] + length)
    out[-1] = hashes.of(starts, ends) + np.uint64(1)
    return starts, out


def _document_counts(known: np.ndarray | None):
    """How many documents have each feature; ``known``: only these (sorted)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_runs(batches, 0, 1 << 22):
            found = []
            for _, data, begins in joined(pa.array([t or "" for t in texts], pa.large_string())):
                starts, features = _word_features(data)
                bounds = np.searchsorted(starts, begins)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    own = distinct(features[:, a:b].ravel())
                    found.append(own if known is None else own[_position(known, own) >= 0])
            values = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)
            at = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(values[at].view(np.int64)), pa.array(np.diff(np.append(at, len(values))))], ["feature", "n"])

    return run


def _position(known: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Index of each feature in ``known`` (sorted), or -1."""
    at = np.minimum(np.searchsorted(known, features), max(len(known) - 1, 0))
    return np.where(known[at] == features, at, -1) if len(known) else np.full(features.shape, -1)


class Markers:
    """Features that tell toxic documents, with their log-odds."""

    def __init__(self, features: np.ndarray, odds: np.ndarray):
        order = np.argsort(features)
        self.features, self.odds = features[order], odds[order]
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self._slot(self.features)] = True

    @staticmethod
    def _slot(features: np.ndarray) -> np.ndarray:
        return (features >> np.uint64(44)).astype(np.int64)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """For each text: a constant, total and greatest log-odds of its words, and their density."""
        rows = []
        for _, data, begins in joined(texts):
            starts, features = _word_features(data)
            kind, word = np.nonzero(self._maybe[self._slot(features)])
            at = _position(self.features, features[kind, word])
            odds = np.zeros(len(starts))
            np.maximum.at(odds, word[at >= 0], self.odds[at[at >= 0]])
            bounds = np.searchsorted(starts, begins)
            total = np.diff(np.concatenate(([0.0], np.cumsum(odds)))[bounds])
            most = np.zeros(len(total))
            hit = np.flatnonzero(odds)
            np.maximum.at(most, np.searchsorted(bounds, hit, "right") - 1, odds[hit])
            density = total / np.maximum(np.diff(bounds), 1)
            rows.append(np.stack([np.ones(len(total)), np.log1p(total), most / 4, np.log1p(100 * density)], axis=1))
        return np.concatenate(rows) if rows else np.zeros((0, 4))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the constant comes first and isn't shrunk."""
    weights = np.zeros(x.shape[1])
    shrink = ridge * np.diag([1e-6] + [1.0] * (x.shape[1] - 1))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + shrink + 1e-9 * np.eye(len(weights)), x.T @ (y - p) - shrink @ weights)
        weights += np.clip(step, -5, 5)
    return weights


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", keep_rows: bool = False
) -> DataFrame:
    """Every document's id and ``score``: 0 to 1, higher for texts more likely toxic.

    With ``keep_rows`` the columns of ``docs`` come instead of the id, in a struct ``row``.

    ``labels`` (``id_col``, ``label_col`` 0 or 1) name the documents to learn from. At most
    ``TRAINING_DOCS`` of them, the same ones on every run, are used. Only the text decides
    a score. Null and empty texts are scored like any text without toxic words; rows with
    null ids are scored too. Without toxic examples every score is 0.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("string").alias("text")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]) if keep_rows else F.col(id_col)
    out, name = docs.select(row.alias("doc"), text), "row" if keep_rows else id_col
    docs = docs.select(F.col(id_col).alias("doc"), text)
    model = log_probabilities(count_grams(docs.select(F.lit(0).alias("kind"), "text"), FOLDED).get(0, np.zeros(SYMBOLS**ORDER, np.int64)))
    language = spark.sparkContext.broadcast(model)

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(language.value)
        for batch, texts in text_runs(batches, 0):
            yield pa.RecordBatch.from_arrays([_restored(texts, restore).cast(pa.string()), batch.column(1)], ["text", "label"])

    chosen = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("doc"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc"), "doc", "label").limit(TRAINING_DOCS)
    sample = saved(docs.join(F.broadcast(chosen), "doc").select("text", "label").mapInArrow(restored, "text string, label int"), "labelled")
    numbers = dict(sample.groupBy("label").count().collect())
    toxic, clean = numbers.get(1, 0), numbers.get(0, 0)

    def counts(label: int, known: np.ndarray | None, least: int):
        found = sample.where(f"label = {label}").select("text").mapInArrow(_document_counts(known), "feature long, n long")
        found = found.groupBy("feature").agg(F.sum("n").alias("n")).where(f"n >= {least} AND feature != 0").toPandas()
        return np.ascontiguousarray(found.feature.to_numpy(np.int64)).view(np.uint64), found.n.to_numpy(np.int64)

    features, often = counts(1, None, max(LEAST_DOCS, toxic // 200))
    order = np.argsort(features)
    features, often = features[order], often[order]
    seldom = np.zeros(len(features))
    if len(features):
        also, n = counts(0, features, 1)
        seldom[_position(features, also)] = n
    odds = np.log((often + 0.5) / (toxic + 1)) - np.log((seldom + 1) / (clean + 1))
    markers = Markers(features[odds >= LEAST_ODDS], odds[odds >= LEAST_ODDS])
    found = spark.sparkContext.broadcast(markers)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = found.value.evidence(batch.column(0))
            yield pa.RecordBatch.from_arrays([batch.column(1), *(pa.array(c) for c in evidence.T)], ["label", "a", "b", "c", "d"])

    known = sample.mapInArrow(weighed, "label int, a double, b double, c double, d double").toPandas()
    weights = _logistic(known[["a", "b", "c", "d"]].to_numpy(), known.label.to_numpy(float)) if toxic else None

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(language.value)
        for batch, texts in text_runs(batches, 1):
            if weights is None:
                score = np.zeros(len(texts))
            else:
                score = 1 / (1 + np.exp(-np.clip(found.value.evidence(_restored(texts, restore)) @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], [name, "score"])

    return out.mapInArrow(scored, f"`{name}` {dict(out.dtypes)['doc']}, score double")
