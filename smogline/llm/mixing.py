"""Mixing a corpus to target shares of its domains.

A document need not belong to one domain. A classifier learned from labelled documents
gives every document a probability for each domain. Each document then gets a rate, the
expected number of its copies in the mix, such that the expected tokens of every domain
meet their targets while the rates stay as even as the targets allow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.storage import saved
from smogline.llm.words import SpanHashes, joined, portions, word_spans

#: At most so many labelled documents train the classifier.
TRAINING_DOCS = 20_000
_SLOTS = 1 << 16
STEPS, TOLERANCE = 60, 1e-4


def _word_slots(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's words, each as one of ``_SLOTS`` numbers."""
    for _, data, begins in joined(texts):
        starts, ends = word_spans(data)
        slots = (SpanHashes(data).of(starts, ends) >> np.uint64(48)).astype(np.int64)
        bounds = np.searchsorted(starts, begins)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield slots[a:b]


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in portions(batches):
        for domain, slots in zip(batch.column(1).to_pylist(), _word_slots(batch.column(0)), strict=True):
            counts.setdefault(domain, np.zeros(_SLOTS, np.int64))
            np.add.at(counts[domain], slots, 1)
    for domain, total in counts.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([domain] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["domain", "slot", "n"])


def learned_weights(labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """Log-probabilities of the words in each domain, from ``labelled`` (``text``, ``domain``)."""
    found = labelled.where(F.col("domain").isin(domains)).select("text", "domain").mapInArrow(_slot_counts, "domain string, slot long, n long")
    counts = np.zeros((len(domains), _SLOTS))
    for domain, rows in found.groupBy("domain", "slot").agg(F.sum("n").alias("n")).toPandas().groupby("domain"):
        counts[domains.index(domain), rows.slot.to_numpy()] = rows.n.to_numpy()
    return np.log((counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)).T.astype(np.float32)


def domain_posteriors(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` (``row``, ``text``) to ``row``, ``n_tokens`` (words) and ``posterior``, a probability for each domain.

    Evidence grows with the root of a text's length, since neighbouring words aren't
    independent. Without words all domains share equally.
    """
    shared, width = docs.sparkSession.sparkContext.broadcast(weights), weights.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sizes, scores = [], []
            for slots in _word_slots(batch.column(1)):
                sizes.append(len(slots))
                scores.append(shared.value[slots].sum(axis=0, dtype=np.float64) / math.sqrt(max(len(slots), 1)))
            scores = np.exp(np.array(scores) - np.max(scores, axis=1, keepdims=True))
            posterior = (scores / scores.sum(axis=1, keepdims=True)).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * width), pa.array(posterior))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), lists], ["row", "n_tokens", "posterior"])

    return docs.select("row", "text").mapInArrow(run, f"row {dict(docs.dtypes)['row']}, n_tokens long, posterior array<double>")


def _rates(posterior: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """The documents' rates after ``steps`` of projected gradient descent from 1."""
    rate = np.ones(len(posterior))
    for step in steps:
        rate = np.maximum(least, rate - posterior @ step)
    return rate


def fit_steps(scored: DataFrame, target: np.ndarray, least: float = 0.0) -> list[np.ndarray]:
    """Gradient steps whose rates bring the expected tokens of every domain to ``target``.

    Each step is one pass that sums a few numbers; a document's rate follows from its
    posterior and the steps, so no rates are stored between passes.
    """
    width = len(target)
    steps: list[np.ndarray] = []
    for _ in range(STEPS):
        taken = list(steps)

        def sums(batches: Iterator[pa.RecordBatch], taken=taken) -> Iterator[pa.RecordBatch]:
            total, gram = np.zeros(width), np.zeros((width, width))
            for batch in batches:
                posterior = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                tokens = batch.column(0).to_numpy()
                rate = _rates(posterior, taken, least)
                total += (tokens * rate) @ posterior
                moving = tokens * (rate > least)
                gram += (posterior * moving[:, None]).T @ posterior
            yield pa.RecordBatch.from_arrays([pa.array([[*total, *gram.ravel()]], pa.list_(pa.float64()))], ["v"])

        each = scored.select("n_tokens", "posterior").mapInArrow(sums, "v array<double>").selectExpr("posexplode(v) AS (k, x)")
        found = np.array([x for _, x in sorted(each.groupBy("k").agg(F.sum("x")).collect())])
        if not found.size:
            break
        off = found[:width] - target
        if np.abs(off).max() <= TOLERANCE * target.sum():
            break
        gram = found[width:].reshape(width, width)
        steps.append(np.linalg.solve(gram + 1e-6 * max(np.trace(gram), 1.0) * np.eye(width), off))
    return steps


def _with_rates(scored: DataFrame, id_column: str, steps: list[np.ndarray], least: float) -> DataFrame:
    """``scored`` with its ``rate`` and ``copies``."""
    rate = F.lit(1.0)
    if steps:
        taken = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])

        def stepped(rate, step):
            moved = F.aggregate(F.zip_with("posterior", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
            return F.greatest(F.lit(float(least)), rate - moved)

        rate = F.aggregate(taken, rate, stepped)
    chance = F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) / 1_000_000
    return scored.withColumn("rate", rate).withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))


def mixing_rates(
    docs: DataFrame, labelled: DataFrame, shares: dict[str, float], id_col: str = "doc_id", text_col: str = "text",
    least: float = 1.0, keep_rows: bool = False,
) -> DataFrame:
    """Per document: its id, ``n_tokens``, ``posterior`` (domains in order of name), ``rate`` and ``copies``.

    ``labelled`` (``text``, ``domain``) trains the classifier. ``shares`` are the domains' target shares
    of all tokens. The mix is as small as it can be without any domain shrinking. ``least`` is
    the lowest rate: 1 keeps every document, 0 lets the fit drop some. ``copies`` is the rate
    rounded up or down by a hash of the id, so that its mean is the rate. Null and empty texts
    have no tokens and belong to all domains alike; rows keep their number and null ids.
    With ``keep_rows`` the columns of ``docs`` come instead of the id, in a struct ``row``.
    """
    domains = sorted(shares)
    weights = learned_weights(labelled, domains)
    text = F.col(text_col).cast("string").alias("text")
    ids = docs.select(F.struct(F.col(id_col).alias("id")).alias("row"), text)
    scored = saved(domain_posteriors(ids, weights), "posteriors")
    totals = [F.sum(F.col("n_tokens") * F.col("posterior")[k]) for k in range(len(domains))]
    have = np.array([x or 0.0 for x in scored.agg(*totals).first()])
    share = np.array([shares[d] for d in domains]) / sum(shares.values())
    steps = fit_steps(scored, share * (have / share).max(), least)
    if keep_rows:
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text)
        return _with_rates(domain_posteriors(rows, weights), f"row.{id_col}", steps, least)
    return _with_rates(scored, "row.id", steps, least).select(F.col("row.id").alias(id_col), "n_tokens", "posterior", "rate", "copies")


def mixed(docs: DataFrame, labelled: DataFrame, shares: dict[str, float], **options) -> DataFrame:
    """The rows of ``docs``, each as often as its ``copies`` in :func:`mixing_rates` say."""
    rated = mixing_rates(docs, labelled, shares, keep_rows=True, **options)
    return rated.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("row.*")


def labelled_sample(docs: DataFrame, labels: DataFrame, domain_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``domain`` of at most ``TRAINING_DOCS`` documents that ``labels`` cover, the same ones on every run."""
    chosen = labels.select(id_col).where(F.col(id_col).isNotNull()).distinct().orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_DOCS)
    return docs.join(F.broadcast(chosen), id_col).select(F.col(text_col).alias("text"), F.col(domain_col).alias("domain"))
