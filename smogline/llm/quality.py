"""Keeping the documents that a language model of trusted text finds ordinary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.storage import saved
from smogline.llm.wordpairs import marked, word_losses

LOW, HIGH = 0.002, 0.995


def perplexity_scores(
    docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    low: float = LOW, high: float = HIGH,
) -> DataFrame:
    """Per document: its language, ``n_tokens``, ``perplexity`` per word, bounds and ``keep``.

    The model is trained on every document named in ``trusted_ids`` (column ``id_col``). A
    document is kept when its perplexity lies between the trusted documents' ``low`` and
    ``high`` quantiles in its language: junk lies above them, endless repetition below. A
    language without trusted documents takes the bounds of all of them. Null and empty
    texts have no perplexity and are not kept; without any trusted text nothing is judged
    and all other documents are kept. Null ids and languages are ordinary values.
    """
    docs = docs.select(F.struct(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).alias("doc"), F.col(text_col).cast("string").alias("text"))
    trusted = trusted_ids.select(F.col(id_col).alias("id")).distinct()
    texts = marked(docs.select(F.col("doc.id").alias("id"), "text"), trusted, "inner")
    scored = word_losses(docs, texts).selectExpr("doc.id AS id", "doc.lang AS lang", "n_tokens", "exp(chosen) AS perplexity")
    scored = saved(scored, "perplexity")
    bounds = f"percentile_approx(perplexity, array({low}D, {high}D), 10000) AS bounds"
    known = scored.join(trusted, "id")
    own = known.groupBy("lang").agg(F.expr(bounds)).withColumnRenamed("lang", "known")
    common = known.agg(F.expr(bounds)).first().bounds or [0.0, float("inf")]
    return (
        scored.join(own, F.col("lang").eqNullSafe(F.col("known")), "left")
        .withColumn("bounds", F.coalesce("bounds", F.array(*[F.lit(float(x)) for x in common])))
        .selectExpr(
            f"id AS `{id_col}`", f"lang AS `{lang_col}`", "n_tokens", "perplexity", "bounds[0] AS least", "bounds[1] AS most",
            "coalesce(perplexity BETWEEN bounds[0] AND bounds[1], false) AS keep",
        )
    )
