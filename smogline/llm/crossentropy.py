"""Scoring documents by how much more they resemble a target corpus than the background."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.wordpairs import marked, word_losses


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_tokens``, ``target_loss``, ``background_loss`` and their ``difference``.

    The documents named in ``target_ids`` (column ``id_col``) train the target model, and all
    documents train the background model. Both count pairs of words, with the same smoothing and
    vocabulary, so their losses per word can be subtracted. The lower
    the difference, the more a document resembles the target. Null and empty texts have no
    tokens and null losses; rows keep their number and null ids.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    counted = marked(docs.withColumnRenamed("doc", "id"), target_ids.select(F.col(id_col).alias("id")), "left")
    losses = word_losses(docs, counted).withColumnsRenamed({"doc": id_col, "chosen": "target_loss", "every": "background_loss"})
    return losses.withColumn("difference", F.expr("target_loss - background_loss"))
