"""The corpus operators applied to whole tables of a folder: ``query(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm import crossentropy, fingerprints, jaccard, licenses, mixing, neighbours, packing, personal, quality, repeats, toxicity
from smogline.session import ship_package_to_workers


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package_to_workers(spark)  # before any Python function is built
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 % alike."""
    return jaccard.jaccard_components(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited form and to the next document."""
    compared = fingerprints.compare_with_next(_table(spark, tables_dir, "documents"))
    return compared.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document resembles the good, clean documents than the whole corpus."""
    target = _table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0")
    return crossentropy.cross_entropy_difference(_table(spark, tables_dir, "documents"), target)


def ordinary_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents whose perplexity under a model of trusted text is usual for their language."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1")
    return quality.perplexity_scores(_table(spark, tables_dir, "documents"), trusted).where("keep")


#: One labelled document in five is kept from training, to measure accuracy on.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labelled documents that aren't held out."""
    labels = _table(spark, tables_dir, "labels").where(f"NOT {HELD_OUT}")
    scores = toxicity.toxicity_scores(_table(spark, tables_dir, "documents"), labels)
    return scores.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", "CAST(score >= 0.5 AS INT) AS predicted")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card and phone numbers."""
    found = personal.personal_data(_table(spark, tables_dir, "documents"))
    counts = [F.regexp_count("spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2("plain", 256).alias("base_sha256"), "spans")


#: Target shares of the languages in the training mix.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every document goes into the training mix for its languages to reach their shares."""
    docs = _table(spark, tables_dir, "documents")
    labelled = mixing.labelled_sample(docs, _table(spark, tables_dir, "labels"), "lang")
    return mixing.mixing_rates(docs, labelled, LANGUAGE_SHARES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, placed in training sequences of 1,024."""
    return packing.packed_documents(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, out of all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the passages of 400 bytes that the corpus holds elsewhere too."""
    kept = repeats.without_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: Short notices that are counted on their own, with the label of each.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or quotes, and where its short notices stand."""
    found = licenses.license_matches(_table(spark, tables_dir, "documents"), licenses.TEMPLATES | LICENSE_PHRASES)
    phrases = ", ".join(f"'{p}'" for p in LICENSE_PHRASES)
    found = found.withColumn("short", F.expr(f"filter(matches, m -> m.template IN ({phrases}))"))
    return found.selectExpr(
        "doc_id", "n_words", "CAST(size(short) AS BIGINT) AS n_base",
        "array_min(short.start) AS first_word", "array_max(short.start) AS last_word",
        "array_join(array_sort(array_distinct(short.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels", "share AS score",
    )
