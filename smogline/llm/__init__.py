"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents or vectors:
mixing, personal data, model scoring, quality, repeated passages, packing,
nearest neighbours, fingerprints, toxicity and near-duplicate links.
``queries`` applies them to a folder of tables.
"""
