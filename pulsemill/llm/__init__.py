"""Corpus preprocessing for language model training: labeling, deduplication, cleaning and packing.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Those that return the
documents preserve all other columns, but output columns overwrite input columns of the same name.
"""
