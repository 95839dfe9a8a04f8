"""Corpus preprocessing for language model training: cleaning, deduplication, scoring, tokenization and packing.

Operators take a DataFrame with an integer `doc_id` and a string `text` column. Operators that add columns overwrite
existing columns of the same name and preserve all others.
"""
