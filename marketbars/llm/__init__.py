"""Operators that turn a corpus of documents into training data.

Each module holds one operator on DataFrames: quality grades, byte-balanced
shards, benchmark decontamination, removal of repeated passages, near-duplicate
joins on word shingles and on embeddings, language identification, sequence
packing, pseudonyms for personal data, and toxicity scores. ``queries`` applies
them to a folder of landed tables.
"""
