"""Preparing documents for training language models: scoring, filtering,
deduplicating, mixing, sharding and tokenising a corpus of any size.

Each module is one operator on a DataFrame of documents; queries.py applies
them to a folder of tables."""
