"""Operators that prepare text, URLs and embeddings for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the stored tables.
"""
