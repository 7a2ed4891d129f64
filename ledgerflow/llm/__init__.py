"""Operators that turn a crawled corpus into training data.

Each module holds one operator over DataFrames and one job that applies it to a folder of
tables (``documents``, ``pages``, ``embeddings``, ``labels``; one Parquet dataset each).
"""
