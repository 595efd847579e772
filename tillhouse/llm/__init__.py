"""Preparing text for training language models: filtering, deduplication, formatting and encoding.

The operators take *documents*: a DataFrame with an integer `doc_id` column, a `text` column and any
additional columns. Nothing else in the library imports this package.
"""
