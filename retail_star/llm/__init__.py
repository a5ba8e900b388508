"""Operators that prepare text collections for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of Parquet tables.  Nothing outside this package imports it.
"""
