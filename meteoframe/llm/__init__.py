"""Operators that turn a text corpus into training data for language models.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to a
folder of Parquet tables. Nothing else in the library imports this package.
"""
