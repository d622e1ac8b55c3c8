"""Operators for preparing text corpora: deduplication, scoring, encoding, packing and search.

Each module holds one operator as functions on DataFrames; ``jobs`` applies them to
the tables of a source folder.  Texts are always processed whole, and a null text
counts as an empty one.
"""
