"""Operators for preparing text corpora: tokenising, deduplicating, filtering, scoring and packing documents.

Each module holds one operator as a function over DataFrames; ``queries`` holds the
jobs that apply them to the tables of a folder.
"""
