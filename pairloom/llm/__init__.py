"""Operators that prepare text corpora for language-model training.

Each operator takes and returns DataFrames. Nothing outside this package imports it.
"""
