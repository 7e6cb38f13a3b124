"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; `queries`
holds thin jobs that apply them to the tables of a folder. Nothing outside
this package imports it.
"""
