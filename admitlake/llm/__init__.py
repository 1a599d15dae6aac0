"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. ``queries`` applies them, with
their production parameters, to the stored tables.
"""
