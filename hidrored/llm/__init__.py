"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with its
real output (texts, spans, ids, files). ``queries`` applies the operators to the
tables of a data folder. Nothing outside this package depends on it.
"""
