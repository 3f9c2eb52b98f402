"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns a DataFrame;
``jobs`` applies the operators to the stored tables.
"""
