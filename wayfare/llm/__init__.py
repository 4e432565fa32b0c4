"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame.
Operators that judge documents return one narrow row per document (its id
and what was found), so extra columns of the input, whatever their names,
never clash with the result.
"""
