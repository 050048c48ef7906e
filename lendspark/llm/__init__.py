"""Operators that prepare text corpora for language-model training.

Each module holds one operator on plain DataFrames; ``jobs`` applies them to
the tables of a data folder.  Nothing else in the package imports this one.
"""
