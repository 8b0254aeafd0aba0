"""Operators that prepare text corpora for language-model training.

Each module holds one operator on Spark DataFrames; ``queries`` applies them
to the stored tables. Nothing else in the library imports this package.
"""
