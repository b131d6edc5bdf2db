"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to whole tables.  Nothing else in the library imports this package.
"""
